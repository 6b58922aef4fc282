"""Text operators against brute-force versions, on rows made up for the tests: odd, empty, repeated and very long ones."""

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_one_of_each_class
from eventarc.llm.bpe import SPLIT_PATTERN, BpeTransducer, decode_bpe, encode_bpe, read_ranks
from eventarc.llm import html
from eventarc.llm.html import extract_text, main_text
from eventarc.llm.quality import keep_by_policy, policy_keeps, quality_ledger, rule_ablation
from eventarc.llm.similar import similar_texts
from eventarc.llm.tokenfile import decode_segment, encode_segment, read_token_file, write_token_file
from eventarc.llm.tokens import ChunkedTokenizer
from eventarc.llm.toxicity import _labelled_sample, fit_toxicity, toxicity_score
from eventarc.llm.urls import judge_urls, rule_table

WORDS = [f"w{n}" for n in range(3000)]
TEXTS = [None, "", " ", "\n\n", "one", "a b c", "a b c a b c a b c", "x\ny\nx\n \nx", "# * a|b <c>", " lead  two \t tab\n\n end ", "don't I'll 12,5 漢字 🙂🙂 é́",
         " ".join(WORDS[:60]), " ".join(WORDS[:60]), " ".join(WORDS[:59]) + " changed", " ".join(WORDS * 3), "<|endoftext|> a b   c"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, n) for n, text in enumerate(TEXTS)], "doc_id long, text string, quality int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_tiktoken_and_decodes(docs):
    path = vocabulary("byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    ids = docs.select("text", encode_bpe(F.col("text"), path).alias("ids"))
    for row in ids.withColumn("back", decode_bpe(F.col("ids"), path)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_bpe_states_stay_small():
    ranks = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("etaoinshrdlu"), 9)).encode() for _ in range(4000)]  # made up for the test
    transducer = BpeTransducer(ranks)
    for word in words:  # learn the tokens first, so that only states are counted below
        transducer.encode(word)
    transducer._reset()
    tracemalloc.start()
    for word in words:
        transducer.encode(word)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(transducer._states) > 10_000 and used < 600 * len(transducer._states)


def test_bpe_remembers_little_of_each_word():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("etaoinshrdlu"), 9)).encode() for _ in range(4000)]  # made up for the test
    transducer = BpeTransducer(read_ranks(vocabulary("byte_bpe_50k.tiktoken")))
    for word in words:  # learn the tokens first
        transducer.encode(word)
    transducer._reset()
    tracemalloc.start()
    for word in words:
        transducer.encode(word)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 700 * len(words)


def test_bpe_equals_tiktoken_on_random_pieces():
    ranks = read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    transducer, rng = BpeTransducer(ranks), np.random.default_rng(3)
    for letters in ("aeinst", "ab", " etaoinshrdlu", "=-_ ", "éèçaux漢字🙂"):  # made up for the test
        for length in [*range(1, 40)] * 5 + [3000]:
            piece = "".join(rng.choice(list(letters), length))
            assert transducer.encode(piece.encode()) == known.encode_ordinary(piece)


def test_chunked_tokenizer_equals_whole_texts():
    path = vocabulary("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [text or "" for text in TEXTS]
    for text, ids in zip(texts, ChunkedTokenizer(path).encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_quality_measurements(docs):
    for row in quality_ledger(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(sign in "#*$%&|<>" for sign in text), len(lines) - len(set(lines)), len(repeated))


def test_policy_and_ablation_agree(docs):
    ledger = quality_ledger(docs)
    kept = ledger.where(policy_keeps(F.col("quality.failed"))).count()
    assert keep_by_policy(docs).columns == docs.columns and keep_by_policy(docs).count() == kept
    assert all(row.n_only <= row.n_failed for row in rule_ablation(ledger).collect())


def test_similar_texts(docs):
    rows = {row.doc_id: row for row in similar_texts(docs).collect()}
    assert len(rows) == len(TEXTS)
    assert [rows[n].class_id for n in (11, 12, 13)] == [11, 11, 11]
    assert (rows[11].n_links, rows[11].n_copies, rows[13].n_links) == (1, 2, 1)
    assert all(rows[n].class_id == n for n in range(len(TEXTS)) if n not in (12, 13))
    assert similar_texts(docs.limit(0)).count() == 0


def test_token_file(docs, spark, settings):
    path = f"{settings.work_root}/tokens"
    write_token_file(docs.repartition(3), path, vocabulary("byte_bpe_50k.json"))
    start, tokenizer = 0, ChunkedTokenizer(vocabulary("byte_bpe_50k.json"))
    for n, row in enumerate(read_token_file(spark, path).orderBy("doc_id").collect()):
        expected = next(tokenizer.encode_batch([TEXTS[n] or ""])) + bytes(4)
        assert (row.doc_id, row.start, bytes(row.ids)) == (n, start, expected)
        start += len(expected) // 4


def test_token_file_with_repeated_and_missing_ids(spark, settings):
    path, texts = f"{settings.work_root}/odd-tokens", [f"text {n} " * (n % 5) for n in range(90)]
    rows = [((None, 7, 2**60 + n)[n % 3], texts[n]) for n in range(90)]
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, vocabulary("byte_bpe_50k.json"))
    found = read_token_file(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None] * 30 + [7] * 30 + sorted(key for key, _ in rows[2::3])
    assert [row.start for row in found] == [sum(len(row.ids) // 4 for row in found[:n]) for n in range(90)]
    tokenizer = ChunkedTokenizer(vocabulary("byte_bpe_50k.json"))
    assert sorted((str(row.doc_id), bytes(row.ids)) for row in found) == sorted((str(key), next(tokenizer.encode_batch([text])) + bytes(4)) for key, text in rows)


def test_damaged_segment_is_an_error():
    data = encode_segment([1, 2], [np.arange(5000, dtype="<u4").tobytes(), b"\1\0\0\0"])
    assert decode_segment(data)[1][1] == b"\1\0\0\0"
    with pytest.raises(ValueError, match="damaged"):
        decode_segment(data[:-3] + b"\7" + data[-2:])


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n in range(600):  # texts made up for the test; "zorgle..." stands for an insult
        words = rng.choice(WORDS[:400], 60).tolist()
        if n % 4 == 0:
            words[7], words[30] = f"zorgle{rng.integers(9)}", f"zorgle{rng.integers(9)}"
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = F.col("doc_id") % 5 == 0
    model = fit_toxicity(labelled.where(~held))
    judged = labelled.where(held).select("toxic", (toxicity_score(F.col("text"), model, spark) >= 0.5).cast("int").alias("found")).collect()
    assert np.mean([row.toxic == row.found for row in judged]) > 0.95
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity_score(F.col("text"), model, spark).alias("s")).collect()
    assert all(0 <= row.s < 0.5 for row in empty)
    assert fit_toxicity(labelled.limit(0)).score("anything") == 0.5


def test_toxicity_of_ordinary_syllables_and_of_word_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    # Texts made up for the test. Insults have the syllables of ordinary words, or are two ordinary words side by side.
    for lang, letters in (("a", "bdfg"), ("b", "klmn"), ("pairs", "prst")):
        syllables = [first + vowel + last for first in letters for vowel in "aeiou" for last in letters[:2]]
        words = sorted({"".join(rng.choice(syllables, 3)) for _ in range(900)})
        insults, words = words[::150], sorted(set(words) - set(words[::150]))
        for n in range(500):
            text = rng.choice(words, 60).tolist()
            if n % 4 == 0:
                text[9:11], text[40:42] = ([words[3], words[8]],) * 2 if lang == "pairs" else (rng.choice(insults, 2).tolist() for _ in range(2))
            elif lang == "pairs":
                text[9], text[40] = words[3], words[8]
            rows.append((lang, n, " ".join(text), int(n % 4 == 0)))
    labelled = spark.createDataFrame(rows, "lang string, n int, text string, toxic int")
    held = F.col("n") % 10 < 2
    model = fit_toxicity(labelled.where(~held))
    judged = labelled.where(held).withColumn("found", (toxicity_score(F.col("text"), model, spark) >= 0.5).cast("int")).toPandas()
    for _, own in judged.groupby("lang"):
        assert own.found[own.toxic == 1].mean() > 0.9 and own.found[own.toxic == 0].mean() < 0.05


def test_toxicity_weighs_rare_words_by_the_whole_corpus(spark):
    # texts made up for the test; each "grumfle..." is in one labelled text only
    rows = [(f"{WORDS[n]} {WORDS[n + 1]} {f'grumfle{n}' if n % 2 else 'fine'}", n % 2) for n in range(80)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    often = labelled.select("text").union(spark.createDataFrame([(" ".join(f"grumfle{n}" for n in range(80)),)] * 50, "text string"))
    alone, among = fit_toxicity(labelled).words, fit_toxicity(labelled, corpus=often).words
    rare = [word for word in alone if word.startswith("grumfle")]
    assert len(rare) > 20 and all(0 < among[word] < alone[word] for word in rare)


def test_toxicity_labels_by_id_and_texts_are_not_shuffled(spark):
    # made up for the test; ids and labels repeat, and some are null
    rows = [(None if n % 13 == 0 else n % 90, f"{WORDS[n % 40]} {WORDS[n % 7]} {'zorgle' if n % 3 == 0 else 'fine'} t{n}") for n in range(200)]
    labels = spark.createDataFrame([(n % 70, None if n % 11 == 0 else int(n % 3 == 0)) for n in range(100)] + [(None, 1)], "doc_id int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    by_id, joined = fit_toxicity(docs, labels=labels), fit_toxicity(docs.join(labels, "doc_id"), corpus=docs)
    assert by_id.words == joined.words and by_id.grams == joined.grams and np.allclose(by_id.weights, joined.weights)

    texts = docs.select(F.col("doc_id").alias("id"), "text", F.pmod(F.xxhash64("text"), F.lit(1_000_000)).alias("draw"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a large table of labels
    try:
        sample = _labelled_sample(texts, labels.withColumnRenamed("doc_id", "id").where("toxic in (0, 1)"), 8000)
        plan = sample._jdf.queryExecution().sparkPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert next(line for line in plan if "Join" in line).count("BroadcastHashJoin") == 1  # the uppermost join, which is the one with texts


def test_one_row_of_each_id_and_all_without_an_id_stay(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "other words"), (None, "a b c d e f"), (None, "no id")]
    kept = keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_urls(spark):
    cases = [("https://a.example.com/en/1", "example.com/en/", "block"), ("https://WWW.example.com/en/1?x", "www.example.com/en/", "allow"),
             ("http://b.com/x", "com/", "allow"), ("http://b.com", None, "allow"), ("http://x.spam-farm.org/", None, "block"),
             ("http://c.net/fr/2", "net/fr/", "block"), ("no scheme", None, "allow"), (None, None, "allow"), ("http://b.com/x", "com/", "allow")]
    pages = spark.createDataFrame([(url, n) for n, (url, _, _) in enumerate(cases)], "url string, verdict int").withColumn("n", F.col("verdict"))
    found = {row.n: (row.rule, row.verdict) for row in judge_urls(pages, rule_table(spark)).collect()}
    assert found == {n: case[1:] for n, case in enumerate(cases)}


def test_unwanted_hosts_outside_the_host_rules(spark):
    # host names made up for the test
    unwanted = ["ads-track", "m.ads-track", "click-tracker", "cheap-pills", "www.cheap-pills", "buy-meds", "free-bets", "freebets", "casino-win", "adult-x",
                "xxx", "spam-farm", "link-farm", "payday-loans", "replica-watches", "wallet-verify", "free-crack"]
    wanted = ["race-track", "bug-tracker", "loads-track", "downloads", "alphabets", "free-software", "hospital-pharmacy", "farm", "watch", "sussex", "www"]
    hosts = [(f"http://{name}.example.{top}/en/1", verdict) for top in ("org", "net") for names, verdict in ((unwanted, "block"), (wanted, "allow")) for name in names]
    hosts += [("http://a.example.org/en/free-bets", "allow"), ("http://CHEAP-PILLS.org:80", "block")]
    found = {row.url: row.verdict for row in judge_urls(spark.createDataFrame(hosts, "url string, expected string"), rule_table(spark)).collect()}
    assert found == dict(hosts)


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie-notice'>notice</div><article><h1>Head</h1>"
            "<p>One &amp; <b>two</b>\n three<p>Four<script>var t='</p>'</script></p><div class='comments'><p>reader</p></div></article>"
            "<aside>side</aside><form>send</form><footer>foot</footer></body></html>")
    pages = spark.createDataFrame([(1, "http://a.org/1", page), (2, "http://a.org/2", page), (3, None, None), (4, "x", "<p>plain"), (5, "http://a.org/3", "")],
                                  "page_id int, url string, html string")
    found = {row.page_id: row.text for row in extract_text(pages).collect()}
    assert found == {1: "Head One & two three Four", 2: "Head One & two three Four", 3: "", 4: "plain", 5: ""}


def test_pages_whose_paths_are_not_sent_to_every_task(spark, monkeypatch):
    monkeypatch.setattr(html, "MAX_BROADCAST_BYTES", 0)
    pages = spark.createDataFrame([(n, "http://a.org", f"<div>short</div><article>page {n} of a hot host</article>", "x") for n in range(300)], "site long, url string, html string, path string")
    found = extract_text(pages)
    assert found.columns == ["site", "url", "html", "path", "text"]
    assert {(row.site, row.text) for row in found.collect()} == {(n, f"page {n} of a hot host") for n in range(300)}
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<div>x" * 100_000, " ".join("x" * 100_000)),  # would take hours if the work grew with the square of the length
    ("<a " * 200_000, ("<a " * 200_000).strip()),
    ("<p>ok</p>" + '<a "> "' * 100_000 + '"', "ok" + ' "' * 100_000 + '"'),
    ("<b>" * 100_000 + "</i>" * 100_000 + "end", "end"),
    ("<ul>" + "<b>" * 100_000 + "<li>x</li>" * 50_000, " ".join("x" * 50_000)),
], ids=["open tags", "no tag ends", "open quote", "stray ends", "deep list"])
def test_long_broken_pages(page, text):
    assert main_text(page, None) == text
