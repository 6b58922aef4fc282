"""Phrase and ranked search through the word index, against plain loops over all texts."""

import math
import random
import re
import uuid
from collections import Counter

import pyarrow as pa
import pytest

from eventarc.llm import postings
from eventarc.llm.phrases import contamination, find_passages
from eventarc.llm.ranking import rank_documents

DOCS = "doc_id long, text string, number int"
ITEMS = "item_id long, text string"


def words(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter.group().lower(), text or ""))


def made_up_text(rng, n):
    """Text of a few invented words, so that phrases and scores repeat."""
    return "".join(rng.choice(["ba", "Be", "bi", "bo", "é1", "ÉA"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    items = [(0, made_up_text(rng, 14)), (1, made_up_text(rng, 25)), (2, "Ba be, bi"), (3, None), (4, "..."), (10, made_up_text(rng, 12))]
    items.append((5, items[1][1]))
    docs = [(n, made_up_text(rng, rng.randrange(60)), 0) for n in range(120)]
    docs += [(200 + n, f"{made_up_text(rng, 5)} {items[n % 3][1]} {made_up_text(rng, 5)} {items[1][1]}", 0) for n in range(9)]
    docs += [(300 + n, "the same ba be bi", 0) for n in range(30)]
    docs += [(400, None, 0), (401, "", 0), (402, "x" * 600_000 + " ba be bi", 0), (None, "ba be bi", 0), (7, "ba be bi", 0)]
    rng.shuffle(docs)
    return docs, items


@pytest.fixture(scope="module", params=[postings.SEGMENT_WORDS, 300])
def index(spark, tables, request):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    return postings.write_index(spark.createDataFrame(tables[0], DOCS).repartition(3), path, segment_words=request.param)


def test_hashes_tell_words_apart():
    texts = ["", None, "Ab aB", "a", "b", "é-É", "z" * 700_000 + " Z", "end"]
    hashes, n_words = postings.word_hashes(pa.array(texts)[1:])
    found = [words(text) for text in texts[1:]]
    assert n_words.tolist() == [len(own) for own in found]
    pairs = set(zip(sum(found, []), hashes.tolist()))
    assert len(pairs) == len({word for word, _ in pairs}) == len({value for _, value in pairs})


def test_contamination_is_exact(spark, tables, index):
    docs, items = tables
    expected = []
    for doc_id, text, _ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            size = min(10, len(words(item)))
            phrases = {tuple(words(item)[at:at + size]) for at in range(len(words(item)) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in phrases:
                    hit.update(range(at, at + size))
                    found.add(item_id)
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    rows = contamination(index, spark.createDataFrame(items, ITEMS)).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, rows), key=key) == sorted(expected, key=key)
    assert any(row[2] for row in expected) and not all(row[2] for row in expected)


def test_ranking_is_exact(spark, tables, index):
    docs, items = tables
    counts = [(doc_id, Counter(words(text))) for doc_id, text, _ in docs]
    n_docs, n_words = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    holders = Counter(word for _, own in counts for word in own)
    expected = []
    for item_id, item in items:
        scores = []
        for doc_id, own in counts:
            norm = 10 + 90 * own.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1))) * (10**9 * own[word] // (1000 * own[word] + 8 * norm))
                        for word in set(words(item)) & own.keys())
            if score:
                scores.append((-score, doc_id is None, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:10], 1)]
    rows = rank_documents(index, spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_queries_in_several_blocks(spark, tables, index, monkeypatch):
    items = spark.createDataFrame(tables[1], ITEMS)
    whole = [sorted(map(str, found.collect())) for found in (find_passages(index, items), rank_documents(index, items))]
    monkeypatch.setattr(postings, "BLOCK_WORDS", 20)
    assert [sorted(map(str, found.collect())) for found in (find_passages(index, items), rank_documents(index, items))] == whole


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "one two x three four", 0), (2, "one x x x two three four", 0), (3, "one two three four", 0), (4, "three four", 0), (5, "one two", 0)], DOCS)
    index = postings.write_index(docs.coalesce(1), f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}")
    items = spark.createDataFrame([(1, "one two three four")], ITEMS)
    ids = index.where("number is not null").select("segment", "number", "id")
    found = lambda slack: {row.id for row in find_passages(index, items, slack=slack).join(ids, ["segment", "number"]).collect()}
    assert found(0) == {3} and found(1) == {1, 3} and found(3) == {1, 2, 3}


def test_empty_tables(spark):
    path = lambda: f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "ba", 0)], DOCS)
    items = spark.createDataFrame([(1, "ba")], ITEMS)
    empty, full = postings.write_index(none, path()), postings.write_index(some, path())
    assert contamination(empty, items).count() == rank_documents(empty, items).count() == rank_documents(full, items.limit(0)).count() == 0
    assert [tuple(row) for row in contamination(full, items.limit(0)).collect()] == [(1, 1, 0, [])]
