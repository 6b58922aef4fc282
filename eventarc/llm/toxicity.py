"""Toxicity scores from class-conditional models of words, word pairs and spelling.

One model learns the words of toxic texts, one those of ordinary texts. Both
back off to the same shared counts, taken over the whole corpus, so a rare word
says little for or against either class. The mass left for rare words leans to
the class whose words are spelt alike, as two Kneser-Ney character models see
it; that also judges words that no labelled text holds. Pairs of neighbouring
words add what single words do not show. A text is judged by its most telling
words and pairs, since a few of them make a long text toxic, by its mean per
word, and by its number of different words, as longer texts hold more telling
words by chance.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISCOUNT = 0.75
#: Cached words are dropped beyond this count, to bound a worker's memory.
MAX_WORDS = 500_000
#: So many words are remembered that are scored by their spelling alone; the model itself holds all others.
MAX_UNSEEN = 150_000
#: Pairs of words are counted in so many buckets, which bounds the model however many pairs there are.
PAIR_BUCKETS = 1 << 22

_words = re.compile(r"\w+").findall


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Buckets of the different neighbouring pairs, from the hashes of a text's words in order."""
    mixed = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.unique((mixed >> np.uint64(42)).astype(np.int32))


def _hash(word: str) -> int:
    return zlib.crc32(word.encode())


@dataclass
class ToxicityModel:
    """``grams`` and ``contexts``: what a letter after its context adds to the spelling's log-likelihood difference.

    ``words`` has the difference of each word of the labelled texts, ``pairs`` that of each bucket of pairs;
    ``unseen`` is the difference of any other word before its spelling counts.
    """

    order: int = 5
    telling_words: int = 3
    grams: dict[str, float] = field(default_factory=dict)
    contexts: dict[str, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(PAIR_BUCKETS, "float16"), repr=False)
    unseen: float = 0.0
    weights: tuple[float, ...] = (0.0,) * 6
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def spelling(self, word: str) -> float:
        """Log-likelihood of a lower-case word's letters in toxic texts minus that in ordinary ones, within 5 either way."""
        text, found = f" {word} ", 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - self.order):end]
            difference = self.grams.get(gram)
            found += self.contexts.get(gram[:-1], 0.0) if difference is None else difference
        return max(-5.0, min(5.0, found))

    def unseen_word(self, word: str) -> float:
        """Log-likelihood of a lower-case word that no labelled text holds, in toxic texts minus that in ordinary ones."""
        found = self._known.get(word)
        if found is None:
            found = self.unseen + self.spelling(word)
            if len(self._known) >= MAX_UNSEEN:
                self._known.clear()
            if len(word) <= 64:
                self._known[word] = found
        return found

    def measure(self, text: str | None) -> tuple[float, ...]:
        """Of the different words: mean of the most telling, log of the mean likelihood ratio, mean, log of their number; the most telling pair."""
        words = _words((text or "").lower())
        if not words:
            return (0.0,) * 5
        hashes = {word: _hash(word) for word in set(words)}
        differences = sorted([self.unseen_word(word) if difference is None else difference for word, difference in zip(hashes, map(self.words.get, hashes))], reverse=True)
        pairs = self.pairs[_pairs(np.array([*map(hashes.__getitem__, words)], "uint64"))].astype("float64")
        ratio = sum(math.exp(min(difference, 8.0)) for difference in differences) / len(differences)
        return (sum(differences[:self.telling_words]) / self.telling_words, math.log(ratio), sum(differences) / len(differences),
                math.log1p(len(differences)), float(pairs.max(initial=0.0)))

    def score(self, text: str | None) -> float:
        at = self.weights[0] + sum(weight * value for weight, value in zip(self.weights[1:], self.measure(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, at))))


def _difference(counts: np.ndarray, shares: np.ndarray, lean: np.ndarray | float = 0.0) -> tuple[np.ndarray, float]:
    """Log-likelihood differences from counts (a row for ordinary, one for toxic texts), and that of what neither has.

    What the discount takes from each class is dealt out by the shared
    ``shares``, leaning to the toxic class by ``lean``.
    """
    totals = np.maximum(counts.sum(axis=1), 1)
    left = np.maximum(DISCOUNT * (counts > 0).sum(axis=1), DISCOUNT) / totals
    ordinary, toxic = (np.log(np.maximum(counts[c] - DISCOUNT, 0) / totals[c] + left[c] * shares * np.exp(sign * lean / 2)) for c, sign in ((0, -1), (1, 1)))
    return toxic - ordinary, math.log(left[1] / left[0])


def _kneser_ney(model: ToxicityModel, words: dict[int, dict[str, int]], lower: dict[str, int], after: dict[str, int], kinds: dict[str, int], letters: int) -> None:
    """Fill the character model from the words of each class (0: ordinary, 1: toxic) and the number of texts that hold them.

    ``lower`` says after how many different letters a sequence occurs in the corpus; ``after`` and ``kinds`` have the
    sum and the number of these counts for each context, ``letters`` the number of different letters.
    """
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for toxic, own in words.items():
        for word, n in own.items():
            text = f" {word} "
            for end in range(2, len(text) + 1):
                counts[toxic][text[max(0, end - model.order):end]] += n
    grams = counts[0].keys() | counts[1].keys()
    memo: dict[str, float] = {}

    def shared(gram: str) -> float:
        if not gram:
            return 1 / letters
        if gram not in memo:
            context = gram[:-1]
            total = after.get(context, 0)
            memo[gram] = (max(lower.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds.get(context, 0) * shared(gram[1:])) / total if total else shared(gram[1:])
        return memo[gram]

    totals, different = (defaultdict(int), defaultdict(int)), (defaultdict(int), defaultdict(int))
    for toxic in (0, 1):
        for gram, n in counts[toxic].items():
            totals[toxic][gram[:-1]] += n
            different[toxic][gram[:-1]] += 1
    for context in totals[0].keys() | totals[1].keys():
        left = [DISCOUNT * different[c][context] / totals[c][context] if context in totals[c] else 1.0 for c in (0, 1)]
        model.contexts[context] = math.log(left[1] / left[0])
    for gram in grams:
        context, rest = gram[:-1], shared(gram[1:])
        likely = [(max(counts[c][gram] - DISCOUNT, 0) + DISCOUNT * different[c][context] * rest) / totals[c][context] if context in totals[c] else rest for c in (0, 1)]
        model.grams[gram] = math.log(likely[1] / likely[0])


def _calibrate(measures: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights of a ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(measures)), measures])
    ridge, w = np.diag([1e-3] + [1e-1] * measures.shape[1]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
    return tuple(w)


def _sequences(words: Iterable[str], order: int) -> set[str]:
    """The different letter sequences of up to ``order`` letters in some words; each word begins and ends with a space."""
    found = set()
    for word in words:
        text = f" {word} "
        found.update([text[max(0, end - order):end] for end in range(2, len(text) + 1)])
    return {gram[start:] for gram in found for start in range(len(gram))}


def _letter_sequences(words: DataFrame, order: int) -> DataFrame:
    """gram: the different letter sequences in a table's words."""
    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"gram": list(_sequences(batch.word, order))}, dtype="object")

    return words.select("word").mapInPandas(sequences, "gram string").distinct()


def _hashes(texts: Iterable[str]) -> np.ndarray:
    return pd.util.hash_array(np.array([*texts], dtype=object), categorize=False)


def _corpus_counts(texts: DataFrame, words: DataFrame, grams: DataFrame, order: int) -> DataFrame:
    """What all texts say about a bounded set of words and letter sequences, as rows of kind, text and n.

    ``word``: in how many texts it occurs. ``gram``: a sequence of the corpus whose end, or its end but for the last
    letter, is one of ``grams``. ``total``: the number of different words, added up over all texts. Each task counts
    all of its texts before anything is shuffled. The sets are known to tasks by hashes; a few
    others can slip in, and are left out where the counts are used.
    """
    wanted, ends = (np.unique(_hashes(table.toArrow()[0].to_pylist())) for table in (words.select("word"), grams.select("gram")))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        sent: set[str] = set()

        def rows() -> pd.DataFrame:
            known = np.array([*counts], dtype=object)
            known = known[np.isin(_hashes(known), wanted)] if len(known) else known
            found = np.array([gram for gram in _sequences(counts, order) - sent if len(gram) > 1], dtype=object)
            if len(found):
                found = found[np.isin(_hashes(gram[1:] for gram in found), ends) | np.isin(_hashes(gram[1:-1] for gram in found), ends)]
            sent.update(found)
            return pd.DataFrame({"kind": ["total"] + ["word"] * len(known) + ["gram"] * len(found), "text": ["", *known, *found],
                                 "n": [counts.total(), *(counts[word] for word in known), *[0] * len(found)]})

        for batch in batches:
            for text in batch.text:
                counts.update(set(_words((text or "").lower())))
                if len(counts) > MAX_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.mapInPandas(counted, "kind string, text string, n long").groupBy("kind", "text").agg(F.sum("n").alias("n"))


def _labelled_sample(texts: DataFrame, labels: DataFrame | None, sample_rows: int) -> DataFrame | None:
    """text, toxic and draw of about ``sample_rows`` rows of each class, or None without rows of both.

    ``texts`` has text and draw, and toxic, or an id by which ``labels`` gives it. Then only ids and draws are
    joined to find the sample, and the texts themselves stay where they are read.
    """
    rows = texts if labels is None else texts.join(labels, "id")
    sizes = {row.toxic: row["count"] for row in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    chosen = F.lit(False)
    for toxic, n in sizes.items():
        chosen |= (F.col("toxic") == toxic) & (F.col("draw") < int(1_000_000 * min(1.0, sample_rows / n)))
    if labels is not None:
        ids = texts.select("id", "draw").join(labels, "id").where(chosen).select("id").distinct()
        rows = texts.join(F.broadcast(labels.join(F.broadcast(ids), "id", "left_semi")), "id")
    return rows.where(chosen).select("text", "toxic", "draw")


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 8000, order: int = 5,
                 corpus: DataFrame | None = None, labels: DataFrame | None = None, id_col: str = "doc_id") -> ToxicityModel:
    """Fit on about ``sample_rows`` rows of each class at most, chosen by a hash of their text.

    The labels stand in ``labelled`` itself or in a table ``labels``, by ``id_col``.
    The shared counts come from every text of ``corpus``, or of ``labelled``
    without one. Rows with a null label are left out; a null text counts as
    empty. A fifth of the sample sets the scale of the scores, the rest trains
    the models. Without rows of both classes every score is 0.5.
    """
    toxic = F.col(label_col).cast("int").alias("toxic")
    texts = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), toxic if labels is None else F.col(id_col).alias("id"))
    texts = texts.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000)))
    model = ToxicityModel(order=order)
    if labels is None:
        sample = _labelled_sample(texts.where("toxic in (0, 1)"), None, sample_rows)
    else:
        sample = _labelled_sample(texts, labels.select(F.col(id_col).alias("id"), toxic).where("toxic in (0, 1)"), sample_rows)
    if sample is None:
        return model
    sample.persist()
    held = F.col("draw") % 5 == 0
    training = sample.where(~held).select("text", "toxic")

    def words_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.text, batch.toxic):
                counts[toxic].update(set(_words(text.lower())))
            yield pd.DataFrame([(toxic, word, n) for toxic, own in counts.items() for word, n in own.items()],
                               columns=["toxic", "word", "n"])

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes: dict[str, int] = {}
        for batch in batches:
            for toxic, own in batch.groupby("toxic"):
                found = [np.zeros(0, "int32")]
                for text in own.text:
                    words = _words(text.lower())
                    hashes.update({word: _hash(word) for word in set(words) if word not in hashes})
                    found.append(_pairs(np.array([hashes[word] for word in words], "uint64")))
                buckets, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"bucket": buckets, "n0": n * (toxic == 0), "n1": n * (toxic == 1)})
            if len(hashes) > MAX_WORDS:
                hashes.clear()

    pairs = training.mapInPandas(pairs_of, "bucket int, n0 int, n1 int").groupBy("bucket").agg(F.sum("n0").cast("int").alias("n0"), F.sum("n1").cast("int").alias("n1")).toArrow().to_pandas()
    both = pairs[["n0", "n1"]].to_numpy("float32").T
    model.pairs[pairs.bucket.to_numpy()] = _difference(both, both.sum(axis=0) / max(1, both.sum()))[0]
    del pairs, both

    by_class = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    counted = training.mapInPandas(words_of, "toxic int, word string, n long").groupBy("word").agg(*by_class).persist()
    needed = _letter_sequences(counted, order).unionByName(labelled.sparkSession.sql("select '' as gram")).persist()
    texts = (labelled if corpus is None else corpus).select(F.col(text_col).alias("text"))
    corpus_counts = _corpus_counts(texts, counted, needed, order).persist()
    total = corpus_counts.where("kind = 'total'").agg(F.sum("n")).first()[0] or 1
    everywhere = corpus_counts.where("kind = 'word'").select(F.col("text").alias("word"), "n")

    lower = corpus_counts.where("kind = 'gram'").groupBy(F.expr("substring(text, 2)").alias("gram")).agg(F.count("*").alias("n")).persist()
    after = lower.groupBy(F.expr("left(gram, length(gram) - 1)").alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    known = lower.join(needed, "gram", "left_semi").toArrow()
    lower_counts = dict(zip(known["gram"].to_pylist(), known["n"].to_pylist()))
    contexts = after.join(needed, "gram", "left_semi").toArrow().to_pandas()
    letters = max(1, lower.where("length(gram) = 1").count())

    table = counted.join(everywhere, "word", "left").select("word", "n0", "n1", F.coalesce("n", F.col("n0") + F.col("n1")).alias("n")).toArrow().to_pandas()
    words = {c: {word: n for word, n in zip(table.word, table[f"n{c}"]) if n} for c in (0, 1)}
    _kneser_ney(model, words, lower_counts, dict(zip(contexts.gram, contexts.n)), dict(zip(contexts.gram, contexts.kinds)), letters)
    lean = np.array([model.spelling(word) for word in table.word])
    differences, model.unseen = _difference(table[["n0", "n1"]].to_numpy("float64").T, table.n.to_numpy("float64") / total, lean)
    model.words = dict(zip(table.word, differences.tolist()))
    del table, words, lean, differences, lower_counts, known, contexts  # the driver needs the room to send the model
    for kept in (counted, corpus_counts, lower, needed):
        kept.unpersist()

    shipped = sample.sparkSession.sparkContext.broadcast(model)
    names = ["telling", "ratio", "mean", "size", "pair"]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*shipped.value.measure(text), toxic) for text, toxic in zip(batch.text, batch.toxic)], columns=[*names, "toxic"])

    scale = sample.where(held).select("text", "toxic").mapInPandas(measured, ", ".join(f"{name} double" for name in names) + ", toxic int").toPandas()
    sample.unpersist()
    if scale.toxic.nunique() == 2:
        model.weights = _calibrate(scale[names].to_numpy(), scale.toxic.to_numpy())
    return model


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Score from 0 to 1 of a text column; over 0.5 the text is more likely toxic. Null counts as empty."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.score(text) for text in texts], dtype="float64")

    return score(text)
