"""N-gram Jaccard join by chosen paths.

Texts become sets of hashed word n-grams. A run sends each set down a path of
its own n-grams: level by level the one that this run's random order puts
first. Sets on the same path share these n-grams. A bucket of sets is split by
the next level while it is large; a small one is compared by brute force on
short sketches. Runs are repeated until a pair at the threshold is found with
the wanted probability. What the buckets link is then compared exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.llm.groups import connected_components, tiles

LEVELS = 4
#: Buckets up to this size are compared by brute force.
SMALL_BUCKET = 40
#: Rows of one group that are compared exactly at once, against as many others.
BLOCK_ROWS = 100
#: N-grams whose occurrence is held as a dense matrix at once.
MATRIX_COLUMNS = 8192
#: Characters whose words are hashed at once.
HASHED_AT_ONCE = 1 << 20

_white_space = re.compile(r"\s")


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold shared a path to the last level with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**LEVELS))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of about ``HASHED_AT_ONCE`` characters, cut at white space."""
    start = 0
    while len(text) - start > HASHED_AT_ONCE and (space := _white_space.search(text, start + HASHED_AT_ONCE)):
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


def _word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """A 64-bit hash of each word of each text. Few words are held at a time, however many or long the texts are."""
    held, n_held = [], 0

    def hashed() -> Iterator[np.ndarray]:
        words = [text.split() for text in held]
        flat = np.array([word for own in words for word in own], dtype=object)
        hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
        return iter(np.split(hashes, np.cumsum([len(own) for own in words])[:-1]))

    for text in texts:
        text = text or ""
        if n_held + len(text) > HASHED_AT_ONCE and held:
            yield from hashed()
            held, n_held = [], 0
        if len(text) > HASHED_AT_ONCE:
            yield np.concatenate([pd.util.hash_array(np.array(words, dtype=object), categorize=False) for piece in _pieces(text) if (words := piece.split())] or [np.empty(0, np.uint64)])
        else:
            held.append(text)
            n_held += len(text)
    if held:
        yield from hashed()


def ngram_sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    """Sorted different 64-bit n-gram hashes of each text. A shorter text is one n-gram; one without words has none."""
    for part in _word_hashes(texts):
        n = max(1, len(part) - size + 1) if len(part) else 0
        grams = np.zeros(n, np.uint64)
        for place in range(min(size, len(part))):
            grams = _mixed(grams + part[place:place + n] + np.uint64(1))
        yield np.unique(grams)


def _marks(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each random order the n-gram that comes first, as 32 bits."""
    firsts = [((grams[at:at + 4096, None] * factors) >> np.uint64(32)).min(axis=0) for at in range(0, len(grams), 4096)]
    return np.min(firsts, axis=0).astype("<u4")


def _bucket_links(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links of sets whose sketches agree often enough."""
    for batch in batches:
        left, right = [], []
        for members in batch.members:
            ids = np.array([member["id"] for member in members])
            marks = np.array([np.frombuffer(member["marks"], "<u4") for member in members])
            alike = (marks[:, None] == marks[None]).mean(axis=2) >= least
            a, b = np.nonzero(np.triu(alike, 1))
            left.append(ids[a])
            right.append(ids[b])
        yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)} if left else {"a": [], "b": []}, dtype="int64")


def _exact_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each set of a tile: how many others reach the threshold, and the smallest id that these links lead to."""
    rows = rows.sort_values("id", ignore_index=True)
    sets = [np.frombuffer(grams, "<u8") for grams in rows.grams]
    sizes = np.array([len(own) for own in sets])
    _, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), seen[columns] > 1
    owner, columns = owner[shared], columns[shared]
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], np.cumsum(np.diff(columns[order], prepend=-1) != 0) - 1
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, MATRIX_COLUMNS):
        lo, hi = np.searchsorted(columns, (first, first + MATRIX_COLUMNS))
        holds = np.zeros((len(sets), min(MATRIX_COLUMNS, int(columns[-1]) + 1 - first)), np.float32)
        holds[owner[lo:hi], columns[lo:hi] - first] = 1
        common += holds @ holds.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    if rows.tile_a[0] != rows.tile_b[0]:
        linked &= rows.block.to_numpy()[:, None] != rows.block.to_numpy()
    np.fill_diagonal(linked, False)
    return pd.DataFrame({"id": rows.id, "reached": rows.id.to_numpy()[smallest_reached(linked)], "n_links": linked.sum(axis=1)})


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] < 0:
            front = np.array([start])
            while len(front):
                first[front] = start
                front = np.flatnonzero(linked[front].any(axis=0) & (first < 0))
    return first


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                  threshold: float = 0.8, recall: float = 0.99) -> DataFrame:
    """id, class_id, n_links and n_copies of every row: which texts are alike by the Jaccard similarity of their word n-grams.

    Texts with the same n-grams are copies: one of them, the smallest id, is
    compared for all. ``n_links`` counts the other different texts linked
    directly, ``n_copies`` the rows with the same n-grams. ``class_id`` is the
    smallest id that links lead to. Rows without words or without an id link
    with nothing and are a class of their own. Ids are integers, one text each.
    """
    runs = runs_for(threshold, recall)
    factors = np.random.default_rng(7).integers(1, 2**63, runs * LEVELS, dtype=np.uint64) | np.uint64(1)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            keys, marks = zip(*((int(_mixed(own * np.uint64(0xC2B2AE3D27D4EB4F)).sum() >> np.uint64(1)), _marks(own, factors).tobytes()) if len(own) else (None, None)
                                for own in ngram_sets(batch.text, ngram)))
            yield pd.DataFrame({"id": batch.id, "key": pd.array(keys, "Int64"), "marks": marks})

    signed = texts.where("id is not null").mapInPandas(signatures, "id long, key long, marks binary").checkpoint()
    copies = signed.where("key is not null").groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_copies"))
    first = signed.join(copies, (signed.id == copies.first_id) & (signed.key == copies.key)).select("id", "marks").distinct().checkpoint()

    # A run's marks lie side by side, so the first ones of them are the path to each level.
    width = 4 * LEVELS
    level = first.select("id", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"), "marks").select(
        "id", "run", F.expr(f"substring(marks, run * {width} + 1, {width})").alias("trail"))
    buckets, chains = [], []
    for depth in range(1, LEVELS + 1):
        level = level.withColumn("path", F.xxhash64("run", F.substring("trail", 1, 4 * depth)))
        sizes = level.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least_id")).where("n > 1")
        level = level.join(sizes, "path").checkpoint()
        buckets.append(level.where(F.col("n") <= SMALL_BUCKET).select("id", F.col("path").alias("bucket")))
        large = level.where(F.col("n") > SMALL_BUCKET)
        if depth == LEVELS:  # so much in common: one group for the exact comparison
            chains.append(large.select(F.col("least_id").alias("a"), F.col("id").alias("b")))
        level = large.select("id", "run", "trail")
    small = buckets[0]
    for bucket in buckets[1:]:
        small = small.union(bucket)
    # Sketches err by about 0.05 at the threshold, so a pair may fall short of it by 0.2.
    found = small.join(first, "id").groupBy("bucket").agg(F.collect_list(F.struct("id", "marks")).alias("members")).select("members").mapInPandas(
        lambda batches: _bucket_links(batches, threshold - 0.2), "a long, b long")
    candidates = connected_components(found.union(chains[0]), "a", "b")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(grams=[own.astype("<u8").tobytes() for own in ngram_sets(batch.text, ngram)])

    sets = texts.join(candidates, texts.id == candidates.node).select("id", "component", "text").mapInPandas(
        grams, "id long, component long, grams binary").dropDuplicates(["id"])
    compared = tiles(sets, ["component"], F.xxhash64("id"), BLOCK_ROWS).groupBy("component", "tile_a", "tile_b").applyInPandas(
        lambda rows: _exact_links(rows, threshold), "id long, reached long, n_links long").checkpoint()
    links = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(compared, "id", "reached")
    known = copies.join(links, F.col("first_id") == links.id, "left").drop("id").join(classes, F.col("first_id") == classes.node, "left").select(
        "key", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "first_id").alias("class_id"))
    result = signed.select("id", "key").join(known, "key", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
    nameless = texts.where("id is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return result.union(nameless).withColumnRenamed("id", id_col)
