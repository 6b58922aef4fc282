"""Ranked search by range maxima of posting lists.

In each segment of a positional index, every posting of a query's words gets the
score that it adds to its document. Sparse tables give the largest such score of
a word in any range of documents. A range's words added up bound what its best
document can reach, so the search goes on where this bound is highest: it scores
the document of the largest single posting there, and goes on with the ranges to
its left and right. It ends when no range can reach the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventarc.llm.postings import QueryBlock, places, postings_of, query_blocks

#: Ranges that are split at once.
RANGES_AT_ONCE = 64


class ImpactLists:
    """The scores that the words of a block add to the documents of one segment."""

    def __init__(self, table: pa.Table, block: QueryBlock, weights: np.ndarray, n_docs: int, n_words: int):
        listed = table.filter(table["term"].is_valid()).combine_chunks()
        documents = table.filter(table["number"].is_valid()).sort_by("number").combine_chunks()
        self.ids = documents["id"].combine_chunks()
        lengths = documents["n_words"].to_numpy()
        known, place = np.unique(lengths, return_inverse=True)
        norms = np.array([8 * (10 + 90 * int(n) * n_docs // n_words) for n in known], "int64")[place]
        terms = np.searchsorted(block.terms, listed["term"].to_numpy())
        every, sizes = places(listed["postings"].combine_chunks())
        keys = (np.repeat(np.arange(len(terms)), sizes) << 32) + (every >> 32)
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times = np.diff(np.append(firsts, len(keys)))
        self.keys = keys[firsts]
        self.scores = np.append(weights[terms][self.keys >> 32] * (1_000_000_000 * times // (1000 * times + norms[self.keys & 0xFFFFFFFF])), 0)
        self.list_of = np.full(len(block.terms), -1)
        self.list_of[terms] = np.arange(len(terms))
        self.ends = np.searchsorted(self.keys, np.arange(1, len(terms) + 1) << 32)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.tops = self._sparse_tables()

    def _sparse_tables(self) -> np.ndarray:
        """Row k holds, for each posting, the first one with the highest score among it and the 2**k - 1 after it."""
        longest = int((self.ends - self.starts).max(initial=1))
        tops = np.empty((longest.bit_length(), len(self.scores)), "int32")
        tops[0] = np.arange(len(self.scores))
        for level in range(1, len(tops)):
            left = tops[level - 1]
            right = np.concatenate([left[1 << (level - 1):], np.full(1 << (level - 1), len(self.scores) - 1, "int32")])[:len(left)]
            tops[level] = np.where(self.scores[right] > self.scores[left], right, left)
        return tops

    def _highest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score of each range of postings, 0 for an empty one, and where it stands."""
        size = np.maximum(end - start, 1)
        level = np.frexp(size)[1] - 1
        left, right = self.tops[level, start], self.tops[level, end - (1 << level)]
        top = np.where(self.scores[right] > self.scores[left], right, left)
        return np.where(end > start, self.scores[top], 0), top

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents for different terms; of equal ones those with the lowest numbers."""
        lists = self.list_of[terms]
        lists = lists[lists >= 0]
        numbers, scores = np.empty(0, "int64"), np.empty(0, "int64")
        if not len(lists):
            return numbers, scores
        begin, start, end = np.zeros(1, "int64"), self.starts[lists][None], self.ends[lists][None]
        high, top = self._highest(start, end)
        bound, split = high.sum(axis=1), top[np.arange(1), high.argmax(axis=1)]
        while len(bound):
            chosen = np.lexsort((begin, -bound))
            now, later = chosen[:RANGES_AT_ONCE], chosen[RANGES_AT_ONCE:]
            document = self.keys[split[now]] & 0xFFFFFFFF
            at = np.searchsorted(self.keys, (lists << 32) + document[:, None])
            holds = self.keys.take(at, mode="clip") == (lists << 32) + document[:, None]
            numbers = np.concatenate([numbers, document])
            scores = np.concatenate([scores, np.where(holds, self.scores[at], 0).sum(axis=1)])
            order = np.lexsort((numbers, -scores))[:k]
            numbers, scores = numbers[order], scores[order]
            new_start, new_end = np.concatenate([start[now], at + holds]), np.concatenate([at, end[now]])
            high, top = self._highest(new_start, new_end)
            begin = np.concatenate([begin[later], begin[now], document + 1])
            bound = np.concatenate([bound[later], high.sum(axis=1)])
            split = np.concatenate([split[later], top[np.arange(len(high)), high.argmax(axis=1)]])
            start, end = np.concatenate([start[later], new_start]), np.concatenate([end[later], new_end])
            open_ = bound > 0
            if len(numbers) == k:
                open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (begin < numbers[-1]))
            begin, bound, split, start, end = begin[open_], bound[open_], split[open_], start[open_], end[open_]
        return numbers[scores > 0], scores[scores > 0]


def rank_documents(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10) -> DataFrame:
    """item_id, rank, id and score of the ``k`` indexed documents that match each item best.

    A word that few documents hold weighs more, and counts less with each repetition and in longer documents; all
    scores are integers. Equal scores are ranked by id, null ids last. Documents that share no weighty word with an item are
    not ranked for it. Rows of items that repeat an id are each ranked for.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = index.where("number is not null")
    n_docs, n_words = documents.where("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    schema = StructType([StructField("item", LongType()), StructField("item_id", items.schema[id_col].dataType),
                         StructField("id", index.schema["id"].dataType), StructField("score", LongType())])
    arrow = to_arrow_schema(schema)

    def search_for(block: QueryBlock, weights: np.ndarray, n_before: int) -> Callable[[pa.Table], pa.Table]:
        def search(table: pa.Table) -> pa.Table:
            lists = ImpactLists(table, block, weights, n_docs, n_words)
            numbers, scores = zip(*(lists.best(np.unique(block.words[start:end]), k) for start, end in zip(block.bounds[:-1], block.bounds[1:])))
            item = np.repeat(np.arange(len(numbers)), [len(own) for own in numbers])
            return pa.table([pa.array(item + n_before), block.ids.take(pa.array(item)), lists.ids.take(pa.array(np.concatenate(numbers))), pa.array(np.concatenate(scores))], schema=arrow)

        return search

    found = index.sparkSession.createDataFrame([], schema)
    n_before = 0
    for block in query_blocks(items, id_col, text_col):
        listed = postings_of(index, block)
        holders = dict(listed.groupBy("term").agg(F.sum("n_docs")).toLocalIterator())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(term, 0) + 1))) for term in block.terms.tolist()], "int64")
        rows = listed.select("segment", "term", "postings").unionByName(documents.select("segment", "number", "id", "n_words"), allowMissingColumns=True)
        found = found.union(rows.groupBy("segment").applyInArrow(search_for(block, weights, n_before), schema))
        n_before += len(block.ids)
    best_first = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")
