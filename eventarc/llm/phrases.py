"""Find the passages of a benchmark in a corpus through a positional index.

Every run of ten words of a benchmark text is a phrase. In each segment of the
index its words' lists are intersected, each moved back by the word's place in
the phrase, from the rarest word on; what is left are the places where the
phrase begins. Most phrases end with their first two lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from eventarc.llm.postings import QueryBlock, places, postings_of, query_blocks


def _begins(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase begins, given the places of its words in order, and the places of its rarest word there."""
    order = sorted(range(len(lists)), key=lambda at: len(lists[at]))
    anchors = lists[order[0]]
    begins = anchors - order[0]
    for at in order[1:]:
        if not len(begins):
            break
        least = begins + (at - slack)
        found = lists[at].take(np.searchsorted(lists[at], least), mode="clip")
        kept = (found >= least) & (found <= least + 2 * slack)
        begins, anchors = begins[kept], anchors[kept]
    return begins, anchors


def _matches(table: pa.Table, block: QueryBlock, window: int, slack: int) -> tuple[np.ndarray, ...]:
    """item, document, first and last word of every passage of a segment that phrases of an item cover without a gap."""
    table = table.combine_chunks()
    found = np.searchsorted(block.terms, table["term"].to_numpy())
    every, lengths = places(table["postings"].combine_chunks())
    ends = np.zeros(len(block.terms), "int64")
    sizes = ends.copy()
    ends[found], sizes[found] = np.cumsum(lengths), lengths
    missing = np.concatenate([[0], np.cumsum(sizes[block.words] == 0)])
    parts = []
    for item, (start, end) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
        size = min(window, end - start)
        if not size:
            continue
        at = np.arange(start, end - size + 1)
        for first in at[missing[at + size] == missing[at]]:
            words = block.words[first:first + size]
            begins, anchors = _begins([every[ends[word] - sizes[word]:ends[word]] for word in words], slack)
            if len(begins):
                document = anchors >> 32
                begin = begins - (document << 32)
                parts.append((np.full(len(begins), item), document, np.maximum(begin, 0), begin + size - 1))
    if not parts:
        return (np.empty(0, "int64"),) * 4
    item, document, first, last = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((first, document, item))
    item, document, first, last = item[order], document[order], first[order], last[order]
    opens = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (document[1:] != document[:-1]) | (first[1:] > last[:-1] + 1)]))
    return item[opens], document[opens], first[opens], np.maximum.reduceat(last, opens)


def find_passages(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10, slack: int = 0) -> DataFrame:
    """segment, number, item_id, first and last: the words of indexed documents that repeat ``window`` words of an item.

    Overlapping matches of one item are one row. An item with fewer words is one phrase; one without words matches
    nothing. With ``slack``, a match is a place where each word of the phrase stands at most so many words from where
    the rarest one puts it. Item ids may repeat; their rows are searched for one by one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([StructField("segment", LongType()), StructField("number", IntegerType()), StructField("item_id", items.schema[id_col].dataType),
                         StructField("first", LongType()), StructField("last", LongType())])
    arrow = to_arrow_schema(schema)

    def search_for(block: QueryBlock) -> Callable[[pa.Table], pa.Table]:
        def search(table: pa.Table) -> pa.Table:
            item, document, first, last = _matches(table, block, window, slack)
            segment = pa.array(np.full(len(item), table["segment"][0].as_py()))
            return pa.table([segment, pa.array(document.astype("int32")), block.ids.take(pa.array(item)), pa.array(first), pa.array(last)], schema=arrow)

        return search

    found = index.sparkSession.createDataFrame([], schema)
    for block in query_blocks(items, id_col, text_col):
        found = found.union(postings_of(index, block).select("segment", "term", "postings").groupBy("segment").applyInArrow(search_for(block), schema))
    return found


def contamination(index: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """id, n_words, n_hit and items of every indexed document: how many words lie in passages of ``items``, and of which ones.

    A word in passages of several items is hit once. ``items`` holds their ids in ascending order, and is empty for a clean document.
    """
    key = ["segment", "number"]
    spans = find_passages(index, items, window=window)
    before = Window.partitionBy(*key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(before), F.lit(-1))), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy(*key).agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    documents = index.where("number is not null").select(*key, "id", "n_words")
    none = F.array().cast(hits.schema["items"].dataType)
    return documents.join(hits, key, "left").select("id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
