"""A positional inverted index of texts, kept as one table.

The documents of a task are gathered into segments of a few million words. A
segment has a row for each of its documents and a row for each different word,
with every place where the word stands. Segments are built where the texts
are read, without a shuffle, and searched one by one, so neither a common word
nor a large corpus makes a long list.

Words are runs of ASCII letters, digits and characters outside ASCII; A-Z count
as a-z. They are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

#: A segment is closed once it has so many words.
SEGMENT_WORDS = 2_000_000
#: Texts are taken up in slices of about so many bytes, to bound a worker's memory.
SLICE_BYTES = 1 << 22
#: Query texts are searched for in blocks of about so many words.
BLOCK_WORDS = 1_000_000

_HASHED_AT_ONCE = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15


def _folded() -> np.ndarray:
    """Each byte as it counts in a word: A-Z as a-z, 0 for bytes that part words."""
    table = np.arange(256, dtype=np.uint8)
    inside = (table >= 128) | np.isin(table, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
    table[~inside] = 0
    table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


_FOLDED = _folded()
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, n_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, so many at a time that the texts of ``column`` have about ``n_bytes``; at least one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("int64"))
    start = 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + n_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in order, and how many words each text has. A null text has none."""
    if not len(texts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    folded = _FOLDED[data]
    inside = np.concatenate([[False], folded != 0, [False]])
    parted = np.zeros(len(data) + 1, bool)  # before which bytes a text begins
    parted[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | parted))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | parted))
    hashes = np.empty(len(starts), np.uint64)
    longest = max(_HASHED_AT_ONCE, int((ends - starts).max(initial=0)))
    powers, inverse = _powers(_FACTOR, longest), _powers(pow(_FACTOR, -1, 2**64), longest)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _HASHED_AT_ONCE, side="right")))
        begin = starts[first]
        values = _BYTE_VALUES[folded[begin:ends[last - 1]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:len(values)], dtype=np.uint64)])
        own = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[own]) * inverse[own]
        first = last
    return hashes, np.diff(np.searchsorted(starts, offsets))


def places(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places in some rows' ``postings``, one list after the other, and the length of each list.

    A place is the document's number in the segment times 2**32, plus the word's number in the document.
    """
    lengths = pc.binary_length(lists).to_numpy(zero_copy_only=False).astype("int64") // 8
    steps = np.frombuffer(b"".join(lists.to_pylist()), "<i8")
    sums = np.cumsum(steps)
    firsts = (np.cumsum(lengths) - lengths)[lengths > 0]
    return sums - np.repeat(sums[firsts] - steps[firsts], lengths[lengths > 0]), lengths


def _segment_rows(number: int, ids: pa.Array, hashes: np.ndarray, n_words: np.ndarray, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    order = pc.sort_indices(ids).to_numpy()
    if (np.diff(order.astype("int64")) != 1).any():  # documents are numbered by their ids
        starts = (np.cumsum(n_words) - n_words)[order]
        ids, n_words = ids.take(pa.array(order)), n_words[order]
        hashes = hashes[np.repeat(starts - (np.cumsum(n_words) - n_words), n_words) + np.arange(len(hashes))]
    owner = np.repeat(np.arange(len(n_words)), n_words)
    place = (owner << 32) + np.arange(len(hashes)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    by_word = np.argsort(hashes, kind="stable")
    hashes, place = hashes[by_word], place[by_word]
    opens = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, bool)
    firsts = np.flatnonzero(opens)
    other_document = opens.copy()
    other_document[1:] |= place[1:] >> 32 != place[:-1] >> 32
    steps = np.diff(place, prepend=0)
    steps[firsts] = place[firsts]
    offsets = (np.append(firsts, len(hashes)) * 8).astype("int32")
    lists = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(steps.astype("<i8"))])

    def rows(n: int, **columns) -> pa.RecordBatch:
        columns["segment"] = pa.array(np.full(n, number, "int64"))
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    yield rows(len(n_words), number=pa.array(np.arange(len(n_words), dtype="int32")), id=ids, n_words=pa.array(n_words))
    if len(firsts):
        yield rows(len(firsts), term=pa.array(hashes[firsts].view("int64")), postings=lists,
                   n_docs=pa.array(np.add.reduceat(other_document, firsts, dtype="int64")))


def write_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Index all rows of ``docs`` in a new table at ``path``, and return it.

    Rows of documents hold segment, number, id and n_words; those of words hold segment, term, n_docs and postings.
    Each row of ``docs`` is a document of its own, whatever its id; a null text has no words.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([
        StructField("segment", LongType()), StructField("number", IntegerType()), StructField("id", docs.schema["id"].dataType), StructField("n_words", LongType()),
        StructField("term", LongType()), StructField("n_docs", LongType()), StructField("postings", BinaryType())])
    arrow = to_arrow_schema(schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, n_held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, n_words = word_hashes(part["text"])
                held.append((part["id"], hashes, n_words))
                n_held += len(hashes) + len(n_words)
                if n_held >= segment_words:
                    yield from _closed(number, held, arrow)
                    number, held, n_held = number + 1, [], 0
        if held:
            yield from _closed(number, held, arrow)

    docs.mapInArrow(segments, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _closed(number: int, held: list, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    ids, hashes, n_words = zip(*held)
    return _segment_rows(number, pa.concat_arrays(ids), np.concatenate(hashes), np.concatenate(n_words), schema)


@dataclass(frozen=True)
class QueryBlock:
    """Some query texts as words: those of text ``i`` are ``terms[words[bounds[i]:bounds[i + 1]]]``, with ``terms`` sorted."""

    ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


def query_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[QueryBlock]:
    """The stated query set in blocks of bounded size, small enough to be sent to every task."""
    from pyspark.sql.pandas.types import to_arrow_type

    items = items.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = items.schema["id"].dataType

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, n_words = word_hashes(part["text"])
                parts = [own.tobytes() for own in np.split(hashes.view("int64").astype("<i8"), np.cumsum(n_words)[:-1])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(parts, pa.binary())], ["id", "words"])

    def block(ids: list, texts: list[np.ndarray]) -> QueryBlock:
        terms, words = np.unique(np.concatenate(texts), return_inverse=True)
        return QueryBlock(pa.array(ids, to_arrow_type(kind)), terms, words, np.cumsum([0, *map(len, texts)]))

    ids, texts, n_words = [], [], 0
    for row in items.mapInArrow(hashed, StructType([StructField("id", kind), StructField("words", BinaryType())])).toLocalIterator():
        ids.append(row.id)
        texts.append(np.frombuffer(row.words, "<i8"))
        n_words += len(texts[-1])
        if n_words >= BLOCK_WORDS:
            yield block(ids, texts)
            ids, texts, n_words = [], [], 0
    if ids:
        yield block(ids, texts)


def postings_of(index: DataFrame, block: QueryBlock) -> DataFrame:
    """Rows of the index for the words of a block; their number is bounded by the block, so they are broadcast."""
    import pandas as pd

    terms = index.sparkSession.createDataFrame(pd.DataFrame({"term": block.terms}), "term long")
    return index.where("term is not null").join(F.broadcast(terms), "term", "left_semi")
