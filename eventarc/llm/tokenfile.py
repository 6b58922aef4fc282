"""Token ids of a corpus in compressed files, coded by a range asymmetric numeral system (rANS).

A file row is a segment: some whole documents in ascending order of their ids.
Its documents share one static frequency table. Their ids, one after the other,
are cut into blocks that are coded on their own, each with ``LANES`` interleaved
coders that numpy runs side by side. A block starts at a checkpoint: its first
token, its byte range and a checksum are in the segment's directory, so any
block can be decoded without the ones before it.

Segments are rows of Parquet files, so Spark commits them as a whole or not at
all when an executor is lost.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventarc.llm.tokens import ids_of

SCALE = 18  # frequencies of a table sum to 2**SCALE, so it holds up to that many different ids
LOWEST = np.uint64(1 << 31)  # coder states stay in [2**31, 2**63)
LANES = 2048
BLOCK_TOKENS = 1 << 19
#: A segment ends with the document that reaches this many tokens.
SEGMENT_TOKENS = 1 << 22
WORD = np.uint64(32)
HEADER_BYTES = 24


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and their shares of 2**SCALE, each 1 at least."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts, total = counts[symbols], 1 << SCALE
    if len(symbols) > total:
        raise ValueError(f"a segment holds more than {total} different ids")
    shares = 1 + (counts * (total - len(symbols)) // counts.sum())
    shares[np.argmax(shares)] += total - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def encode_block(places: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> bytes:
    """Final states of all lanes, then the words they gave off, in the order in which decoding needs them."""
    states = np.full(LANES, LOWEST, np.uint64)
    words = []
    for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        now = places[at:at + LANES]
        state, share = states[:len(now)], shares[now]
        full = state >= share << np.uint64(63 - SCALE)
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> WORD, state)
        quotient = state // share
        states[:len(now)] = (quotient << np.uint64(SCALE)) + (state - quotient * share) + starts[now]
    return states.astype("<u8").tobytes() + b"".join(part.tobytes() for part in reversed(words))


def decode_block(data: bytes, n: int, shares: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The places in the table of the ``n`` tokens of a block."""
    states = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
    out, used = np.empty(n, "<u4"), 0
    for at in range(0, n, LANES):
        state = states[:min(LANES, n - at)]
        low = state & np.uint64((1 << SCALE) - 1)
        now = slots[low]
        out[at:at + len(now)] = now
        state = shares[now] * (state >> np.uint64(SCALE)) + low - starts[now]
        short = np.flatnonzero(state < LOWEST)
        state[short] = state[short] << WORD | words[used:used + len(short)]
        used += len(short)
        states[:len(state)] = state
    return out


def encode_segment(doc_ids: list[int], documents: list[bytes], n_unnamed: int = 0) -> bytes:
    """Documents of little-endian unsigned 32-bit ids as one segment. The first ``n_unnamed`` have no id of their own."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    symbols, shares = frequency_table(ids)
    wide = shares.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    place_of = np.zeros(int(symbols[-1]) + 1, "int64")
    place_of[symbols] = np.arange(len(symbols))
    places = place_of[ids]
    blocks = [encode_block(places[at:at + BLOCK_TOKENS], wide, starts) for at in range(0, len(ids), BLOCK_TOKENS)]
    directory = zlib.compress(b"".join((
        np.array(doc_ids, "<i8").tobytes(), np.array([len(own) // 4 for own in documents], "<u4").tobytes(),
        np.diff(symbols, prepend=np.uint32(0)).astype("<u4").tobytes(), shares.tobytes(),
        np.array([len(block) for block in blocks], "<u4").tobytes(), np.array([zlib.crc32(block) for block in blocks], "<u4").tobytes())))
    return struct.pack("<6I", len(doc_ids), n_unnamed, len(symbols), len(blocks), len(directory), zlib.crc32(directory)) + directory + b"".join(blocks)


def decode_segment(data: bytes) -> tuple[pd.Series, list[bytes]]:
    """The documents' ids, null where they have none, and their token ids. A block or directory that doesn't fit its checksum is an error."""
    n_docs, n_unnamed, n_symbols, n_blocks, size, checksum = struct.unpack_from("<6I", data)
    directory = data[HEADER_BYTES:HEADER_BYTES + size]
    if zlib.crc32(directory) != checksum:
        raise ValueError("the directory of a segment is damaged")
    directory, at, parts = zlib.decompress(directory), 0, []
    for kind, n in (("<i8", n_docs), ("<u4", n_docs), ("<u4", n_symbols), ("<u4", n_symbols), ("<u4", n_blocks), ("<u4", n_blocks)):
        parts.append(np.frombuffer(directory, kind, n, at))
        at += parts[-1].nbytes
    doc_ids, lengths, steps, shares, sizes, checksums = parts
    symbols, wide = np.cumsum(steps, dtype="<u4"), shares.astype(np.uint64)
    starts, slots = np.cumsum(wide) - wide, np.repeat(np.arange(n_symbols), shares)
    left, at, out = int(lengths.sum()), HEADER_BYTES + size, []
    for number, (length, expected) in enumerate(zip(sizes.tolist(), checksums.tolist())):
        block = data[at:at + length]
        if zlib.crc32(block) != expected:
            raise ValueError(f"block {number} of a segment is damaged")
        out.append(symbols[decode_block(block, min(left, BLOCK_TOKENS), wide, starts, slots)])
        left, at = left - BLOCK_TOKENS, at + length
    ids = np.concatenate(out).astype("<u4").tobytes()
    stops = 4 * np.cumsum(lengths, dtype="int64")
    return pd.Series(doc_ids, dtype="Int64").where(np.arange(n_docs) >= n_unnamed), [ids[stop - 4 * length:stop] for stop, length in zip(stops.tolist(), lengths.tolist())]


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize ``docs`` and write them to the new folder ``path`` in ascending order of their ids.

    Each document ends with ``end_id``. A null text is empty. Ids are integers;
    rows of the same id stay neighbours, though not in one task if there are many.
    Rows without an id come first.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, documents, n, n_unnamed = [], [], 0, 0

        def segment() -> pd.DataFrame:
            first = pd.array([None if n_unnamed else doc_ids[0]], dtype="Int64")
            return pd.DataFrame({"first_id": first, "n_tokens": [n], "data": [encode_segment(doc_ids, documents, n_unnamed)]})

        for batch in batches:
            for key, unnamed, ids in zip(batch.id.tolist(), batch.unnamed.tolist(), ids_of(batch.text, tokenizer_file)):
                doc_ids.append(key)
                n_unnamed += unnamed
                documents.append(ids + end)
                n += len(ids) // 4 + 1
                if n >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, documents, n, n_unnamed = [], [], 0, 0
        if doc_ids:
            yield segment()

    own = F.col(id_col).cast("long")
    rows = docs.select(own.isNotNull().alias("named"), F.coalesce(own, F.lit(0)).alias("id"), F.col(text_col).alias("text"))
    # The text's hash spreads many rows of one id, or without one, over several tasks.
    ordered = rows.repartitionByRange("named", "id", F.xxhash64("text")).sortWithinPartitions("named", "id")
    ordered.select("id", (~F.col("named")).alias("unnamed"), "text").mapInPandas(encode, "first_id long, n_tokens long, data binary").write.option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary, little-endian unsigned 32-bit) of every document."""
    segments = spark.read.parquet(path).select("first_id", "n_tokens", "data", F.struct("_metadata.file_path", "_metadata.row_index").alias("segment"))
    before = segments.select(F.col("segment").alias("own"), (F.sum("n_tokens").over(Window.orderBy("first_id", "segment")) - F.col("n_tokens")).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, before in zip(batch.data, batch.before):
                doc_ids, documents = decode_segment(data)
                lengths = np.array([len(ids) // 4 for ids in documents])
                yield pd.DataFrame({"doc_id": doc_ids, "start": before + np.cumsum(lengths) - lengths, "ids": documents})

    return segments.join(before, F.col("segment") == F.col("own")).select("data", "before").mapInPandas(decode, "doc_id long, start long, ids binary")
