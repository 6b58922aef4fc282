"""Per-partition stream clock as a custom stateful streaming operator.

For each topic partition, ``applyInPandasWithState`` keeps two things
across micro-batches and restarts: the partition's stream time
(largest event time of its valid records so far) and the ranges of offsets
processed. A row whose offset lies in one of them is a copy and is dropped; one
that comes after later offsets, as from files read out of order, is kept. Each record leaves
with its outcome: a reject reason, ``late``, or ``valid``.

Spark's own watermark is one clock for the whole stream; the archive judges
lateness per partition, which this operator reproduces exactly.

A partition's rows of one micro-batch meet in one task. It keeps only their
offsets and times in memory; the texts wait in a temporary file until the clock is
known, so the task's memory stays small however large a micro-batch is. Topic partitions
are keyed so that they spread evenly over the tasks; the busiest task sets the pace.
"""

from __future__ import annotations

import pickle
import sys
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLOCKED = StructType([
    StructField("partition_id", IntegerType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("raw", StringType()),
    StructField("reason", StringType()),
    StructField("missing_field", StringType()),
    StructField("client", StringType()),
    StructField("group_key", StringType()),
    StructField("line", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("stream_time", TimestampType()),
    StructField("late", BooleanType()),
    StructField("outcome", StringType()),
])
CLOCK_STATE = StructType([StructField("stream_ms", LongType()), StructField("ranges", BinaryType())])

_NO_TIME = np.iinfo(np.int64).min
FRAME_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Spark's Python worker lets go of a group's frames only some 57 at a time, so a stream's frames are kept small.
STREAM_FRAME_ROWS = 2500
#: Topic partitions below this number spread evenly over any number of tasks that divides ``EVEN_TASKS``.
EVEN_PARTITIONS = 256
EVEN_TASKS = 4800


def clock_key(spark: SparkSession, partition: Column) -> Column:
    """A key for each topic partition whose hash leads neighbouring partitions to different tasks.

    Few partitions hashed by their own numbers often meet in one task while others stay idle.
    The keys depend on nothing but the partition's number, so a restart finds its state.
    """
    found = (spark.range(100_000).groupBy(F.pmod(F.hash("id"), F.lit(EVEN_TASKS)).alias("place")).agg(F.min("id").alias("key"))
             .where(F.col("place") < EVEN_PARTITIONS).collect())
    keys = {row.place: row.key for row in found}
    table = F.array(*[F.lit(keys.get(number)).cast("long") for number in range(EVEN_PARTITIONS)])
    return F.coalesce(F.get(table, partition), partition.cast("long") + F.lit(1 << 40))


def _to_ms(values: pd.Series) -> np.ndarray:
    stamps = values if pd.api.types.is_datetime64_any_dtype(values.dtype) else pd.to_datetime(values)
    if getattr(stamps.dt, "tz", None) is not None:
        stamps = stamps.dt.tz_convert("UTC").dt.tz_localize(None)
    return stamps.astype("datetime64[ms]").astype("int64").to_numpy()


def _processed(ranges: np.ndarray, seqs: np.ndarray) -> np.ndarray:
    """Which offsets lie in ``ranges``: sorted rows of first and last offset."""
    at = np.searchsorted(ranges[:, 0], seqs, side="right") - 1
    return (at >= 0) & (seqs <= ranges[np.maximum(at, 0), 1]) if len(ranges) else np.zeros(len(seqs), bool)


def _with_offsets(ranges: np.ndarray, seqs: np.ndarray) -> np.ndarray:
    """``ranges`` and the offsets, as few ranges; offsets without a gap between them share one."""
    parts = np.concatenate([ranges, np.column_stack([seqs, seqs])])
    parts = parts[np.argsort(parts[:, 0], kind="stable")]
    opens = np.flatnonzero(np.concatenate([[True], parts[1:, 0] > parts[:-1, 1] + 1]))
    return np.column_stack([parts[opens, 0], np.maximum.reduceat(parts[:, 1], opens)])


class _Held:
    """Frames kept in a temporary file, to be read once more in the same order. The file goes with the last use of it."""

    def __init__(self):
        self.file = tempfile.TemporaryFile()
        self.sizes = []

    def add(self, frame: pd.DataFrame) -> None:
        data = pickle.dumps(frame, protocol=5)
        packed = pa.compress(data, "lz4", asbytes=True)
        self.file.write(packed)
        self.sizes.append((len(packed), len(data)))

    def __iter__(self) -> Iterator[pd.DataFrame]:
        self.file.seek(0)
        for packed, size in self.sizes:
            yield pickle.loads(pa.decompress(self.file.read(packed), size, "lz4"))


def _advance(grace_ms: int):
    def advance(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held, facts = _Held(), []
        for frame in frames:
            held.add(frame)
            facts.append((frame["seq"].to_numpy("int64"), _to_ms(frame["ts"]), _to_ms(frame["window_end"]), frame["reason"].isna().to_numpy()))
        seqs, ts_ms, end_ms, valid = map(np.concatenate, zip(*facts))
        stream_ms, stored = state.get if state.exists else (None, b"")
        ranges = np.frombuffer(stored, "int64").reshape(-1, 2)
        fresh = np.unique(seqs, return_index=True)[1]  # one row of each offset, in their order
        fresh = fresh[~_processed(ranges, seqs[fresh])]
        if not len(fresh):
            return
        start = _NO_TIME if stream_ms is None else int(stream_ms)
        clock = np.full(len(seqs), _NO_TIME)
        clock[fresh] = np.maximum.accumulate(np.concatenate([[start], np.where(valid, ts_ms, _NO_TIME)[fresh]]))[1:]
        late = valid & (clock != _NO_TIME) & (end_ms + grace_ms <= clock)
        new_clock = int(clock[fresh[-1]])
        state.update((None if new_clock == _NO_TIME else new_clock, _with_offsets(ranges, seqs[fresh]).tobytes()))
        taken = np.zeros(len(seqs), bool)
        taken[fresh] = True
        first = 0
        for frame in held:
            own = slice(first, first + len(frame))
            first += len(frame)
            times = np.where(clock[own] == _NO_TIME, np.datetime64("NaT"), clock[own].astype("datetime64[ms]"))
            frame = frame.assign(stream_time=pd.to_datetime(times), late=late[own],
                                 outcome=np.where(~valid[own], frame["reason"].fillna(""), np.where(late[own], "late", "valid")))[taken[own]]
            if len(frame):
                yield frame[[f.name for f in CLOCKED.fields]]

    return advance


def start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream of clocked records with small frames. A stream keeps the settings that it began with; the session gets its own back."""
    before = spark.conf.get(FRAME_ROWS)
    spark.conf.set(FRAME_ROWS, min(int(before), STREAM_FRAME_ROWS) if int(before) > 0 else STREAM_FRAME_ROWS)
    try:
        return writer.start()
    finally:
        spark.conf.set(FRAME_ROWS, before)


def clocked_records(stream: DataFrame, settings: Settings = DEFAULT, with_texts: bool = True) -> DataFrame:
    """Decode a stream of envelope rows and pass it through the partition clock.

    Without ``with_texts``, ``raw`` and ``line`` are null, for jobs that only count.
    """
    decoded = records.decode(stream.select("partition_id", "seq", "ts", "raw"), settings, with_line=with_texts,
                             keep_raw=with_texts)
    if not with_texts:
        decoded = decoded.withColumns({"raw": F.lit(None).cast("string"), "d": F.col("d").withField("line", F.lit(None).cast("string"))})
    window_start = layout.floor_time(F.col("ts"), settings.window_seconds)
    flat = decoded.select(
        "partition_id", "seq", "ts", "raw", F.col("d.reason").alias("reason"),
        F.col("d.missing_field").alias("missing_field"), *records.key_columns(settings),
        F.col("d.line").alias("line"), window_start.alias("window_start"),
        layout.add_seconds(window_start, settings.window_seconds).alias("window_end"))
    flat = flat.select("partition_id", "seq", "ts", "raw", "reason", "missing_field", "client", "group_key", "line",
                       "window_start", "window_end")
    keyed = flat.withColumn("clock_key", clock_key(stream.sparkSession, F.col("partition_id")))
    return keyed.groupBy("clock_key").applyInPandasWithState(
        _advance(settings.grace_seconds * 1000), CLOCKED, CLOCK_STATE, "append", GroupStateTimeout.NoTimeout)
