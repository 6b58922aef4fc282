"""Replays of the original archiver's own decisions, for parity checks.

The original judges lateness per aggregating task after re-keying, and emits
each window's whole payload so far every time its hold-back period ends,
appending every emission to the object. These jobs reproduce both on tables
under a stated arrival model, so that their results can be compared with the
per-partition rule and with what the archive stores.

Arrival model: each topic partition is consumed at a steady rate over its
offset range, so a record's arrival position is the fraction of its
partition's offsets before it; records of all partitions merge in that order
(ties by partition). A group key is handled by the task of the partition that
Kafka's default partitioner gives it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.functions.partitioning import key_partition
from eventarc.operators import archive, lateness, records, routing
from eventarc.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITION_SCALE = 1 << 40
# Blocks of arrival numbers per task clock; each is sorted in one task.
_ARRIVAL_BLOCKS = 1 << 18


def _arrivals(spark: SparkSession, data_dir: str, settings: Settings, tasks: int | None) -> tuple[DataFrame, int]:
    """Valid records (copies removed) with task and arrival number, and the arrival numbers a block holds."""
    lines = records.distinct_records(archive.event_lines(tables.read_messages(spark, data_dir), settings))
    ranges = lines.groupBy("partition_id").agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    # One row per topic partition.
    ranges = ranges.withColumn("_rank", F.row_number().over(Window.orderBy("partition_id")) - 1)
    n_partitions = max(ranges.count(), 1)
    ranged = lines.join(routing.checked_small(ranges, settings.max_broadcast_rows, "partition ranges"),
                        "partition_id")
    position = ((F.col("seq") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1)) * F.lit(_POSITION_SCALE))
    arrival = F.floor(position).cast("long") * F.lit(n_partitions) + F.col("_rank")
    placed = ranged.withColumn("task", key_partition(F.col("group_key"), tasks or n_partitions)).withColumn(
        "arrival", arrival).drop("_lo", "_hi", "_rank")
    return placed, _POSITION_SCALE // _ARRIVAL_BLOCKS * n_partitions


def reference_lateness_replay(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                              tasks: int | None = None) -> DataFrame:
    """Late decisions per aggregating task next to the per-partition rule, record by record."""
    arrivals, block_size = _arrivals(spark, data_dir, settings, tasks)
    arrivals = records.materialize(arrivals)
    by_task = lateness.late_flags(
        arrivals.select(F.col("task").alias("partition_id"), F.col("arrival").alias("seq"), "ts",
                        F.col("partition_id").alias("_pid"), F.col("seq").alias("_seq"), "group_key"),
        settings, block_size=block_size).select(
        F.col("_pid").alias("partition_id"), F.col("_seq").alias("seq"), F.col("partition_id").alias("task"),
        "group_key", F.col("stream_time").alias("task_stream_time"), F.col("late").alias("late_by_task"))
    by_partition = lateness.late_flags(arrivals.select("partition_id", "seq", "ts"), settings).select(
        "partition_id", "seq", "ts", "window_end", F.col("late").alias("late_by_partition"))
    joined = by_partition.join(by_task, ["partition_id", "seq"])
    return joined.select("partition_id", "seq", "ts", "group_key", "task", "window_end", "task_stream_time",
                         "late_by_task", "late_by_partition",
                         (F.col("late_by_task") == F.col("late_by_partition")).alias("agree"))


EMISSIONS = StructType([
    StructField("group_key", StringType()),
    StructField("window_start", TimestampType()),
    StructField("emission_no", LongType()),
    StructField("emitted_at", TimestampType()),
    StructField("n_events", LongType()),
    StructField("payload_length", LongType()),
    StructField("appended_bytes", LongType()),
])

_REL_BITS = 42  # room for a window's clock span in ms (its hold, lateness and grace are seconds)


def _hold_emissions(hold_ms: int):
    """Emissions of windows from per-clock totals sorted by (key, window, clock).

    Each input row is one clock value of one window with the count, UTF-16
    length and UTF-8 bytes of the records taken at it. A hold starts at the
    first clock after an emission and ends ``hold_ms`` later; the emission
    covers every record before the first clock at or past that end. Records
    at one clock are never split: the clock only moves forward inside a hold.
    All windows of a frame advance together, one hold per round, so the
    number of rounds is the largest number of emissions of one window.
    """

    def emit(frame: pd.DataFrame) -> pd.DataFrame:
        keys, starts = frame["group_key"].to_numpy(), frame["window_start"].to_numpy()
        clock = frame["clock_ms"].to_numpy(dtype="int64")
        new_window = np.ones(len(frame), dtype=bool)
        new_window[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1])
        window = np.cumsum(new_window) - 1
        first = np.flatnonzero(new_window)
        end = np.append(first[1:], len(frame))
        base = np.concatenate([[0], np.cumsum(frame["n"].to_numpy(dtype="int64"))])
        base_len = np.concatenate([[0], np.cumsum(frame["utf16_len"].to_numpy(dtype="int64"))])
        base_bytes = np.concatenate([[0], np.cumsum(frame["utf8_bytes"].to_numpy(dtype="int64"))])
        rel = clock - clock[first][window]
        if len(first) >= 1 << (63 - _REL_BITS) or rel.max(initial=0) + hold_ms >= 1 << _REL_BITS:
            raise ValueError("frame too large for the packed window/clock order")
        order = (window.astype("int64") << _REL_BITS) | rel
        out = []
        ids, at, no = np.arange(len(first)), first.copy(), 1
        while len(ids):
            held_since = clock[at]
            nxt = np.searchsorted(order, (ids.astype("int64") << _REL_BITS) | (rel[at] + hold_ms), side="left")
            nxt = np.minimum(nxt, end[ids])
            last = nxt - 1
            n = base[nxt] - base[first[ids]]
            out.append(pd.DataFrame({
                "group_key": keys[first[ids]],
                "window_start": starts[first[ids]],
                "emission_no": np.full(len(ids), no, dtype="int64"),
                "emitted_at": pd.to_datetime(np.maximum(clock[last], held_since + hold_ms), unit="ms"),
                "n_events": n,
                # lines joined by newlines; each append also ends in one
                "payload_length": base_len[nxt] - base_len[first[ids]] + n - 1,
                "appended_bytes": base_bytes[nxt] - base_bytes[first[ids]] + n,
            }))
            more = nxt < end[ids]
            ids, at, no = ids[more], nxt[more], no + 1
        if not out:
            return pd.DataFrame({f.name: [] for f in EMISSIONS.fields})
        return pd.concat(out, ignore_index=True)

    def emissions(frames):
        carry = None
        for frame in frames:
            if carry is not None:
                frame = pd.concat([carry, frame], ignore_index=True)
            if not len(frame):
                continue
            keys, starts = frame["group_key"].to_numpy(), frame["window_start"].to_numpy()
            cut = len(frame)
            while cut > 0 and keys[cut - 1] == keys[-1] and starts[cut - 1] == starts[-1]:
                cut -= 1
            # the last window may go on in the next frame; it is bounded (see below)
            carry, done = frame.iloc[cut:].reset_index(drop=True), frame.iloc[:cut].reset_index(drop=True)
            if len(done):
                yield emit(done)
        if carry is not None and len(carry):
            yield emit(carry)

    return emissions


def cumulative_append_replay(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                             tasks: int | None = None) -> DataFrame:
    """What the original appends: every emission of each window's whole payload so far.

    A window's first update starts a hold of one window length of stream
    time; when the hold ends the payload so far is emitted (and appended to
    the object), and the next update starts a new hold. Records the task
    judges late are dropped, as there.

    Only sizes are reported, so payloads are never built. Records are first
    totalled per window and clock value (map-side, so a hot key costs no
    more): a kept record's clock lies in [window start, window end + grace),
    which bounds the rows of one window by (window + grace) in milliseconds
    however many records it holds.
    """
    arrivals, block_size = _arrivals(spark, data_dir, settings, tasks)
    timed = lateness.late_flags(
        arrivals.select(F.col("task").alias("partition_id"), F.col("arrival").alias("seq"), "ts",
                        "group_key", "window_start", "line"),
        settings, block_size=block_size)
    per_clock = (timed.filter(~F.col("late"))
                 .groupBy("group_key", "window_start", F.unix_millis("stream_time").alias("clock_ms"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(layout.utf16_length(F.col("line"))).alias("utf16_len"),
                      F.sum(layout.utf8_bytes(F.col("line"))).alias("utf8_bytes")))
    # One pass over windows sorted by clock; no Python call per window.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    emitted = (per_clock.repartition(tasks, "group_key", "window_start")
               .sortWithinPartitions("group_key", "window_start", "clock_ms")
               .mapInPandas(_hold_emissions(settings.window_seconds * 1000), EMISSIONS))
    laid_out = archive.add_layout(emitted.withColumn("window_end", layout.add_seconds(
        F.col("window_start"), settings.window_seconds)), _latest_folder(spark, data_dir, settings),
        settings.slot_seconds, settings)
    return laid_out.select("group_key", "window_start", "emission_no", "emitted_at", "object_name", "n_events",
                           "payload_length", "appended_bytes")


def _latest_folder(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    latest = routing.latest_version(tables.read_config_versions(spark, data_dir), settings)
    return settings.folder if settings.folder is not None else latest.folder

