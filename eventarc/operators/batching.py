"""Windows and NDJSON batches.

A batch is one group key in one tumbling event-time window. Its payload is
the compact lines of its records joined by newlines, each topic partition's
lines in offset order (partitions ordered by id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout


def assign_window(df: DataFrame, settings: Settings = DEFAULT, ts: str = "ts") -> DataFrame:
    """Add the epoch-aligned, half-open window ``[window_start, window_end)``."""
    start = layout.floor_time(F.col(ts), settings.window_seconds)
    return (df.withColumn("window_start", start)
            .withColumn("window_end", layout.add_seconds(F.col("window_start"), settings.window_seconds)))


def ndjson_batches(lines: DataFrame) -> DataFrame:
    """One row per (group_key, window) with n_events, first/last ts and payload.

    ``lines`` holds group_key, window_start, window_end, partition_id, seq, ts
    and line, and may still hold exact copies of a record: copies share key
    and window, so they are removed here, in the one shuffle the batch needs
    (before it, by the map-side partial aggregate).
    """
    # A set, so copies collapse already in the map-side partial aggregate, even
    # when one record was copied many times.
    items = F.array_sort(F.collect_set(F.struct("partition_id", "seq", "line")))
    return (lines.groupBy("group_key", "window_start", "window_end")
            .agg(items.alias("_items"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("group_key", "window_start", "window_end",
                    F.size("_items").cast("long").alias("n_events"), "first_ts", "last_ts",
                    F.array_join(F.transform("_items", lambda x: x["line"]), "\n").alias("payload")))


def chunk_lines(lines: DataFrame, limit: int, block_offsets: int = 1 << 20,
                whole: tuple[str, ...] = ("group_key", "window_start"), order: tuple[str, ...] = ("partition_id",)) -> DataFrame:
    """Number each line's chunk: floor(bytes of the earlier lines of its ``whole`` / limit).

    Lines are ordered by (*order, seq) within a whole, a batch by default, and
    never split. ``before`` is the number of those earlier bytes.
    A hot whole is not sorted in one task: offsets are cut into blocks, a
    running byte count inside each block is added to the bytes of the
    whole's earlier blocks, taken from a small per-block table.
    ``lines`` must not hold copies of a record.
    """
    keys = [*whole, *order, "_block"]
    sized = (lines.withColumn("_line_bytes", layout.utf8_bytes(F.col("line")) + F.lit(1))
             .withColumn("_block", F.floor(F.col("seq") / F.lit(block_offsets)).cast("long")))
    in_block = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = sized.withColumn("_in_block", F.coalesce(F.sum("_line_bytes").over(in_block), F.lit(0).cast("long")))
    earlier = Window.partitionBy(*whole).orderBy(*order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (running.groupBy(*keys).agg(F.sum("_line_bytes").alias("_block_bytes"))
              .withColumn("_earlier", F.coalesce(F.sum("_block_bytes").over(earlier), F.lit(0).cast("long")))
              .drop("_block_bytes"))
    return (running.join(blocks, keys).withColumn("before", F.col("_earlier") + F.col("_in_block"))
            .withColumn("chunk", F.floor(F.col("before") / F.lit(limit)).cast("long"))
            .drop("_block", "_in_block", "_earlier"))


def chunked_batches(lines: DataFrame, limit: int, block_offsets: int = 1 << 20) -> DataFrame:
    """One row per (group_key, window_start, chunk) with its payload; each chunk is bounded by the limit."""
    chunked = chunk_lines(lines, limit, block_offsets)
    items = F.array_sort(F.collect_list(F.struct("partition_id", "seq", "line")))
    return (chunked.groupBy("group_key", "window_start", "chunk")
            .agg(items.alias("_items"), F.sum("_line_bytes").cast("long").alias("chunk_bytes"))
            .select("group_key", "window_start", "chunk", F.size("_items").cast("long").alias("n_events"),
                    "chunk_bytes",
                    F.array_join(F.transform("_items", lambda x: x["line"]), "\n").alias("payload")))


def object_parts(lines: DataFrame, limit: int, block_offsets: int = 1 << 20) -> DataFrame:
    """One row per (bucket, object_name, part) with the part's lines, each followed by a newline, as ``content``."""
    cut = chunk_lines(lines, limit, block_offsets, ("bucket", "object_name"), ("window_start", "group_key", "partition_id"))
    items = F.array_sort(F.collect_list(F.struct("before", "line")))
    return (cut.groupBy("bucket", "object_name", F.col("chunk").alias("part"))
            .agg(items.alias("_items"), F.min("before").alias("first_byte"), F.count(F.lit(1)).alias("n_lines"))
            .select("bucket", "object_name", "part", "first_byte", "n_lines",
                    F.concat(F.array_join(F.transform("_items", lambda x: x["line"]), "\n"), F.lit("\n")).alias("content")))
