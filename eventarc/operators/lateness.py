"""Per-partition stream time and the late-data rule, on tables.

Within a topic partition, the stream time of a record is the largest event
time among the valid records at or before it in offset order. A record is
late when its window end plus the grace is at or before its stream time.

A running maximum over a whole topic partition would sort that partition in
one task, and one partition may hold a third of all rows. Offsets are
therefore cut into blocks: a running maximum inside each block (bounded
size, one task each) is combined with the maximum of all earlier blocks of
the partition, taken from a small per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import records


def with_stream_time(valid: DataFrame, settings: Settings = DEFAULT, block_size: int | None = None) -> DataFrame:
    """Add ``stream_time`` to valid records and remove exact copies.

    ``valid`` must have partition_id, seq and ts; other columns pass through.
    ``partition_id`` names the clock and ``seq`` orders its records.
    """
    valid = records.materialize(valid)  # read twice below: per-block maxima and the running maximum
    block = F.floor(F.col("seq") / F.lit(block_size or settings.clock_block_offsets)).cast("long")
    in_block = Window.partitionBy("partition_id", "_block").orderBy("seq")
    running = (valid.withColumn("_block", block)
               .withColumn("_prev_seq", F.lag("seq").over(in_block))
               .withColumn("_run_max", F.max("ts").over(in_block.rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow))))
    running = running.filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    earlier_blocks = Window.partitionBy("partition_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    # Copies do not change a maximum: per-block maxima come straight from the
    # input by a partial aggregate, without a second sort of every row.
    block_max = (valid.withColumn("_block", block).groupBy("partition_id", "_block")
                 .agg(F.max("ts").alias("_block_max"))
                 .withColumn("_prior_max", F.max("_block_max").over(earlier_blocks))
                 .select("partition_id", "_block", "_prior_max"))
    joined = running.join(block_max, ["partition_id", "_block"], "left")
    return joined.withColumn("stream_time", F.greatest("_run_max", "_prior_max")).drop(
        "_block", "_prev_seq", "_run_max", "_prior_max")


def late_flags(valid: DataFrame, settings: Settings = DEFAULT, block_size: int | None = None) -> DataFrame:
    """Valid records with stream_time, window_end, late, kept_by_grace and lateness_ms."""
    timed = with_stream_time(valid, settings, block_size)
    window_end = layout.add_seconds(layout.floor_time(F.col("ts"), settings.window_seconds),
                                    settings.window_seconds)
    closes = layout.add_seconds(F.col("window_end"), settings.grace_seconds)
    return (timed.withColumn("window_end", window_end)
            .withColumn("late", closes <= F.col("stream_time"))
            .withColumn("kept_by_grace", ~F.col("late") & (F.col("window_end") <= F.col("stream_time")))
            .withColumn("lateness_ms", F.greatest(F.lit(0).cast("long"),
                                                  F.unix_millis("stream_time") - F.unix_millis("ts"))))
