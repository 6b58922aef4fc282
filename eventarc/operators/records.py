"""Record-level operators: decode, validate, key and de-duplicate events.

A record is one ``(partition_id, seq)``. Rows repeated where two topic dumps
overlap are exact copies and count once; a producer retry under a later
``seq`` is a new record and counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions.decode import decode_frame

RECORD_KEY = ["partition_id", "seq"]


def spread(messages: DataFrame) -> DataFrame:
    """Give the Python decode step at least one task per core.

    A large input already has many more splits than cores and is left as it
    is. A small one read from few row groups is hash-partitioned by record,
    which also places copies of a record together for a later de-duplication.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores, *RECORD_KEY)
    return messages


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where a plan reads decoded rows more than once (a self-join or a
    scalar subquery): without it each reader would parse the values again.
    The checkpoint also cuts the lineage, so a lost executor does not
    recompute the decoding.
    """
    return df if df.isStreaming else df.checkpoint(eager=True)


def decode(messages: DataFrame, settings: Settings = DEFAULT, with_line: bool = True,
           with_types: bool = False, keep_raw: bool = False, drop_copies: bool = False) -> DataFrame:
    """Replace ``raw`` by struct column ``d`` with its decoded facts (``raw`` kept if asked).

    ``drop_copies`` removes copies of a record within each task (see
    :func:`eventarc.functions.decode.decode_frame`); copies in different
    tasks remain for the caller's own de-duplication.
    """
    return decode_frame(spread(messages), settings.key_fields, with_line, with_types, keep_raw, drop_copies)


def key_columns(settings: Settings = DEFAULT) -> list[Column]:
    """client, app, event_name and group_key from a decoded struct ``d``."""
    names = ["client", "app", "event_name"]
    parts = [F.col(f"d.k{i}") for i in range(len(settings.key_fields))]
    cols = [parts[i].alias(names[i]) for i in range(min(3, len(parts)))]
    cols.append(F.concat_ws(settings.key_delimiter, *parts).alias("group_key"))
    return cols


def is_valid() -> Column:
    return F.col("d.reason").isNull()


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record; rows equal in (partition_id, seq) are copies.

    ``df`` holds only columns of the record and values derived from it. Copies
    repeat the record exactly, so they agree in every such column and a
    distinct over all columns keeps one row per record. That runs as a hash
    aggregate (string grouping keys are fine) with a map-side partial step;
    ``dropDuplicates`` on the key alone keeps a first value of every other
    column, which Spark plans as a sort-based aggregate over the wide rows.
    """
    return df.distinct()


def valid_events(messages: DataFrame, settings: Settings = DEFAULT, with_line: bool = True) -> DataFrame:
    """Valid records with their key columns (and line), at most one copy per task.

    Copies within a task are dropped before parsing; those left are removed
    by the caller in the shuffle it needs anyway (by record for record-level
    output, or inside the batch aggregate, where copies always meet because
    they share key and window).
    """
    decoded = decode(messages.select("partition_id", "seq", "ts", "raw"), settings, with_line, drop_copies=True)
    cols = [F.col("partition_id"), F.col("seq"), F.col("ts")] + key_columns(settings)
    if with_line:
        cols.append(F.col("d.line").alias("line"))
    return decoded.filter(is_valid()).select(*cols)


def reject_reasons(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every record with its reject reason (null when valid), copies removed."""
    decoded = decode(messages.select("partition_id", "seq", "ts", "raw"), settings, with_line=False,
                     keep_raw=True, drop_copies=True)
    return distinct_records(decoded.select(
        "partition_id", "seq", "ts", "raw",
        F.col("d.reason").alias("reason"), F.col("d.missing_field").alias("missing_field")))
