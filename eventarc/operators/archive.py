"""The archive's batch table: validate, key, window, batch, name and route.

This is the transform chain shared by backfills and by each micro-batch of
the streaming job. It needs one shuffle (the batch aggregate on group key
and window) plus a broadcast of the size-checked routing map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import batching, records, routing

ARCHIVE_COLUMNS = ["group_key", "window_start", "window_end", "windowed_key", "bucket", "object_name",
                   "n_events", "payload_length", "payload"]


def event_lines(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid records with group key, window and compact line (copies kept)."""
    return batching.assign_window(records.valid_events(messages, settings, with_line=True), settings)


def batches(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """ndjson batches of all valid records, late ones included."""
    return batching.ndjson_batches(event_lines(messages, settings))


def add_layout(df: DataFrame, folder, slot_seconds, settings: Settings = DEFAULT) -> DataFrame:
    """Add windowed_key, slot_start, day, slot, safe_key and object_name."""
    return (df.withColumn("windowed_key", layout.windowed_key(F.col("group_key"), F.col("window_start"),
                                                              F.col("window_end"), settings.window_delimiter))
            .withColumn("slot_start", layout.floor_time(F.col("window_start"), slot_seconds))
            .withColumn("day", F.date_format("slot_start", layout.DAY))
            .withColumn("slot", layout.stamp(F.col("slot_start")))
            .withColumn("safe_key", layout.safe_key(F.col("group_key")))
            .withColumn("object_name", layout.object_name(folder, F.col("day"), F.col("slot"), F.col("safe_key"),
                                                          settings.writer_tag)))


def add_lengths(df: DataFrame) -> DataFrame:
    return (df.withColumn("payload_length", layout.utf16_length(F.col("payload")))
            .withColumn("payload_bytes", layout.utf8_bytes(F.col("payload")) + F.lit(1)))


def route(df: DataFrame, routes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add client (parsed from object_name), bucket and matched."""
    parsed = df.withColumn("client", layout.client_from_object_name(F.col("object_name"), settings.key_delimiter))
    return routing.lookup_bucket(parsed, "client", routes, settings)


def archive_table(messages: DataFrame, routes: DataFrame, config_versions: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Every archived batch with its name, bucket, receipt key and lengths.

    Folder and slot length come from the latest settings version unless
    ``settings`` fixes the folder.
    """
    latest = routing.latest_version(config_versions, settings)
    folder = settings.folder if settings.folder is not None else latest.folder
    laid_out = add_layout(batches(messages, settings), folder, latest.slot_seconds, settings)
    return add_lengths(route(laid_out, routes, settings))
