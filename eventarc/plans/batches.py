"""Jobs over key-window batches: windows, names, slots, routes, sizes and usage.

Batch-level jobs that do not need the payload text aggregate line lengths
instead of lines (payload length = sum of line lengths plus the newlines
between them), so hot batches never build one large string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import archive, batching, records, routing
from eventarc.sources import tables


def _record_lines(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Valid records (copies removed) with group key, window and line lengths."""
    lines = archive.event_lines(tables.read_messages(spark, data_dir), settings)
    sized = lines.select("partition_id", "seq", "ts", "client", "group_key", "window_start", "window_end",
                         layout.utf16_length(F.col("line")).alias("line_units"),
                         layout.utf8_bytes(F.col("line")).alias("line_bytes"))
    return records.distinct_records(sized)


def _stats(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("group_key", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 (F.sum("line_units") + F.count(F.lit(1)) - 1).alias("payload_length"),
                 (F.sum("line_bytes") + F.count(F.lit(1))).alias("payload_bytes"),
                 F.max("line_bytes").alias("max_line_bytes")))


def batch_stats(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per batch: n_events, first/last ts, payload_length, payload_bytes, max_line_bytes."""
    return _stats(_record_lines(spark, data_dir, settings))


def _folder_and_slot(spark: SparkSession, data_dir: str, settings: Settings) -> tuple[str, int]:
    latest = routing.latest_version(tables.read_config_versions(spark, data_dir), settings)
    return (settings.folder if settings.folder is not None else latest.folder), latest.slot_seconds


def _laid_out_stats(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    folder, slot_seconds = _folder_and_slot(spark, data_dir, settings)
    stats = archive.add_layout(batch_stats(spark, data_dir, settings), folder, slot_seconds, settings)
    return archive.route(stats, tables.read_routes(spark, data_dir), settings)


def ndjson_batch(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One NDJSON payload per group key and 30-second window, duplicates kept."""
    return archive.batches(tables.read_messages(spark, data_dir), settings).select(
        "group_key", "window_start", "window_end", "n_events", "first_ts", "last_ts", "payload")


def windowed_key(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Receipt key of each batch: key@start-end in UTC."""
    stats = batch_stats(spark, data_dir, settings)
    return stats.select("group_key", "window_start",
                        layout.windowed_key(F.col("group_key"), F.col("window_start"), F.col("window_end"),
                                            settings.window_delimiter).alias("windowed_key"))


def payload_length(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Receipt length (UTF-16 code units) and stored bytes of each batch payload."""
    return batch_stats(spark, data_dir, settings).select("group_key", "window_start", "payload_length",
                                                         "payload_bytes")


def time_slot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
              slot_seconds: int | None = None) -> DataFrame:
    """Object slot and UTC day of each batch."""
    slot_seconds = slot_seconds or settings.slot_seconds
    if slot_seconds % settings.window_seconds:
        raise ValueError("slot length must be a multiple of the window length")
    stats = batch_stats(spark, data_dir, settings)
    return (stats.withColumn("slot_start", layout.floor_time(F.col("window_start"), slot_seconds))
            .select("group_key", "window_start", "slot_start",
                    F.date_format("slot_start", layout.DAY).alias("day"),
                    layout.stamp(F.col("slot_start")).alias("slot")))


def object_name(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archive object name of each batch (latest folder, 300 s slots, writer tag)."""
    folder, _ = _folder_and_slot(spark, data_dir, settings)
    stats = archive.add_layout(batch_stats(spark, data_dir, settings), folder, settings.slot_seconds, settings)
    return stats.select("group_key", "window_start", "safe_key", "object_name")


def route_bucket(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Bucket of each batch from the client parsed out of its object name."""
    folder, _ = _folder_and_slot(spark, data_dir, settings)
    stats = archive.add_layout(batch_stats(spark, data_dir, settings), folder, settings.slot_seconds, settings)
    routed = archive.route(stats, tables.read_routes(spark, data_dir), settings)
    return routed.select("group_key", "window_start", "client", "bucket", "matched")


def safe_key_collisions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct group keys that share one object-name key once '/' becomes '-'."""
    per_key = (batch_stats(spark, data_dir, settings).withColumn("safe_key", layout.safe_key(F.col("group_key")))
               .groupBy("safe_key", "group_key")
               .agg(F.count(F.lit(1)).alias("n_batches"), F.sum("n_events").alias("n_events")))
    sharing = Window.partitionBy("safe_key")
    return (per_key.withColumn("_keys", F.count(F.lit(1)).over(sharing)).filter(F.col("_keys") > 1)
            .select("safe_key", "group_key", "n_batches", "n_events"))


def flush_on_size(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                  limit: int | None = None) -> DataFrame:
    """Chunks of each batch under a byte limit; lines are never split."""
    limit = limit or settings.max_batch_bytes
    lines = records.distinct_records(archive.event_lines(tables.read_messages(spark, data_dir), settings).select(
        "partition_id", "seq", "group_key", "window_start", "line"))
    return batching.chunked_batches(lines, limit, settings.clock_block_offsets)


def oversized_batches(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      cap: int | None = None) -> DataFrame:
    """Batches whose stored bytes exceed the hold-back cap."""
    cap = cap or settings.max_batch_bytes
    return (batch_stats(spark, data_dir, settings).filter(F.col("payload_bytes") > cap)
            .select("group_key", "window_start", "n_events", "payload_bytes", "max_line_bytes"))


def place_by_version(stats: DataFrame, config_versions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add version, object_name and bucket under the settings version in force when each window closed."""
    infos = routing.versions(config_versions, settings)
    versioned = stats.withColumn("version", routing.version_at(F.col("window_end"), infos))
    folder = routing.version_field(F.col("version"), infos, "folder")
    slot_seconds = routing.version_field(F.col("version"), infos, "slot_seconds")
    named = archive.add_layout(versioned, folder, slot_seconds, settings).withColumn(
        "client", layout.client_from_object_name(F.col("object_name"), settings.key_delimiter))
    return routing.lookup_versioned_bucket(named, "version", "client", config_versions, settings)


def route_refresh(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Name and route each batch with the settings version in force when its window closed."""
    placed = place_by_version(batch_stats(spark, data_dir, settings), tables.read_config_versions(spark, data_dir),
                              settings)
    return placed.select("group_key", "window_start", "version", "object_name", "bucket")


def tenant_usage_hourly(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archived events, batches, buckets and bytes per tenant (client) and UTC hour."""
    folder, slot_seconds = _folder_and_slot(spark, data_dir, settings)
    # Batches are far fewer than records: total them first, then name and route.
    per_batch = (_record_lines(spark, data_dir, settings).groupBy("client", "group_key", "window_start", "window_end")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("line_bytes") + 1).alias("b")))
    named = archive.add_layout(per_batch, folder, slot_seconds, settings).withColumn(
        "_lookup", layout.client_from_object_name(F.col("object_name"), settings.key_delimiter))
    per_batch = routing.lookup_bucket(named, "_lookup", tables.read_routes(spark, data_dir), settings,
                                      matched_col=None).withColumn("hour", F.date_trunc("hour", "window_start"))
    return per_batch.groupBy("client", "hour").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_batches"),
        F.countDistinct("bucket").alias("n_buckets"), F.sum("b").alias("payload_bytes"))


def bucket_usage_daily(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Objects, batches, events and bytes each bucket receives per UTC day."""
    return (_laid_out_stats(spark, data_dir, settings).groupBy("bucket", "day")
            .agg(F.countDistinct("object_name").alias("n_objects"), F.count(F.lit(1)).alias("n_batches"),
                 F.sum("n_events").alias("n_events"), F.sum("payload_bytes").alias("payload_bytes")))


def _power_of_two_band(value):
    """Largest k with 2**k <= value, exact for every positive long."""
    guess = F.floor(F.log2(value)).cast("int")
    return (guess + F.when(_power_of_two(guess + 1) <= value, 1).otherwise(0)
            - F.when(_power_of_two(guess) > value, 1).otherwise(0)).cast("int")


def _power_of_two(exponent):
    return F.pow(F.lit(2), exponent).cast("long")


def batch_size_histogram(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored batch sizes per bucket in power-of-two bands."""
    banded = _laid_out_stats(spark, data_dir, settings).withColumn("size_band",
                                                                   _power_of_two_band(F.col("payload_bytes")))
    return (banded.groupBy("bucket", "size_band")
            .agg(F.count(F.lit(1)).alias("n_batches"), F.sum("n_events").alias("n_events"),
                 F.sum("payload_bytes").alias("payload_bytes"))
            .select("bucket", "size_band", _power_of_two(F.col("size_band")).alias("band_low_bytes"),
                    "n_batches", "n_events", "payload_bytes"))


def approx_payload_quantiles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                             accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 of stored batch sizes per bucket, from a mergeable quantile sketch."""
    stats = _laid_out_stats(spark, data_dir, settings)
    q = F.percentile_approx("payload_bytes", [0.5, 0.9, 0.99], accuracy)
    return (stats.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_batches"), F.max("payload_bytes").alias("max_bytes"), q.alias("_q"))
            .select("bucket", "n_batches", "max_bytes", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))
