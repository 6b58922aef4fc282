"""Jobs over the event topic dump: validation, keys, lateness and profiles.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Records are
``(partition_id, seq)``; copies of a row from overlapping dumps count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.config import DEFAULT, Settings
from eventarc.functions import decode as dec
from eventarc.functions import layout
from eventarc.operators import batching, lateness, records, routing, shapes
from eventarc.sources import tables


def _valid_keyed(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Valid records with client, app, event_name and group_key, copies removed."""
    return records.distinct_records(records.valid_events(tables.read_messages(spark, data_dir), settings,
                                                         with_line=False))


def filter_required_fields(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Records whose JSON object carries non-null client, app and event name."""
    return _valid_keyed(spark, data_dir, settings).select("partition_id", "seq", "ts")


def composite_key(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Group key of each valid record: key texts joined by the delimiter, unescaped."""
    return _valid_keyed(spark, data_dir, settings).select(
        "partition_id", "seq", "client", "app", "event_name", "group_key")


def json_compact(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Compact line of every record that is one strict JSON document."""
    decoded = records.decode(tables.read_messages(spark, data_dir).select("partition_id", "seq", "raw"),
                             settings, with_line=True)
    return records.distinct_records(decoded.filter(F.col("d.line").isNotNull()).select(
        "partition_id", "seq", F.col("d.line").alias("line")))


def json_array_to_lines(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """One newline-led compact line per element of an array root."""
    messages = records.spread(tables.read_messages(spark, data_dir).select("partition_id", "seq", "raw"))
    split = messages.withColumn("a", dec.array_lines_column(F.col("raw")))
    return records.distinct_records(split.filter(F.col("a.valid").isNotNull()).select(
        "partition_id", "seq", F.col("a.text").alias("text"), F.col("a.n_lines").alias("n_lines")))


def decode_json(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Strict ingestion: key fields of every record, failing on any undecodable value.

    The failure is raised by the executors (``raise_error``) when the result
    is computed, naming the partition and offset of a malformed value, so no
    partial output is returned or written.
    """
    decoded = records.decode(tables.read_messages(spark, data_dir).select("partition_id", "seq", "ts", "raw"),
                             settings, with_line=False)
    problem = F.concat(F.lit("undecodable event value at partition_id="), F.col("partition_id").cast("string"),
                       F.lit(" seq="), F.col("seq").cast("string"))
    checked = decoded.filter(F.col("d.reason").isNull() | (F.col("d.reason") != dec.NULL_VALUE)).withColumn(
        "_ok", F.when(F.col("d.reason") == dec.MALFORMED, F.raise_error(problem)).otherwise(F.lit(True)))
    names = list(settings.key_fields)
    return records.distinct_records(checked.filter(F.col("_ok")).select(
        "partition_id", "seq", "ts", *[F.col(f"d.k{i}").alias(names[i]) for i in range(len(names))]))


def skip_malformed(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   rejects_path: str | None = None) -> DataFrame:
    """Records that decode as JSON; the others are written to a rejects table."""
    reasons = records.reject_reasons(tables.read_messages(spark, data_dir), settings)
    undecodable = F.col("reason").isin(dec.NULL_VALUE, dec.MALFORMED)
    rejects_path = rejects_path or storage.job_dir(spark, "skip_malformed", data_dir, settings.work_root) + "/rejects"
    (reasons.filter(undecodable).select("partition_id", "seq", "ts", "raw", "reason")
     .write.mode("overwrite").parquet(rejects_path))
    return reasons.filter(~undecodable | F.col("reason").isNull()).select("partition_id", "seq", "ts", "raw")


def quarantine_rejects(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                       rejects_path: str | None = None) -> DataFrame:
    """Every record the archive does not take, with its first reason; also written to a table."""
    reasons = records.reject_reasons(tables.read_messages(spark, data_dir), settings)
    rejects = reasons.filter(F.col("reason").isNotNull()).select(
        "partition_id", "seq", "ts", "raw", "reason", "missing_field")
    rejects_path = rejects_path or storage.job_dir(spark, "quarantine_rejects", data_dir, settings.work_root) + "/rejects"
    rejects.write.mode("overwrite").partitionBy("reason").parquet(rejects_path)
    return spark.read.parquet(rejects_path).select("partition_id", "seq", "ts", "raw", "reason", "missing_field")


def key_field_type_profile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Count of object-root records per key field and JSON type of its value."""
    decoded = records.decode(tables.read_messages(spark, data_dir).select("partition_id", "seq", "raw"),
                             settings, with_line=False, with_types=True)
    objects = records.distinct_records(decoded.filter(F.col("d.is_object") == "1").select(
        "partition_id", "seq", *[F.col(f"d.t{i}").alias(f"t{i}") for i in range(len(settings.key_fields))]))
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"t{i}").alias("json_type"))
                                for i, name in enumerate(settings.key_fields)]))
    return (objects.select(pairs.alias("p")).groupBy(F.col("p.field").alias("field"),
                                                     F.col("p.json_type").alias("json_type"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def late_data_grace(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valid records flagged late under the grace and their partition's stream time."""
    valid = records.valid_events(tables.read_messages(spark, data_dir), settings, with_line=False)
    # Copies removed first (map-side), so no window task receives a pile of them.
    return lateness.late_flags(records.distinct_records(valid.select("partition_id", "seq", "ts")), settings).select(
        "partition_id", "seq", "ts", "stream_time", "window_end", "late", "kept_by_grace", "lateness_ms")


LATENESS_BANDS = [(1_000, "0-1s"), (3_000, "1-3s"), (10_000, "3-10s"), (60_000, "10-60s"),
                  (600_000, "1-10min")]


def late_event_profile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per partition and lateness band: records, late ones and those kept by the grace."""
    flags = late_data_grace(spark, data_dir, settings)
    band = F.lit("10min+")
    for limit, name in reversed(LATENESS_BANDS):
        band = F.when(F.col("lateness_ms") < limit, F.lit(name)).otherwise(band)
    return (flags.withColumn("band", band).groupBy("partition_id", "band")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count(F.when(F.col("late"), 1)).alias("n_late"),
                 F.count(F.when(F.col("kept_by_grace"), 1)).alias("n_kept_by_grace")))


def ingest_accounting(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per partition: rows, records, copies, each reject reason, valid, late and grace-kept."""
    messages = tables.read_messages(spark, data_dir)
    rows = messages.groupBy("partition_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))
    reasons = records.materialize(records.reject_reasons(messages, settings))
    counts = reasons.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in dec.REJECT_REASONS],
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"))
    flags = lateness.late_flags(reasons.filter(F.col("reason").isNull()).select("partition_id", "seq", "ts"),
                                settings)
    late = flags.groupBy("partition_id").agg(F.count(F.when(F.col("late"), 1)).alias("late"),
                                             F.count(F.when(F.col("kept_by_grace"), 1)).alias("kept_by_grace"))
    out = rows.join(counts, "partition_id", "left").join(late, "partition_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "partition_id", "n_rows", F.coalesce("n_records", zero).alias("n_records"),
        (F.col("n_rows") - F.coalesce("n_records", zero)).alias("repeated_rows"),
        *[F.coalesce(r, zero).alias(r) for r in dec.REJECT_REASONS],
        F.coalesce("valid", zero).alias("valid"), F.coalesce("late", zero).alias("late"),
        F.coalesce("kept_by_grace", zero).alias("kept_by_grace"), "min_seq", "max_seq")


def offset_gaps(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of offsets missing inside each partition's offset range.

    Offsets are cut into blocks so that no task sorts a whole partition:
    gaps inside a block come from a window over the block, gaps between
    blocks from a small table of each block's first and last offset.
    """
    block_size = settings.clock_block_offsets
    # Copies are removed map-side first, so that no window task gets a pile of them.
    present = (records.distinct_records(tables.read_messages(spark, data_dir).select("partition_id", "seq", "ts"))
               .withColumn("_block", F.floor(F.col("seq") / F.lit(block_size)).cast("long")))
    in_block = Window.partitionBy("partition_id", "_block").orderBy("seq")
    inside = (present.withColumn("_next", F.lead("seq").over(in_block))
              .filter(F.col("_next") - F.col("seq") > 1)
              .select("partition_id", (F.col("seq") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"),
                      F.col("ts").alias("ts_before")))
    ends = present.groupBy("partition_id", "_block").agg(
        F.min("seq").alias("_first"), F.max_by("ts", "seq").alias("_last_ts"), F.max("seq").alias("_last"))
    across_blocks = Window.partitionBy("partition_id").orderBy("_block")
    between = (ends.withColumn("_next_first", F.lead("_first").over(across_blocks))
               .filter(F.col("_next_first") - F.col("_last") > 1)
               .select("partition_id", (F.col("_last") + 1).alias("gap_start"),
                       (F.col("_next_first") - 1).alias("gap_end"), F.col("_last_ts").alias("ts_before")))
    gaps = inside.unionByName(between)
    return gaps.select("partition_id", "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"), "ts_before")


def group_key_collisions(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Group keys produced by two or more distinct (client, app, event_name) triples."""
    triples = (_valid_keyed(spark, data_dir, settings)
               .groupBy("group_key", "client", "app", "event_name").agg(F.count(F.lit(1)).alias("n_records")))
    per_key = Window.partitionBy("group_key")
    return (triples.withColumn("_n_triples", F.count(F.lit(1)).over(per_key))
            .filter(F.col("_n_triples") > 1).drop("_n_triples"))


def event_name_catalog(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each (client, app, event_name) sent, with volume, first and last time and partitions."""
    return (_valid_keyed(spark, data_dir, settings).groupBy("client", "app", "event_name")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.countDistinct("partition_id").alias("n_partitions")))


def event_schema_catalog(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every member path of each tenant's events with its JSON types, for typed tables and to see drift."""
    return shapes.schema_catalog(tables.read_messages(spark, data_dir), settings).select(
        "client", "event_name", "path", "json_type", "n_values", "n_records", "first_ts", "last_ts")


def _key_counts(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    # Materialized: the counts are read twice (the rows and their total).
    return records.materialize(
        _valid_keyed(spark, data_dir, settings).groupBy("group_key").agg(F.count(F.lit(1)).alias("n_records")))


def hot_keys_top(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, top: int = 20) -> DataFrame:
    """The ``top`` group keys by valid records, with their share of all valid records.

    The ranking keeps only ``top`` rows per task before the final sort, so
    no task or driver holds more than ``top`` rows per input partition.
    """
    counts = _key_counts(spark, data_dir, settings)
    total = counts.agg(F.sum("n_records")).scalar()  # scalar subquery, computed once
    ranked = counts.orderBy(F.col("n_records").desc(), F.col("group_key").asc()).limit(top)
    order = Window.orderBy(F.col("n_records").desc(), F.col("group_key").asc())  # at most `top` rows
    return ranked.select(F.row_number().over(order).cast("int").alias("key_rank"), "group_key", "n_records",
                         (F.col("n_records") / total).alias("share"))


def approx_heavy_keys(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                      min_share: float = 0.01) -> DataFrame:
    """Group keys with at least ``min_share`` of valid records.

    Counting is a partially aggregated group-by (bounded memory per task);
    the result is exact, which is within any allowed error.
    """
    counts = _key_counts(spark, data_dir, settings)
    total = counts.agg(F.sum("n_records")).scalar()  # scalar subquery, computed once
    return (counts.filter(F.col("n_records") >= total * F.lit(min_share))
            .select("group_key", F.col("n_records").alias("est_records"),
                    (F.col("n_records") / total).alias("est_share")))


def approx_distinct_keys_per_slot(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                                  rsd: float = 0.004) -> DataFrame:
    """Records per object slot and a HyperLogLog++ estimate of its distinct group keys."""
    valid = records.valid_events(tables.read_messages(spark, data_dir), settings, with_line=False)
    keyed = records.distinct_records(valid.select("partition_id", "seq", "ts", "group_key"))
    slot = layout.floor_time(layout.floor_time(F.col("ts"), settings.window_seconds), settings.slot_seconds)
    return (keyed.withColumn("slot_start", slot).groupBy("slot_start")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.approx_count_distinct("group_key", rsd).cast("long").alias("approx_keys")))


def redelivered_records(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Same value and timestamp delivered under two or more offsets of a partition."""
    messages = tables.read_messages(spark, data_dir)
    decoded = records.decode(messages.select("partition_id", "seq", "ts", "raw"), settings, with_line=False,
                             keep_raw=True)
    valid = decoded.filter(records.is_valid()).select("partition_id", "seq", "ts", "raw")
    return (valid.groupBy("partition_id", "raw", "ts")
            .agg(F.countDistinct("seq").alias("n_copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"))
            .filter(F.col("n_copies") > 1))


def route_coverage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per client seen in events: the text routing looks up, its bucket, and whether it matched."""
    clients = _valid_keyed(spark, data_dir, settings).groupBy("client").agg(F.count(F.lit(1)).alias("n_records"))
    lookup = F.substring_index(F.translate(F.col("client"), "/", "-"), settings.key_delimiter, 1)
    routed = routing.lookup_bucket(clients.withColumn("lookup_client", lookup), "lookup_client",
                                   tables.read_routes(spark, data_dir), settings)
    return routed.select("client", "n_records", "lookup_client", "bucket", "matched")


def tumbling_window(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each valid record's epoch-aligned 30-second window."""
    valid = records.distinct_records(records.valid_events(tables.read_messages(spark, data_dir), settings,
                                                          with_line=False).select("partition_id", "seq", "ts"))
    return batching.assign_window(valid, settings).select("partition_id", "seq", "ts", "window_start", "window_end")


# Reference SQL (DuckDB, tables registered as views under their names).

OFFSET_GAPS_SQL = """
WITH s AS (SELECT DISTINCT partition_id, seq, ts FROM sdk_messages),
n AS (SELECT partition_id, seq, ts, lead(seq) OVER (PARTITION BY partition_id ORDER BY seq) AS next_seq FROM s)
SELECT partition_id, seq + 1 AS gap_start, next_seq - 1 AS gap_end, next_seq - seq - 1 AS missing, ts AS ts_before
FROM n WHERE next_seq - seq > 1
"""
