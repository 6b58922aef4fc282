"""The archive jobs: backfill, range rerun, object store, receipts and listings.

``run_archive`` is the whole batch job. It decodes every record once into a
staged table (cutting lineage), quarantines rejects, builds and stores the
batches, then publishes receipts, in that order. Outputs live in the job's
folder under ``spark.checkpoint.dir``, one folder a run; a rerun takes the
place of what it covers (:mod:`eventarc.sinks.runs`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import archive, batching, records, routing
from eventarc.sinks import objects as sinks
from eventarc.sinks import parts as sinks_parts
from eventarc.sinks.runs import ArchiveRuns, Run
from eventarc.sources import tables


def archive_runs(spark: SparkSession, job: str, data_dir: str, settings: Settings = DEFAULT) -> ArchiveRuns:
    """What the runs of ``job`` over the tables in ``data_dir`` have archived."""
    return ArchiveRuns(spark, storage.job_dir(spark, job, data_dir, settings.work_root))


def _stage(spark: SparkSession, messages: DataFrame, settings: Settings, path: str) -> DataFrame:
    """Decode every record once and write the result; later steps read it back."""
    # Copies are dropped in each task before parsing, so a record copied many
    # times reaches the shuffles below at most once per task; the object
    # writer and the batch aggregate drop what is left.
    decoded = records.decode(messages.select("partition_id", "seq", "ts", "raw"), settings, with_line=True,
                             keep_raw=True, drop_copies=True)
    staged = decoded.select(
        "partition_id", "seq", "ts", F.col("d.reason").alias("reason"),
        F.col("d.missing_field").alias("missing_field"),
        F.when(F.col("d.reason").isNotNull(), F.col("raw")).alias("raw"),
        *[c for c in records.key_columns(settings) if c is not None],
        F.col("d.line").alias("line"))
    staged.write.parquet(path)
    return spark.read.parquet(path)


def place_lines(spark: SparkSession, data_dir: str, lines: DataFrame, slot_seconds: int, settings: Settings = DEFAULT) -> DataFrame:
    """Keyed event lines with their window, batch, object and bucket, under the newest settings."""
    latest = routing.latest_version(tables.read_config_versions(spark, data_dir), settings)
    folder = settings.folder if settings.folder is not None else latest.folder
    laid_out = archive.add_layout(batching.assign_window(lines, settings), folder, slot_seconds, settings)
    return archive.route(laid_out, tables.read_routes(spark, data_dir), settings)


def run_archive(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, job: str = "archive_backfill",
                from_ts=None, to_ts=None, kafka_options: dict | None = None) -> DataFrame:
    """Archive the topic dump, or the windows starting in [from_ts, to_ts).

    Steps, in order: stage decoded records; write rejects with their reason;
    build batches; store objects; write the manifest; publish receipts; enter
    the run in the log, which makes its slots the archive's.
    Returns the stored batches.
    """
    tables.prepare_session(spark)
    settings.check()
    runs = archive_runs(spark, job, data_dir, settings)
    slot_seconds = routing.latest_version(tables.read_config_versions(spark, data_dir), settings).slot_seconds
    messages = tables.read_messages(spark, data_dir)
    run = Run(runs.new_name(), None, None, slot_seconds)
    if from_ts is not None or to_ts is not None:
        # Range bounds are whole slots (hence whole windows), so filtering on
        # ts selects exactly the range's windows and reaches the Parquet scan.
        for seconds in {slot_seconds, *(earlier.slot_seconds for earlier in runs.live())}:
            if int(from_ts.timestamp()) % seconds or int(to_ts.timestamp()) % seconds:
                raise ValueError("range bounds must be whole multiples of the slot length, also of earlier runs")
        messages = messages.filter((F.col("ts") >= F.lit(from_ts)) & (F.col("ts") < F.lit(to_ts)))
        run = Run(run.name, _slot_text(from_ts), _slot_text(to_ts), slot_seconds)
    staged = _stage(spark, messages, settings, runs.folder(run.name, "staged"))

    rejects = records.distinct_records(staged.filter(F.col("reason").isNotNull())).withColumn(
        "slot", layout.stamp(layout.floor_time(layout.floor_time(F.col("ts"), settings.window_seconds),
                                               slot_seconds)))
    rejects.select("partition_id", "seq", "ts", "raw", "reason", "missing_field", "slot").write.parquet(
        runs.folder(run.name, "rejects"))

    # Copies from other tasks are still present.
    placed = place_lines(spark, data_dir, staged.filter(F.col("reason").isNull()), slot_seconds, settings)

    # Objects first: computing the batch table streams every line into its object, once.
    sinks.store_lines(placed, runs.folder(run.name, "objects")).write.parquet(runs.folder(run.name, "batches"))
    stored = spark.read.parquet(runs.folder(run.name, "batches"))
    sinks.manifest_rows(stored).write.parquet(runs.folder(run.name, "manifest"))
    # Receipts only after their objects are stored.
    sinks.receipt_rows(stored).write.parquet(runs.folder(run.name, "receipts"))
    if kafka_options:
        sinks.send_receipts(stored, kafka_options)
    runs.commit(run)

    # The batch rows with their payloads, computed only when read.
    payloads = batching.ndjson_batches(placed).select("group_key", "window_start", "payload")
    return stored.join(payloads, ["group_key", "window_start"])


def _slot_text(time: _dt.datetime) -> str:
    return _dt.datetime.fromtimestamp(time.timestamp(), _dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def archive_backfill(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whole batch job: NDJSON batches stored per client bucket, one receipt per batch."""
    return run_archive(spark, data_dir, settings).select(*archive.ARCHIVE_COLUMNS)


# Range rerun when none is given: the half hour from 2026-07-01 00:00 UTC.
DEFAULT_RANGE = (_dt.datetime(2026, 7, 1, 0, 0, tzinfo=_dt.timezone.utc),
                 _dt.datetime(2026, 7, 1, 0, 30, tzinfo=_dt.timezone.utc))


def archive_backfill_range(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                           from_ts=None, to_ts=None) -> DataFrame:
    """Rerun the archive for [from_ts, to_ts), replacing only that range's slots."""
    from_ts = from_ts or DEFAULT_RANGE[0]
    to_ts = to_ts or DEFAULT_RANGE[1]
    return run_archive(spark, data_dir, settings, "archive_backfill", from_ts, to_ts).select(
        *archive.ARCHIVE_COLUMNS)


def sink_ndjson_objects(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store every batch and read the archive back: one row per object with its text."""
    run_archive(spark, data_dir, settings, "sink_ndjson_objects")
    return archive_runs(spark, "sink_ndjson_objects", data_dir, settings).contents().select(
        "bucket", "object_name", "n_batches", F.col("n_events").alias("n_lines"), "size_bytes", "content")


def archive_object_parts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, limit: int = 10_000) -> DataFrame:
    """Store each object in parts of about ``limit`` bytes, cut between lines, and read them back through the object.

    A part is written by one task, an object by as many as it has parts. Parts are
    held in memory, so the limit bounds a task's memory too.
    """
    tables.prepare_session(spark)
    settings.check()
    slot_seconds = routing.latest_version(tables.read_config_versions(spark, data_dir), settings).slot_seconds
    events = records.valid_events(tables.read_messages(spark, data_dir), settings)
    lines = place_lines(spark, data_dir, events, slot_seconds, settings).select(
        "bucket", "object_name", "window_start", "group_key", "partition_id", "seq", "line")
    parts = batching.object_parts(records.materialize(records.distinct_records(lines)), limit, settings.clock_block_offsets)
    root = storage.job_dir(spark, "archive_object_parts", data_dir, settings.work_root) + "/objects"
    stored = storage.store(sinks_parts.store_parts(parts, root), "archive_object_parts", data_dir, settings.work_root)
    joined = storage.store(sinks_parts.join_parts(stored, root), "archive_object_parts", data_dir, settings.work_root)
    return sinks_parts.read_parts(joined, root).select(
        "bucket", "object_name", "part", "first_byte", "n_lines", "size_bytes", "content")


def sink_log(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Dry run: each object name with its payload as one quoted JSON string; stores nothing."""
    config_versions = tables.read_config_versions(spark, data_dir)
    latest = routing.latest_version(config_versions, settings)
    folder = settings.folder if settings.folder is not None else latest.folder
    built = archive.add_layout(archive.batches(tables.read_messages(spark, data_dir), settings), folder,
                               latest.slot_seconds, settings)
    return sinks.log_rows(built)


def sink_receipts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish one receipt per stored batch (after its object) and read the receipts back."""
    run_archive(spark, data_dir, settings, "sink_receipts")
    return archive_runs(spark, "sink_receipts", data_dir, settings).table("receipts").select("windowed_key", "value")


def sink_custom_writer(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                       writer: sinks.Writer = sinks.accept_all) -> DataFrame:
    """Hand each batch to a pluggable writer; one status row per call.

    The calls are made here, once; reading the returned rows makes no more.
    """
    built = archive.archive_table(tables.read_messages(spark, data_dir), tables.read_routes(spark, data_dir),
                                  tables.read_config_versions(spark, data_dir), settings)
    return storage.store(sinks.call_writer(built, writer), "sink_custom_writer", data_dir, settings.work_root)


def archive_manifest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Run the archive and return the manifest written beside it."""
    run_archive(spark, data_dir, settings, "archive_manifest")
    return archive_runs(spark, "archive_manifest", data_dir, settings).table("manifest").select(
        "bucket", "object_name", "day", "slot", "safe_key", "n_batches", "n_events", "size_bytes",
        "first_window_start", "last_window_end")


def archive_object_append(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Merge new batches into the object listing the way the store appends."""
    built = archive.archive_table(tables.read_messages(spark, data_dir), tables.read_routes(spark, data_dir),
                                  tables.read_config_versions(spark, data_dir), settings)
    appended = (built.groupBy("bucket", "object_name")
                .agg(F.array_sort(F.collect_list(F.struct("window_start", "group_key", "payload"))).alias("_b"))
                .select("bucket", "object_name", F.size("_b").cast("long").alias("appended_batches"),
                        F.concat(F.array_join(F.transform("_b", lambda b: b["payload"]), "\n"),
                                 F.lit("\n")).alias("_text")))
    existing = tables.read_archive_objects(spark, data_dir).dropDuplicates(["bucket", "object_name"])
    merged = existing.join(appended, ["bucket", "object_name"], "full_outer")
    touched = F.col("appended_batches").isNotNull()
    created = F.col("size_bytes").isNull() & touched
    added = layout.utf8_bytes(F.col("_text"))
    result = merged.select(
        "bucket", "object_name",
        F.when(created, added).when(touched, F.col("size_bytes") + added).otherwise(F.col("size_bytes"))
        .alias("size_bytes"),
        F.when(touched, F.current_timestamp()).otherwise(F.col("last_modified")).alias("last_modified"),
        F.coalesce(F.col("appended_batches"), F.lit(0).cast("long")).alias("appended_batches"),
        created.alias("created"),
        F.when(created, F.col("_text")).when(touched, F.concat(F.col("body"), F.col("_text")))
        .otherwise(F.col("body")).alias("body"))
    return storage.store(result, "archive_object_append", data_dir, settings.work_root)
