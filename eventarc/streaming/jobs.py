"""Streaming jobs over the event topic.

Every job reads the topic as a stream and passes it through the partition clock
(:mod:`eventarc.streaming.clock`). Jobs that need whole windows hand each
micro-batch to an assembler (:mod:`eventarc.streaming.windows`), which keeps what is
open and emits what is complete. All outputs of a micro-batch are written under its
number, so a retried one replaces only its own, and a restart from the
checkpoint neither loses nor repeats anything.

Settings and routes are read again for each micro-batch, and what was read is
kept beside it before anything is stored: a retried micro-batch names and
routes its batches as the first attempt did, whatever has changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import archive, batching, records
from eventarc.sinks import objects as sinks
from eventarc.sources import stream as stream_source
from eventarc.sources.stream import Topics
from eventarc.streaming import clock, windows
from eventarc.streaming.clock import clocked_records
from eventarc.streaming.windows import StreamPaths, WindowAssembler

# Layout of what a stream keeps under its folder (checkpoint, open windows, clocks,
# emitted batches). A restart resumes only state of the same layout; state of
# an earlier layout is left where it is and the stream starts afresh.
STATE_LAYOUT = "layout-6"


def stream_paths(spark: SparkSession, job: str, data_dir: str, settings: Settings = DEFAULT) -> StreamPaths:
    """Folders of streaming ``job`` over the topic in ``data_dir``."""
    return StreamPaths(f"{storage.job_dir(spark, job, data_dir, settings.work_root)}/{STATE_LAYOUT}")


def assembler(spark: SparkSession, job: str, data_dir: str, settings: Settings = DEFAULT, kind: type[WindowAssembler] = WindowAssembler, **options) -> WindowAssembler:
    """What streaming ``job`` over the topic dump in ``data_dir`` works with, and what it has left so far."""
    return kind(spark, data_dir, stream_paths(spark, job, data_dir, settings), stream_source.topic_partitions(spark, data_dir), settings, **options)


def _source(spark: SparkSession, data_dir: str, settings: Settings, max_files_per_trigger: int | None) -> DataFrame:
    return stream_source.topic_dump_stream(spark, data_dir, max_files_per_trigger, settings.stream_max_bytes_per_trigger)


def _run(spark: SparkSession, data_dir: str, job: str, process, settings: Settings,
         max_files_per_trigger: int | None, with_texts: bool = False) -> StreamPaths:
    """Run the clocked stream over everything available, then return the job's folders."""
    paths = stream_paths(spark, job, data_dir, settings)
    writer = (clocked_records(_source(spark, data_dir, settings, max_files_per_trigger), settings, with_texts).writeStream
              .foreachBatch(lambda df, batch_id: process(df, batch_id, paths))
              .option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    clock.start(writer, spark).awaitTermination()
    return paths


def archive_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive continuously: late records to rejects, objects then receipts per micro-batch."""
    emitted = assembler(spark, "archive_stream", data_dir, settings).run(_source(spark, data_dir, settings, max_files_per_trigger))
    return emitted.select(*archive.ARCHIVE_COLUMNS)


def archive_stream_chunked(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive continuously with bounded output: each window in chunks of ``settings.max_batch_bytes``, stored as they fill."""
    emitted = assembler(spark, "archive_stream_chunked", data_dir, settings, windows.ChunkAssembler).run(_source(spark, data_dir, settings, max_files_per_trigger))
    return emitted.select("group_key", "window_start", "chunk", "windowed_key", "bucket", "object_name", "n_events", "chunk_bytes", "payload")


def archive_stream_custom_writer(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                                 max_files_per_trigger: int | None = None, writer: sinks.Writer = sinks.accept_all) -> DataFrame:
    """Archive continuously through the user's own writer; one row per batch with the last call's result and its receipt."""
    own = assembler(spark, "archive_stream_custom_writer", data_dir, settings, windows.WriterAssembler, writer=writer)
    emitted = own.run(_source(spark, data_dir, settings, max_files_per_trigger))
    calls = own.calls().select(*windows.WINDOW, "bytes_handed", "ok")
    return emitted.join(calls, windows.WINDOW).select(*windows.WINDOW, "windowed_key", "bucket", "object_name", "bytes_handed", "ok", F.col("payload_length").alias("receipt_value"))


def archive_topics(spark: SparkSession, data_dir: str, topics: Topics, settings: Settings = DEFAULT) -> DataFrame:
    """Archive the records of one topic and publish receipts on another; returns the newest receipt of each batch.

    ``data_dir`` holds the routing map and the settings history. Objects, state and progress are kept in the job's folder.
    """
    paths = stream_paths(spark, "archive_topics", f"{data_dir}/{topics.events}/{topics.receipts}", settings)
    own = windows.TopicAssembler(spark, data_dir, paths, topics.partitions_of(spark), settings, send=topics.send)
    own.run(topics.read_events(spark))
    return topics.newest_receipts(spark)


def archive_late_repair(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the events that the stream dropped as late to the stored archive; one row per batch that had some.

    Each touched object is stored again from the stream's batches and all late events, so a second run adds nothing twice.
    """
    own = assembler(spark, "archive_late_repair", data_dir, settings)
    on_time = own.run(_source(spark, data_dir, settings, max_files_per_trigger))
    rejected = storage.read_if_written(spark, own.paths.rejects)
    late = batching.ndjson_batches(batching.assign_window(records.valid_events(rejected.where("reason = 'late'"), settings), settings))
    placed = archive.add_lengths(own.place(late, -1))
    names = [name for name in windows.NAMES if name in placed.columns]
    known = on_time.select(*windows.WINDOW, F.struct(*names).alias("_names"), F.col("n_events").alias("n_on_time"), F.col("payload_length").alias("_length"))
    repaired = placed.join(known, windows.WINDOW, "left").withColumns({name: F.when(F.col("_names").isNull(), F.col(name)).otherwise(F.col(f"_names.{name}")) for name in names})
    total = F.col("payload_length") + F.coalesce(F.col("_length") + 1, F.lit(0))
    repaired.withColumn("n_on_time", F.coalesce("n_on_time", F.lit(0))).withColumn("payload_length", total).drop("_names", "_length").write.mode("overwrite").parquet(own.paths.repaired)
    repaired = spark.read.parquet(own.paths.repaired)
    touched = repaired.select("bucket", "object_name").distinct()
    columns = ["group_key", "window_start", "window_end", "n_events", "payload", *names]
    objects = on_time.join(touched, ["bucket", "object_name"], "left_semi").select(*columns).unionByName(repaired.select(*columns))
    sinks.store_objects(objects, own.paths.objects).write.format("noop").mode("overwrite").save()
    repaired.select("windowed_key", F.col("payload_length").cast("string").alias("value")).write.mode("overwrite").parquet(own.paths.repair_receipts)
    return repaired.select(*windows.WINDOW, "windowed_key", "bucket", "object_name", "n_on_time", F.col("n_events").alias("n_late"), F.col("payload").alias("late_payload"), "payload_length")


def stream_route_refresh(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Name and bucket of each batch under live settings, with the version and micro-batch that gave them."""
    emitted = assembler(spark, "stream_route_refresh", data_dir, settings, windows.VersionedAssembler).run(_source(spark, data_dir, settings, max_files_per_trigger))
    return emitted.select("group_key", "window_start", F.expr("batch_id div 2").alias("micro_batch"), "version", "object_name", "bucket")


def stateful_batch(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Key-window batches built incrementally, kept across micro-batches and restarts."""
    emitted = assembler(spark, "stateful_batch", data_dir, settings, store=False).run(_source(spark, data_dir, settings, max_files_per_trigger))
    return emitted.select("group_key", "window_start", "window_end", "n_events", "payload")


def suppress_time_limit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each window emitted once, complete, after it closed."""
    emitted = assembler(spark, "suppress_time_limit", data_dir, settings, store=False).run(_source(spark, data_dir, settings, max_files_per_trigger))
    return emitted.select("group_key", "window_start", F.lit(1).alias("emission_no"), "n_events", "payload_length")


def changelog_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Every update of each window as a record with the whole payload so far."""
    own = assembler(spark, "changelog_stream", data_dir, settings, windows.ChangelogAssembler, store=False)
    own.run(_source(spark, data_dir, settings, max_files_per_trigger))
    updates = spark.read.parquet(own.paths.changelog)
    return (updates.groupBy("group_key", "window_start")
            .agg(F.max_by(F.struct("n_events", "payload"), "batch_id").alias("_last"), F.count(F.lit(1)).alias("n_updates"))
            .select("group_key", "window_start", "_last.n_events", "_last.payload", "n_updates"))


def stream_ingest_quality(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Records per event-time minute and outcome, counted per micro-batch and summed."""

    def process(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        counts = batch.groupBy(F.date_trunc("minute", "ts").alias("minute"), "outcome").agg(
            F.count(F.lit(1)).alias("n_records"))
        windows.write_batch(counts, paths.counts, batch_id)

    paths = _run(spark, data_dir, "stream_ingest_quality", process, settings, max_files_per_trigger)
    return (spark.read.parquet(paths.counts).groupBy("minute", "outcome")
            .agg(F.sum("n_records").alias("n_records")))


def stream_tenant_usage(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived events, batches and bytes per tenant and object slot."""

    def process(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        usage = (batch.filter(F.col("outcome") == "valid")
                 .withColumn("slot_start", layout.floor_time(F.col("window_start"), settings.slot_seconds))
                 .groupBy("client", "slot_start", "group_key", "window_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(layout.utf8_bytes(F.col("line")) + 1).alias("b")))
        windows.write_batch(usage, paths.usage, batch_id)

    paths = _run(spark, data_dir, "stream_tenant_usage", process, settings, max_files_per_trigger, with_texts=True)
    per_batch = (spark.read.parquet(paths.usage).groupBy("client", "slot_start", "group_key", "window_start")
                 .agg(F.sum("n").alias("n"), F.sum("b").alias("b")))
    return per_batch.groupBy("client", "slot_start").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_batches"), F.sum("b").alias("payload_bytes"))


def stream_hot_key_alerts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                          max_files_per_trigger: int | None = None, min_share: float = 0.05) -> DataFrame:
    """Group keys with at least ``min_share`` of a minute's valid records (late ones included)."""

    def process(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
        counts = (batch.filter(F.col("outcome").isin("valid", "late"))
                  .groupBy(F.date_trunc("minute", "ts").alias("minute"), "group_key")
                  .agg(F.count(F.lit(1)).alias("n_records")))
        windows.write_batch(counts, paths.counts, batch_id)

    paths = _run(spark, data_dir, "stream_hot_key_alerts", process, settings, max_files_per_trigger)
    per_key = spark.read.parquet(paths.counts).groupBy("minute", "group_key").agg(
        F.sum("n_records").alias("n_records"))
    per_minute = per_key.groupBy("minute").agg(F.sum("n_records").alias("minute_records"))
    return (per_key.join(per_minute, "minute")
            .filter(F.col("n_records") >= F.col("minute_records") * F.lit(min_share))
            .select("minute", "group_key", "n_records", "minute_records",
                    (F.col("n_records") / F.col("minute_records")).alias("share")))


def source_event_stream(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic read as a stream into the envelope, stored exactly once by the file sink."""
    paths = stream_paths(spark, "source_event_stream", data_dir, settings)
    query = (_source(spark, data_dir, settings, max_files_per_trigger).select("raw", "ts", "partition_id", "seq").writeStream.format("parquet")
             .option("path", paths.envelope).option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("raw string, ts timestamp, partition_id int, seq long").parquet(paths.envelope)
