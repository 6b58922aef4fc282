"""Jobs that start from the stored archive: rebuild, load, replay, move, check and erase its events.

Each job reads the object listing with its bodies and writes into a folder of its
own, which counts only once everything in it is written. So a rerun replaces what the
last run gave in one step, and a stopped run leaves nothing that anyone reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import layout
from eventarc.operators import archive, restore, routing
from eventarc.plans.audits import conforms, object_prefix, receipt_windows
from eventarc.plans.jobs import archive_runs
from eventarc.sinks import objects as sinks
from eventarc.sinks.runs import Run
from eventarc.sources import tables


def _run(spark: SparkSession, data_dir: str, job: str, settings: Settings, write: Callable[[Callable[[str], str]], None]):
    """Let ``write`` fill the folder of a new run of ``job``, then make the run the current one."""
    tables.prepare_session(spark)
    runs = archive_runs(spark, job, data_dir, settings)
    run = Run(runs.new_name(), None, None, settings.slot_seconds)
    write(lambda table: runs.folder(run.name, table))
    runs.commit(run)
    return runs


def _read_archive(spark: SparkSession, data_dir: str, folder: Callable[[str], str], settings: Settings) -> DataFrame:
    """Every event of the stored archive; unusable lines are set aside in the run's table ``unusable``."""
    restore.stored_lines(tables.read_archive_objects(spark, data_dir), settings).write.parquet(folder("lines"))
    lines = spark.read.parquet(folder("lines"))
    lines.where("group_key is null").select(*restore.UNUSABLE).distinct().write.parquet(folder("unusable"))
    return restore.restored_events(lines)


def object_rebatch_by_event_time(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The batches of every key and window, rebuilt from stored objects by the event time that each line carries."""
    def write(folder: Callable[[str], str]) -> None:
        restore.restored_batches(_read_archive(spark, data_dir, folder, settings), settings).write.parquet(folder("batches"))

    return _run(spark, data_dir, "object_rebatch_by_event_time", settings, write).table("batches").select(
        "group_key", "window_start", "window_end", "n_objects", "n_events", "payload_length", "payload")


def archive_rebatch(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The rebuilt batches under their receipt keys, to be held against a fresh backfill."""
    batches = object_rebatch_by_event_time(spark, data_dir, settings)
    key = layout.windowed_key(F.col("group_key"), F.col("window_start"), F.col("window_end"), settings.window_delimiter)
    return batches.select(key.alias("windowed_key"), "n_events", "payload_length", "payload")


def archive_event_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The stored archive as a table of events, one folder a day."""
    columns = ["day", "event_time", "client", "app", "event_name", "line"]

    def write(folder: Callable[[str], str]) -> None:
        events = _read_archive(spark, data_dir, folder, settings).withColumn("day", F.date_format("event_time", layout.DAY))
        events.select(*columns).write.partitionBy("day").parquet(folder("events"))

    runs = _run(spark, data_dir, "archive_event_table", settings, write)
    return runs.table("events").withColumn("day", F.col("day").cast("string")).select(*columns)


def archive_replay(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, topic: str = "replay", n_partitions: int = 8,
                   kafka_options: dict | None = None) -> DataFrame:
    """The archive's events as records of a topic, each partition in time order, so that none counts as late.

    All events of a key go to one partition. With ``kafka_options`` the records are published there, otherwise they stay a table.
    """
    def write(folder: Callable[[str], str]) -> None:
        events = _read_archive(spark, data_dir, folder, settings).select(
            F.pmod(F.xxhash64("group_key"), F.lit(n_partitions)).cast("int").alias("partition_id"), F.col("event_time").alias("ts"), F.col("line").alias("raw"))
        restore.number_in_order(events, "partition_id", ["ts", "raw"]).write.parquet(folder("records"))

    runs = _run(spark, data_dir, "archive_replay", settings, write)
    records = runs.table("records").select(F.lit(topic).alias("topic"), "partition_id", "seq", "ts", "raw")
    if kafka_options:  # a partition's records keep their order only if one task sends them
        (records.repartition(n_partitions, "partition_id").sortWithinPartitions("partition_id", "seq")
         .select("topic", F.col("partition_id").alias("partition"), F.col("ts").alias("timestamp"), F.col("raw").alias("value"))
         .write.format("kafka").options(**kafka_options).save())
    return records


def archive_relayout(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The archive rewritten under the names and buckets of the newest settings, beside the old one.

    Old objects that could not be read in full are listed in the run's table ``unchecked``.
    """
    latest = routing.latest_version(tables.read_config_versions(spark, data_dir), settings)

    def write(folder: Callable[[str], str]) -> None:
        batches = restore.restored_batches(_read_archive(spark, data_dir, folder, settings), settings)
        named = archive.add_layout(batches, settings.folder if settings.folder is not None else latest.folder, latest.slot_seconds, settings)
        placed = archive.route(named, tables.read_routes(spark, data_dir), settings)
        batches_in_order = F.array_sort(F.collect_list(F.struct("window_start", "group_key", "payload")))
        built = placed.groupBy("bucket", "object_name").agg(F.count(F.lit(1)).alias("n_batches"), F.sum("n_events").alias("n_events"), batches_in_order.alias("_batches"))
        body = F.concat(F.array_join(F.transform("_batches", lambda batch: batch["payload"]), "\n"), F.lit("\n"))
        built.select("bucket", "object_name", "n_batches", "n_events", layout.utf8_bytes(body).alias("size_bytes"), body.alias("body")).write.parquet(folder("listing"))
        sinks.store_bodies(spark.read.parquet(folder("listing")), folder("objects")).write.parquet(folder("stored"))
        tables.read_archive_objects(spark, data_dir).where(restore.unchecked()).select("bucket", "object_name", "size_bytes").write.parquet(folder("unchecked"))

    return _run(spark, data_dir, "archive_relayout", settings, write).table("listing")


def archive_payload_audit(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Whether each payload that a receipt acknowledges is stored with that length, and which stored ones nobody acknowledged.

    An early emission held the first lines of the last one, so the length of any of its beginnings counts as stored.
    """
    objects = tables.read_archive_objects(spark, data_dir)
    lines = restore.stored_lines(objects, settings).where("group_key is not null").drop("line").checkpoint()
    start = F.timestamp_millis("window_ms")
    key = layout.windowed_key(F.col("group_key"), start, layout.add_seconds(start, settings.window_seconds), settings.window_delimiter)
    stored = (lines.groupBy(key.alias("windowed_key"), F.col("prefix_length").alias("payload_length"))
              .agg(F.size(F.collect_set(F.struct("bucket", "object_name"))).cast("long").alias("n_objects"), F.max("whole").alias("whole")))
    receipts = tables.read_receipts(spark, data_dir)
    length = F.regexp_extract("value", r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("long")
    acknowledged = receipts.select("windowed_key", length.alias("payload_length")).where("payload_length is not null").groupBy(
        "windowed_key", "payload_length").agg(F.count(F.lit(1)).alias("n_receipts"))
    unread = objects.where(restore.unchecked()).select(object_prefix(F.col("object_name")).alias("expected_prefix")).where("expected_prefix <> ''").distinct()
    unread_keys = receipt_windows(receipts, tables.read_config_versions(spark, data_dir), settings).join(unread, "expected_prefix", "left_semi").select(
        "windowed_key", F.lit(True).alias("unread"))
    both = acknowledged.join(stored, ["windowed_key", "payload_length"], "full_outer").where("n_receipts is not null or whole").join(unread_keys, "windowed_key", "left")
    status = (F.when(F.col("n_receipts").isNull(), "unacknowledged").when(F.col("n_objects") > 0, "stored").when(F.col("unread"), "unchecked").otherwise("missing"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return both.select("windowed_key", "payload_length", count("n_receipts"), count("n_objects"), status.alias("status"))


def archive_erase_client(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, client: str = "zentrack") -> DataFrame:
    """One tenant's events erased from all stored objects, also from those that it shares.

    Returns the objects rewritten, deleted or left unchecked. The run's table ``listing`` is the archive without the tenant's
    events; it replaces the old listing once every rewritten object is in it.
    """
    def write(folder: Callable[[str], str]) -> None:
        objects = tables.read_archive_objects(spark, data_dir)
        restore.erased(objects, client, settings).write.parquet(folder("changes"))
        changes = spark.read.parquet(folder("changes")).where("action <> 'unchecked'")
        key = ["bucket", "object_name"]
        names = routing.checked_small(changes.select(*key), settings.max_broadcast_rows, "erased objects")
        rewritten = changes.where("action = 'rewritten'").select(*key, "size_bytes", F.current_timestamp().alias("last_modified"), "body")
        objects.join(names, key, "left_anti").unionByName(rewritten).write.parquet(folder("listing"))

    return _run(spark, data_dir, "archive_erase_client", settings, write).table("changes")


def rerouted(objects: DataFrame, routes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The object listing after every object has moved to the bucket that ``routes`` gives its name.

    Objects that meet under one name are joined in the order in which they were last written. Only these are shuffled.
    """
    client = layout.client_from_object_name(F.col("object_name"), settings.key_delimiter)
    routed = routing.lookup_bucket(objects.withColumnRenamed("bucket", "old_bucket").withColumn("_client", client), "_client", routes, settings, bucket_col="_routed")
    aimed = routed.withColumn("bucket", F.when(conforms(F.col("object_name"), settings.key_delimiter), F.col("_routed")).otherwise(F.col("old_bucket"))).drop("_client", "_routed", "matched")
    key = ["bucket", "object_name"]
    meeting = routing.checked_small(aimed.groupBy(*key).count().where("count > 1").select(*key), settings.max_broadcast_rows, "merged objects")
    alone = aimed.join(meeting, key, "left_anti").select(*key, "size_bytes", "last_modified", "body", F.lit(1).cast("long").alias("n_sources"),
                                                        (F.col("old_bucket") != F.col("bucket")).alias("moved"))
    parts = F.array_sort(F.collect_list(F.struct("last_modified", "old_bucket", "body")))
    ended = lambda text: F.when((text != "") & ~F.endswith(text, F.lit("\n")), F.concat(text, F.lit("\n"))).otherwise(text)
    body = F.aggregate("_parts", F.lit(""), lambda text, part: F.concat(ended(text), part["body"]))
    merged = (aimed.join(meeting, key, "left_semi").groupBy(*key)
              .agg(parts.alias("_parts"), F.sum("size_bytes").alias("_listed"), F.sum(layout.utf8_bytes(F.col("body"))).alias("_fetched"), F.max("last_modified").alias("last_modified"),
                   F.count(F.lit(1)).alias("n_sources"), F.max(F.col("old_bucket") != F.col("bucket")).alias("moved"))
              .withColumn("body", body).withColumn("size_bytes", F.col("_listed") + F.coalesce(layout.utf8_bytes(F.col("body")) - F.col("_fetched"), F.lit(0))))
    return alone.unionByName(merged.select(*alone.columns))


def archive_reroute(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Stored objects moved to the bucket that today's routing map gives them; returns the listing after the move.

    Moved objects are stored first. Only then does the new listing, without their old places, become the current one.
    """
    def write(folder: Callable[[str], str]) -> None:
        rerouted(tables.read_archive_objects(spark, data_dir), tables.read_routes(spark, data_dir), settings).write.parquet(folder("listing"))
        moved = spark.read.parquet(folder("listing")).where("moved and body is not null")
        sinks.store_bodies(moved, folder("objects")).write.parquet(folder("stored"))

    return _run(spark, data_dir, "archive_reroute", settings, write).table("listing")
