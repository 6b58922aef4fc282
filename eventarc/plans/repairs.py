"""Jobs that add to a finished archive what its first run had to leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.operators import arrays, batching
from eventarc.plans import jobs
from eventarc.sinks import objects as sinks

OBJECT = ["bucket", "object_name"]
BATCH = ["group_key", "window_start"]


def recover_arrays(spark: SparkSession, data_dir: str, job: str, settings: Settings = DEFAULT,
                   kafka_options: dict | None = None) -> DataFrame:
    """Add the events in array messages to the archive that the last run of ``job`` left; one row per batch that gets some.

    Every object that gains events is stored again from the run's own records and
    all recovered ones, so a second or repeated recovery adds nothing twice. The
    receipts of changed batches follow their objects. Elements that are no events are
    set aside in the run's table ``rejected_elements``.
    """
    runs = jobs.archive_runs(spark, job, data_dir, settings)
    run = runs.live()[-1]
    revision = runs.new_revision()

    def stored(table: str, rows: DataFrame) -> DataFrame:
        path = runs.folder(run.name, f"{revision}/{table}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    staged = spark.read.parquet(runs.folder(run.name, "staged"))
    elements = stored("elements", arrays.array_elements(staged.where("reason = 'not_object'"), settings).distinct())
    stored("rejected_elements", elements.where("reason is not null").select("partition_id", "seq", "place", "reason", F.col("line").alias("element")))

    events = jobs.place_lines(spark, data_dir, elements.where("reason is null"), run.slot_seconds, settings)
    own = jobs.place_lines(spark, data_dir, staged.where("reason is null"), run.slot_seconds, settings).withColumn("place", F.lit(-1).cast("long"))
    columns = [*sinks.LINE_COLUMNS, "place"]
    lines = own.join(events.select(*OBJECT).distinct(), OBJECT, "left_semi").select(*columns).unionByName(events.select(*columns))
    rebuilt = stored("rebuilt", sinks.store_lines(lines, runs.folder(run.name, "objects")))

    before = spark.read.parquet(runs.folder(run.name, "batches"))
    batches = stored("batches", before.join(rebuilt.select(*OBJECT).distinct(), OBJECT, "left_anti").unionByName(rebuilt))
    stored("manifest", sinks.manifest_rows(batches))
    items = F.array_sort(F.collect_list(F.struct("partition_id", "seq", "place", "line")))
    added = events.groupBy(*BATCH).agg(items.alias("_items")).select(
        *BATCH, F.size("_items").cast("long").alias("n_recovered"), F.array_join(F.transform("_items", lambda item: item["line"]), "\n").alias("recovered_payload"))
    recovered = stored("recovered", rebuilt.join(added, BATCH).withColumn("n_stored", F.col("n_events") - F.col("n_recovered")))
    stored("receipts", spark.read.parquet(runs.folder(run.name, "receipts")).unionByName(sinks.receipt_rows(recovered)))
    if kafka_options:
        sinks.send_receipts(recovered, kafka_options)
    runs.revise(run, revision)
    return recovered


def archive_array_recovery(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Archive the topic dump, then add the events that came several to a message as a JSON array."""
    jobs.run_archive(spark, data_dir, settings, "archive_array_recovery")
    return recover_arrays(spark, data_dir, "archive_array_recovery", settings).select(
        *BATCH, "windowed_key", *OBJECT, "n_stored", "n_recovered", "recovered_payload", "payload_length")
