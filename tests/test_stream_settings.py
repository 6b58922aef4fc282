"""Settings that change while a stream runs."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventarc.plans import batches
from eventarc.sinks.objects import CallJournal
from eventarc.streaming import clock
from eventarc.streaming import jobs as streams


def rows(df):
    return {(r.group_key, r.window_start): (r.version, r.object_name, r.bucket) for r in df.collect()}


def test_batches_keep_the_versions_their_micro_batch_recorded(spark, settings, small, tmp_path):
    data = str(tmp_path / "tables")
    shutil.copytree(small, data, copy_function=shutil.copyfile)
    os.chmod(data, 0o755)
    late = settings.with_(grace_seconds=10**6)  # no record is late, so the table job gives the same batches
    first = rows(streams.stream_route_refresh(spark, data, late))
    assert first == rows(batches.route_refresh(spark, data, late))

    # A new version that would have been in force for every window.
    versions = pq.read_table(f"{small}/config_versions.parquet")
    new = versions.slice(versions.num_rows - 1).to_pylist()[0]
    new |= {"version": new["version"] + 1, "sdk_folder": "moved", "applied_at": new["applied_at"] + dt.timedelta(seconds=1)}
    pq.write_table(pa.concat_tables([versions, pa.Table.from_pylist([new], schema=versions.schema)]),
                   f"{data}/config_versions.parquet")
    spark.catalog.refreshByPath(data)
    assert rows(streams.stream_route_refresh(spark, data, late)) == first


def test_streams_run_with_small_frames_and_leave_the_session_as_it_was(spark):
    class Writer:
        """In the place of a stream: gives the frame size that a stream would begin with."""

        def start(self):
            return int(spark.conf.get(clock.FRAME_ROWS))

    before = spark.conf.get(clock.FRAME_ROWS)
    try:
        for own, expected in (("10000", clock.STREAM_FRAME_ROWS), ("0", clock.STREAM_FRAME_ROWS), ("100", 100)):
            spark.conf.set(clock.FRAME_ROWS, own)
            assert clock.start(Writer(), spark) == expected
            assert spark.conf.get(clock.FRAME_ROWS) == own
    finally:
        spark.conf.set(clock.FRAME_ROWS, before)


def test_topic_partitions_spread_evenly_over_tasks(spark):
    partitions = spark.range(300).select(F.col("id").cast("int").alias("partition_id")).withColumn("key", clock.clock_key(spark, F.col("partition_id")))
    assert partitions.select("key").distinct().count() == 300
    for tasks in (8, 12, 200):
        placed = partitions.where("partition_id < 8").repartition(tasks, "key").select(F.spark_partition_id().alias("task"))
        assert placed.distinct().count() == 8


def test_reading_a_journal_makes_its_folder(tmp_path):
    """A task that lists the folder while another one makes it would fail."""
    assert CallJournal(str(tmp_path / "journal")).taken() == {}
    assert (tmp_path / "journal").is_dir()
