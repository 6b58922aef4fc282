"""The event topic as a stream, projected to the fixed envelope.

Offline, the topic is a folder (or glob) of Parquet files, read with the
declared envelope schema; each file is one unit of progress. Online, the same
envelope comes from Kafka: key, value, partition, offset and timestamp map to
msg_key, raw, partition_id, seq and ts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventarc.sources.tables import ENVELOPE, prepare_session


def read_message_stream(spark: SparkSession, path: str, base_path: str | None = None,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of envelope rows from Parquet files under ``path`` (a folder or glob).

    A micro-batch takes at most ``max_files_per_trigger`` files or, if that is
    not given, files up to about ``max_bytes_per_trigger`` bytes.
    """
    prepare_session(spark)
    reader = spark.readStream.schema(ENVELOPE)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path).select("partition_id", "seq", "ts", "msg_key", "raw")


#: A record in the broker's layout.
BROKER_RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


@dataclass(frozen=True)
class Topics:
    """The event topic and the receipt topic: names, and Spark's format and options for each.

    The defaults are for Kafka, which needs its connector on the cluster. There, the source's options
    should carry ``subscribe`` and ``maxOffsetsPerTrigger``: the partition clock sees a topic partition's rows of a
    micro-batch together. For files, ``source_schema`` is :data:`BROKER_RECORD`.
    """

    source_options: Mapping[str, str]
    receipt_options: Mapping[str, str]
    events: str = "events"
    receipts: str = "receipts"
    source_format: str = "kafka"
    receipt_format: str = "kafka"
    source_schema: str | None = None
    #: Ids of the event topic's partitions. If None, they are looked up in the records.
    partitions: frozenset[int] | None = None

    def _records(self, reader: DataStreamReader | DataFrameReader) -> DataFrame:
        reader = reader.format(self.source_format).options(**self.source_options)
        return (reader.schema(self.source_schema) if self.source_schema else reader).load().where(F.col("topic") == self.events)

    def read_events(self, spark: SparkSession) -> DataFrame:
        """The event topic as a stream of envelope rows."""
        prepare_session(spark)
        return self._records(spark.readStream).select(
            F.col("partition").alias("partition_id"), F.col("offset").alias("seq"), F.col("timestamp").alias("ts"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("raw"))

    def partitions_of(self, spark: SparkSession) -> set[int]:
        if self.partitions is not None:
            return set(self.partitions)
        return {row.partition for row in self._records(spark.read).select("partition").distinct().toLocalIterator()}

    def send(self, receipts: DataFrame) -> None:
        """Publish rows of ``key`` and ``value`` on the receipt topic. A retried micro-batch publishes its own again."""
        (receipts.select(F.lit(self.receipts).alias("topic"), "key", "value", F.current_timestamp().alias("timestamp"))
         .write.format(self.receipt_format).options(**self.receipt_options).mode("append").save())

    def newest_receipts(self, spark: SparkSession) -> DataFrame:
        """topic, key and value of the newest record of each key on the receipt topic."""
        options = {"subscribe": self.receipts, **self.receipt_options} if self.receipt_format == "kafka" else self.receipt_options
        records = spark.read.format(self.receipt_format).options(**options).load().where(F.col("topic") == self.receipts)
        newest = "offset" if "offset" in records.columns else "timestamp"
        return records.groupBy("topic", F.col("key").cast("string").alias("key")).agg(F.max_by(F.col("value").cast("string"), newest).alias("value"))


def topic_dump_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The topic dump files ``sdk_messages*.parquet`` of ``data_dir`` as a stream."""
    base = data_dir.rstrip("/")
    return read_message_stream(spark, f"{base}/sdk_messages*.parquet", base, max_files_per_trigger,
                               max_bytes_per_trigger)


def topic_partitions(spark: SparkSession, data_dir: str) -> set[int]:
    """Ids of all partitions in the topic dump of ``data_dir``. Only that column is read."""
    rows = spark.read.schema(ENVELOPE).parquet(f"{data_dir.rstrip('/')}/sdk_messages*.parquet").select("partition_id").distinct()
    return {row.partition_id for row in rows.toLocalIterator()}
