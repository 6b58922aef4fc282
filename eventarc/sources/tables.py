"""Readers of the archiver's input tables, each with a declared schema.

Schemas are never inferred: the topic dump is untrusted and a declared
schema also lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# The event envelope: one row per record read from the event topic.
ENVELOPE = StructType([
    StructField("partition_id", IntegerType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("raw", StringType()),
])

ROUTES = StructType([
    StructField("client", StringType()),
    StructField("bucket", StringType()),
])

CONFIG_VERSIONS = StructType([
    StructField("version", LongType()),
    StructField("applied_at", TimestampType()),
    StructField("sdk_folder", StringType()),
    StructField("slot_seconds", IntegerType()),
    StructField("routes", ArrayType(ROUTES)),
])

ARCHIVE_OBJECTS = StructType([
    StructField("object_name", StringType()),
    StructField("bucket", StringType()),
    StructField("size_bytes", LongType()),
    StructField("last_modified", TimestampType()),
    StructField("body", StringType()),
])

RECEIPTS = StructType([
    StructField("partition_id", IntegerType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("windowed_key", StringType()),
    StructField("value", StringType()),
])

BATCH = StructType([
    StructField("group_key", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("n_events", LongType()),
    StructField("payload", StringType()),
])

SCHEMAS = {
    "sdk_messages": ENVELOPE,
    "bucket_routes": ROUTES,
    "config_versions": CONFIG_VERSIONS,
    "archive_objects": ARCHIVE_OBJECTS,
    "receipts": RECEIPTS,
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """All archive times are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sdk_messages")


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_routes")


def read_config_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "config_versions")


def read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_objects")


def read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "receipts")
