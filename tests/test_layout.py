"""Names, slots, windows and lengths as Spark expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventarc.functions import layout


@pytest.mark.parametrize("name, client", [
    ("logs/20240101/rawlog.20240101_033500.com.example.shop-AAAA-BBBB_com.example.shop_purchase.w-1",
     "com.example.shop-AAAA-BBBB"),
    ("20240101/rawlog.20240101_033500.com.example.shop-AAAA-BBBB_com.example.shop_purchase.w-1", None),
    ("logs/20240101/20240101_033500.com.example.shop-AAAA-BBBB_com.example.shop_purchase.w-1",
     "example.shop-AAAA-BBBB"),
    ("f/d/rawlog.t.big_co_a_e.w", "big"),
    ("f/d/rawlog.t._a_e.w", ""),
    ("a/b/20240101/rawlog.t.c_a_e.w", "c"),
    ("a/b/c.d/20240101/rawlog.20240101_033500.c_a_e.w", "20240101"),
    ("f/d/rawlog.t.___", None),
    ("f/d/rawlog", None),
])
def test_client_from_object_name(spark, name, client):
    row = spark.createDataFrame([(name,)], "n string").select(
        layout.client_from_object_name(F.col("n")).alias("c")).first()
    assert row.c == client


def test_lengths(spark):
    row = spark.createDataFrame([("aé😀", '{"i":1}\n{"i":2}')], "a string, b string").select(
        layout.utf16_length(F.col("a")).alias("a16"), layout.utf16_length(F.col("b")).alias("b16"),
        (layout.utf8_bytes(F.col("b")) + 1).alias("b8")).first()
    assert (row.a16, row.b16, row.b8) == (4, 15, 16)


def test_windows_slots_and_keys(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ts = [dt.datetime(2026, 7, 1, 0, 0, 59, 999000), dt.datetime(2026, 6, 30, 23, 59, 45),
          dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2026, 7, 1, 0, 1, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    rows = df.select(
        layout.stamp(layout.floor_time(F.col("ts"), 30)).alias("w"),
        layout.stamp(layout.floor_time(layout.floor_time(F.col("ts"), 30), 300)).alias("slot"),
        layout.windowed_key(F.lit("a/b_c_d"), layout.floor_time(F.col("ts"), 30),
                            layout.add_seconds(layout.floor_time(F.col("ts"), 30), 30)).alias("k")).collect()
    assert [r.w for r in rows] == ["20260701_000030", "20260630_235930", "19691231_235930", "20260701_000100"]
    assert [r.slot for r in rows] == ["20260701_000000", "20260630_235500", "19691231_235500", "20260701_000000"]
    assert rows[0].k == "a/b_c_d@20260701_000030-20260701_000100"


def test_object_name(spark):
    row = spark.createDataFrame([("a/b_c_d",)], "g string").select(
        layout.object_name("logs", F.lit("20240101"), F.lit("20240101_234000"), layout.safe_key(F.col("g")),
                           "w0").alias("o")).first()
    assert row.o == "logs/20240101/rawlog.20240101_234000.a-b_c_d.w0"
