"""Streams give the same rows however the topic is cut into files and micro-batches."""

import dataclasses
import json
import os
import tempfile
import uuid
import weakref

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventarc.functions import jsontext
from eventarc.plans.audits import object_prefix
from eventarc.sinks.objects import log_rows
from eventarc.streaming import clock
from eventarc.streaming import jobs as streams
from test_streams import _batch_set, _expected_set, expected


def _topic(small: str, masks) -> str:
    """One file for each mask, read in this order."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(f"{small}/sdk_messages.parquet").sort_by([("partition_id", "ascending"), ("seq", "ascending")])
    for n, mask in enumerate(masks(table)):
        path = f"{folder}/sdk_messages_{n}.parquet"
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))
    for name in ("bucket_routes", "config_versions"):
        pq.write_table(pq.read_table(f"{small}/{name}.parquet"), f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def own(settings):
    return dataclasses.replace(settings, work_root=f"{settings.work_root}/{uuid.uuid4().hex}")


@pytest.mark.parametrize("job", [streams.stateful_batch, streams.archive_stream])
def test_one_file_for_each_partition_loses_nothing(spark, own, small, expected, job):
    topic = _topic(small, lambda t: [pc.equal(t["partition_id"], p) for p in pc.unique(t["partition_id"])])
    rows = job(spark, topic, own, max_files_per_trigger=1).collect()
    assert _batch_set(rows) == _expected_set(expected)


def test_later_offsets_in_an_older_file_lose_nothing(spark, own, small):
    def halves(table):
        middle = pc.quantile(table["seq"], 0.5)[0].as_py()
        return [pc.greater(table["seq"], middle), pc.less_equal(table["seq"], middle)]

    counted = streams.stream_ingest_quality(spark, _topic(small, halves), own, max_files_per_trigger=1)
    records = spark.read.parquet(f"{small}/sdk_messages.parquet").select("partition_id", "seq").distinct().count()
    assert counted.agg(F.sum("n_records")).first()[0] == records


@pytest.mark.parametrize("raw", ['{"a":' + "[" * 500 + "1e9" + "]" * 500 + "}", '{"a":1e400,"b":-1e999}', '{"a":' + "7" * 5000 + "}"])
def test_extreme_values_become_one_stable_line(raw):
    ok, value, exact = jsontext.parse(raw)
    assert ok
    line = jsontext.compact(value, exact)
    assert jsontext.compact(*jsontext.parse(line)[1:]) == line
    assert "Infinity" not in line and line.count("7" * 5000) == raw.count("7" * 5000)


def test_line_terminators_survive(spark):
    # Text made up for the test: characters that end a line for a regular expression.
    text = 'a b c\u0085d\n"e"'
    rows = spark.createDataFrame([(text,)], "payload string").selectExpr("'k' group_key", "now() window_start", "'o' object_name", "payload")
    assert json.loads(log_rows(rows).first().logged_value) == text
    names = spark.createDataFrame([("x/a\nb.c.w",), ("plain",)], "name string")
    assert [row[0] for row in names.select(object_prefix(F.col("name"))).collect()] == ["x/a\nb.c.", ""]


def test_clock_task_lets_go_of_texts_before_it_has_read_all():
    """Records made up for the test: three frames of one partition, out of order, with a copy and a late record."""
    at = lambda seconds: pd.Timestamp("2026-07-01") + pd.Timedelta(seconds=seconds)

    def frame(*records):
        rows = pd.DataFrame({"seq": [seq for seq, _ in records], "ts": [at(seconds) for _, seconds in records]})
        return rows.assign(partition_id=0, raw="x", reason=None, missing_field=None, client="c", group_key="k", line="x",
                           window_start=rows["ts"].dt.floor("30s"), window_end=rows["ts"].dt.floor("30s") + pd.Timedelta(seconds=30))

    alive = []

    def frames():
        for records in (((3, 5), (4, 70)), ((1, 10), (2, 40)), ((2, 40), (5, 61))):
            assert all(seen() is None for seen in alive[:-1])
            one = frame(*records)
            alive.append(weakref.ref(one))
            yield one
            del one

    class State:
        exists = False

        def update(self, value):
            self.value = value

    state = State()
    out = pd.concat(clock._advance(3000)((0,), frames(), state))
    assert dict(zip(out["seq"], out["outcome"])) == {1: "valid", 2: "valid", 3: "late", 4: "valid", 5: "valid"} and len(out) == 5
    assert state.value[0] == int(at(70).timestamp() * 1000)
