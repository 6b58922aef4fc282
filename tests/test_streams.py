"""Streaming jobs: results after draining, restarts from the checkpoint, and outcomes."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import brute
from eventarc.sinks import objects as sinks
from eventarc.streaming import jobs as streams

UTC = dt.timezone.utc
PARTS = 3


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def split_topic(source: str, target: str, parts: int) -> None:
    """Write the topic dump as ``parts`` files; each partition's offsets ascend across files."""
    table = pq.read_table(f"{source}/sdk_messages.parquet")
    order = pc.sort_indices(table, [("partition_id", "ascending"), ("seq", "ascending")])
    table = table.take(order)
    parts_of = []
    for pid in pc.unique(table["partition_id"]).to_pylist():
        rows = pc.indices_nonzero(pc.equal(table["partition_id"], pid)).to_pylist()
        parts_of += [(i, k * parts // len(rows)) for k, i in enumerate(rows)]
    part = pa.array([p for _, p in sorted(parts_of)])
    for k in range(parts):
        pq.write_table(table.filter(pc.equal(part, k)), f"{target}/sdk_messages_{k}.parquet")
    for name in ("bucket_routes", "config_versions"):
        shutil.copy(f"{source}/{name}.parquet", f"{target}/{name}.parquet")


@pytest.fixture(scope="module")
def expected(small):
    valid = brute.valid_events(small)
    flags = brute.late_flags(valid)
    kept = [e for e in valid if not flags[(e["partition_id"], e["seq"])][1]]
    return brute.batches(kept)


def _batch_set(rows):
    return {(r.group_key, naive(r.window_start), r.n_events, r.payload) for r in rows}


def _expected_set(expected):
    return {(k[0], k[1], v["n_events"], v["payload"]) for k, v in expected.items()}


def test_archive_stream_restart(spark, settings, small, expected):
    topic = tempfile.mkdtemp(prefix="topic-")
    split_topic(small, topic, PARTS)
    later = tempfile.mkdtemp(prefix="later-")
    shutil.move(f"{topic}/sdk_messages_{PARTS - 1}.parquet", f"{later}/last.parquet")
    first = streams.archive_stream(spark, topic, settings, max_files_per_trigger=1).collect()
    assert first
    shutil.move(f"{later}/last.parquet", f"{topic}/sdk_messages_{PARTS - 1}.parquet")
    rows = streams.archive_stream(spark, topic, settings, max_files_per_trigger=1).collect()
    assert _batch_set(rows) == _expected_set(expected)

    own = streams.assembler(spark, "archive_stream", topic, settings)
    paths = own.paths
    names = spark.createDataFrame([(r.bucket, r.object_name) for r in rows], "bucket string, object_name string")
    stored = sinks.read_objects(names, paths.objects).collect()
    assert all(r.content is not None and r.content.endswith("\n") for r in stored)
    lines_stored = sorted(line for r in stored for line in r.content.split("\n") if line)
    lines_rows = sorted(line for r in rows for line in r.payload.split("\n"))
    assert lines_stored == lines_rows
    receipts = [tuple(r) for r in own.receipts().collect()]
    assert sorted(receipts) == sorted((r.windowed_key, str(r.payload_length)) for r in rows)
    late = spark.read.parquet(paths.rejects).filter("reason = 'late'").count()
    valid = brute.valid_events(small)
    assert late == sum(1 for v in brute.late_flags(valid).values() if v[1])


def test_stateful_and_changelog(spark, settings, small, expected):
    topic = tempfile.mkdtemp(prefix="topic-")
    split_topic(small, topic, PARTS)
    assert _batch_set(streams.stateful_batch(spark, topic, settings, 1).collect()) == _expected_set(expected)
    log = streams.changelog_stream(spark, topic, settings, 1).collect()
    assert _batch_set(log) == _expected_set(expected)
    assert all(r.n_updates >= 1 for r in log)
    once = streams.suppress_time_limit(spark, topic, settings, 1).collect()
    assert {(r.group_key, naive(r.window_start), r.n_events) for r in once} == \
        {(k[0], k[1], v["n_events"]) for k, v in expected.items()}
    assert all(r.emission_no == 1 for r in once)


def test_ingest_quality_counts_every_record(spark, settings, small):
    topic = tempfile.mkdtemp(prefix="topic-")
    split_topic(small, topic, PARTS)
    rows = streams.stream_ingest_quality(spark, topic, settings, 1).collect()
    records = brute.records(small)
    assert sum(r.n_records for r in rows) == len(records)
    by_outcome = {}
    for r in rows:
        by_outcome[r.outcome] = by_outcome.get(r.outcome, 0) + r.n_records
    valid = brute.valid_events(small)
    late = sum(1 for v in brute.late_flags(valid).values() if v[1])
    assert by_outcome.get("late", 0) == late
    assert by_outcome.get("valid", 0) == len(valid) - late


def test_source_event_stream_delivers_every_row_once(spark, settings, small):
    topic = tempfile.mkdtemp(prefix="topic-")
    split_topic(small, topic, PARTS)
    rows = streams.source_event_stream(spark, topic, settings, 1).collect()
    assert len(rows) == len(brute.load(small, "sdk_messages"))
    again = streams.source_event_stream(spark, topic, settings, 1).collect()
    assert len(again) == len(rows)


def test_byte_limit_splits_micro_batches(spark, settings, small, expected):
    topic = tempfile.mkdtemp(prefix="topic-")
    split_topic(small, topic, PARTS)
    limited = settings.with_(stream_max_bytes_per_trigger=1)  # below one file: one file per micro-batch
    rows = streams.stateful_batch(spark, topic, limited).collect()
    assert _batch_set(rows) == _expected_set(expected)
    paths = streams.stream_paths(spark, "stateful_batch", topic, limited)
    assert spark.read.parquet(paths.rejects).select("batch_id").distinct().count() == PARTS
