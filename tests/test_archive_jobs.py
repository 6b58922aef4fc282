"""Whole archive jobs: stored objects, receipts, reruns, ranges and writers."""

import datetime as dt
import json
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from eventarc.plans import jobs
from eventarc.sinks.objects import ObjectStore

UTC = dt.timezone.utc


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module")
def model(small):
    return brute.batches(brute.valid_events(small))


def _stored(runs):
    """Every object of the archive, with its content."""
    return {(r.bucket, r.object_name): r.content for r in runs.contents().collect()}


def test_backfill_stores_objects_and_receipts(spark, settings, small, model):
    rows = jobs.archive_backfill(spark, small, settings).collect()
    assert {(r.group_key, naive(r.window_start), r.payload) for r in rows} == \
        {(k[0], k[1], v["payload"]) for k, v in model.items()}
    for r in rows:
        assert r.payload_length == len(r.payload.encode("utf-16-le")) // 2
        assert r.n_events == r.payload.count("\n") + 1
    runs = jobs.archive_runs(spark, "archive_backfill", small, settings)
    stored = _stored(runs)
    expected = {}
    for r in sorted(rows, key=lambda r: (r.window_start, r.group_key)):
        expected[(r.bucket, r.object_name)] = expected.get((r.bucket, r.object_name), "") + r.payload + "\n"
    assert stored == expected
    receipts = {(r.windowed_key, r.value) for r in runs.table("receipts").collect()}
    assert receipts == {(r.windowed_key, str(r.payload_length)) for r in rows}
    assert all(r.value.isdigit() for r in runs.table("receipts").collect())

    # A rerun replaces instead of appending.
    jobs.archive_backfill(spark, small, settings).count()
    again = _stored(runs)
    assert again == stored
    assert runs.table("receipts").count() == len(rows)

    rejects = runs.table("rejects")
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    assert rejects.count() == sum(1 for r in brute.records(small) if brute.classify(r)[0])


def test_range_rerun_replaces_only_its_slots(spark, settings, small):
    full = {(r.group_key, naive(r.window_start)): r for r in jobs.archive_backfill(spark, small, settings).collect()}
    lo, hi = dt.datetime(2026, 7, 1, 0, 0, tzinfo=UTC), dt.datetime(2026, 7, 1, 0, 30, tzinfo=UTC)
    ranged = jobs.archive_backfill_range(spark, small, settings, lo, hi).collect()
    inside = {k: v for k, v in full.items() if lo.replace(tzinfo=None) <= k[1] < hi.replace(tzinfo=None)}
    assert {(r.group_key, naive(r.window_start), r.payload) for r in ranged} == \
        {(k[0], k[1], v.payload) for k, v in inside.items()}
    runs = jobs.archive_runs(spark, "archive_backfill", small, settings)
    contents = _stored(runs)
    expected = {}
    for r in sorted(full.values(), key=lambda r: (r.window_start, r.group_key)):
        expected[(r.bucket, r.object_name)] = expected.get((r.bucket, r.object_name), "") + r.payload + "\n"
    assert contents == expected
    assert runs.table("receipts").count() == len(full)


def test_sink_log_round_trip(spark, settings, small, model):
    rows = jobs.sink_log(spark, small, settings).collect()
    assert len(rows) == len(model)
    for r in rows:
        assert json.loads(r.logged_value) == model[(r.group_key, naive(r.window_start))]["payload"]


def test_custom_writer_sees_each_batch_once_in_window_order(spark, settings, small, model, tmp_path):
    calls = str(tmp_path)

    def writer(bucket, object_name, text):
        with open(f"{calls}/{bucket}-{object_name.replace('/', '-')}", "a") as log:
            log.write(json.dumps([bucket, object_name, text]) + "\n")
        return "a" in text

    status = jobs.sink_custom_writer(spark, small, settings, writer)
    rows = status.collect()
    assert status.count() == len(rows) == len(model)
    expected = {}
    for r in sorted(rows, key=lambda r: (r.window_start, r.group_key)):
        text = model[(r.group_key, naive(r.window_start))]["payload"] + "\n"
        assert (r.bytes_handed, r.ok) == (len(text.encode("utf-8")), "a" in text)
        expected.setdefault((r.bucket, r.object_name), []).append(text)
    seen = {}
    for name in os.listdir(calls):
        for line in open(f"{calls}/{name}"):
            bucket, object_name, text = json.loads(line)
            seen.setdefault((bucket, object_name), []).append(text)
    assert seen == expected


def _agree(runs):
    """The archive's objects, after checking manifest, batches and receipts against them."""
    stored = _stored(runs)
    assert {(r.bucket, r.object_name): r.size_bytes for r in runs.table("manifest").collect()} == \
        {name: len(text.encode("utf-8")) for name, text in stored.items()}
    batches = runs.table("batches").collect()
    assert {(r.bucket, r.object_name) for r in batches} == set(stored)
    assert sorted(r.windowed_key for r in runs.table("receipts").collect()) == sorted(r.windowed_key for r in batches)
    return stored


def test_rerun_leaves_nothing_of_an_earlier_folder_or_emptied_slot(spark, settings, small, tmp_path):
    data = str(tmp_path / "tables")
    shutil.copytree(small, data, copy_function=shutil.copyfile)
    os.chmod(data, 0o755)
    first = jobs.archive_backfill(spark, data, settings.with_(folder="before"))
    n_first = first.count()
    jobs.archive_backfill(spark, data, settings.with_(folder="after"))
    runs = jobs.archive_runs(spark, "archive_backfill", data, settings)
    whole = _agree(runs)
    assert {name.split("/")[0] for _, name in whole} == {"after"}

    # The topic loses every record of one slot; a range rerun empties that slot and nothing else.
    lo, hi = dt.datetime(2026, 7, 1, 0, 5, tzinfo=UTC), dt.datetime(2026, 7, 1, 0, 10, tzinfo=UTC)
    messages = pq.read_table(f"{small}/sdk_messages.parquet")
    at = pc.cast(pc.cast(messages["ts"], "timestamp[us]"), "int64")
    inside = pc.and_(pc.greater_equal(at, int(lo.timestamp() * 1e6)), pc.less(at, int(hi.timestamp() * 1e6)))
    assert pc.sum(inside).as_py() > 0
    pq.write_table(messages.filter(pc.invert(inside)), f"{data}/sdk_messages.parquet")
    spark.catalog.refreshByPath(data)
    assert jobs.archive_backfill_range(spark, data, settings.with_(folder="after"), lo, hi).count() == 0
    emptied = _agree(runs)
    assert emptied == {k: v for k, v in whole.items() if "/rawlog.20260701_000500." not in k[1]}
    assert len(emptied) < len(whole)
    assert first.count() == n_first  # an earlier result can still be read


def test_store_roots_of_the_s3_connector():
    assert ObjectStore("s3a://bucket/archive/").root == "s3://bucket/archive"


def test_manifest_laws(spark, settings, small, model):
    rows = jobs.archive_manifest(spark, small, settings).collect()
    assert sum(r.n_events for r in rows) == sum(b["n_events"] for b in model.values())
    runs = jobs.archive_runs(spark, "archive_manifest", small, settings)
    sizes = {k: len(v.encode("utf-8")) for k, v in _stored(runs).items()}
    assert {(r.bucket, r.object_name): r.size_bytes for r in rows} == sizes


def test_object_append_extends_bodies(spark, settings, small):
    rows = jobs.archive_object_append(spark, small, settings).collect()
    listing = {(r["bucket"], r["object_name"]): r for r in brute.load(small, "archive_objects")}
    for r in rows:
        old = listing.get((r.bucket, r.object_name))
        if old is None:
            assert r.created and r.appended_batches > 0
            assert r.size_bytes == len(r.body.encode("utf-8"))
        elif r.appended_batches == 0:
            assert (r.body, r.size_bytes) == (old["body"], old["size_bytes"])
        elif old["body"] is None:
            assert r.body is None
        else:
            assert r.body.startswith(old["body"])
            assert r.size_bytes - old["size_bytes"] == len(r.body.encode("utf-8")) - len(old["body"].encode("utf-8"))


def test_stored_texts_are_not_gathered_for_a_join(spark, settings, small):
    rows = jobs.sink_ndjson_objects(spark, small, settings)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan
    for row in rows.collect():
        assert row.size_bytes == len(row.content.encode("utf-8")) and row.n_lines == row.content.count("\n")
