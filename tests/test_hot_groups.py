"""Skewed input: one record copied thousands of times and one key holding about a third of all rows.

The tables are the smallest ones plus made-up rows: copies of one valid
record (as overlapping topic dumps would leave) and a burst of new records
of one client, app and event name on one topic partition. Results must equal
the brute-force model, copies counted once and the hot key's batches whole.
"""

import datetime as dt
import json
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from eventarc.plans import batches, events, jobs
from eventarc.sinks import objects as sinks
from eventarc.streaming import jobs as streams

UTC = dt.timezone.utc
COPIES = 3000
BURST = 2000


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["one_file", "ten_files"])
def hot(request, small, tmp_path_factory):
    """The skewed tables; with ten files, copies sit in different tasks (no record-keyed spread)."""
    target = tmp_path_factory.mktemp("hot")
    for name in ("bucket_routes", "config_versions", "archive_objects", "receipts"):
        shutil.copy(f"{small}/{name}.parquet", f"{target}/{name}.parquet")
    table = pq.read_table(f"{small}/sdk_messages.parquet")
    rows = table.to_pylist()
    first = brute.valid_events(small)[0]
    source = next(r for r in rows if (r["partition_id"], r["seq"]) == (first["partition_id"], first["seq"]))
    top = max(r["seq"] for r in rows if r["partition_id"] == source["partition_id"])
    doc = json.loads(source["raw"])
    burst = []
    for i in range(BURST):
        # made-up events of the same client, app and event name, 10 ms apart
        raw = json.dumps({"n": i, **doc}, ensure_ascii=False, separators=(",", ":"))
        burst.append(dict(source, seq=top + 1 + i, ts=source["ts"] + dt.timedelta(milliseconds=10 * i), raw=raw))
    extra = pa.Table.from_pylist([source] * COPIES + burst, schema=table.schema)
    whole = pa.concat_tables([extra.slice(0, COPIES // 2), table, extra.slice(COPIES // 2)])
    if request.param == "one_file":
        pq.write_table(whole, f"{target}/sdk_messages.parquet")
    else:
        folder = target / "sdk_messages.parquet"
        folder.mkdir()
        step = -(-whole.num_rows // 10)
        for k in range(10):
            pq.write_table(whole.slice(k * step, step), f"{folder}/part-{k}.parquet")
    return str(target)


@pytest.fixture(scope="module")
def model(hot):
    valid = brute.valid_events(hot)
    return valid, brute.late_flags(valid), brute.batches(valid)


def test_input_is_skewed(hot, model):
    total = pq.read_table(f"{hot}/sdk_messages.parquet").num_rows
    assert COPIES >= total / 3
    per_key = {}
    for e in model[0]:
        per_key[e["group_key"]] = per_key.get(e["group_key"], 0) + 1
    assert max(per_key.values()) >= total / 3


def test_late_data_grace(spark, settings, hot, model):
    got = {(r.partition_id, r.seq, naive(r.stream_time), r.late, r.kept_by_grace)
           for r in events.late_data_grace(spark, hot, settings).collect()}
    assert got == {(k[0], k[1], v[0], v[1], v[2]) for k, v in model[1].items()}


def test_ndjson_batch(spark, settings, hot, model):
    got = {(r.group_key, naive(r.window_start), r.n_events, r.payload)
           for r in batches.ndjson_batch(spark, hot, settings).collect()}
    assert got == {(k[0], k[1], v["n_events"], v["payload"]) for k, v in model[2].items()}


def test_offset_gaps_ignore_copies(spark, settings, hot, small):
    assert sorted(events.offset_gaps(spark, hot, settings).collect()) == \
        sorted(events.offset_gaps(spark, small, settings).collect())


def test_backfill_objects(spark, settings, hot, model):
    rows = jobs.archive_backfill(spark, hot, settings).collect()
    assert {(r.group_key, naive(r.window_start), r.n_events, r.payload) for r in rows} == \
        {(k[0], k[1], v["n_events"], v["payload"]) for k, v in model[2].items()}
    runs = jobs.archive_runs(spark, "archive_backfill", hot, settings)
    stored = {(r.bucket, r.object_name): r.content for r in runs.contents().collect()}
    expected = {}
    for r in sorted(rows, key=lambda r: (r.window_start, r.group_key)):
        expected[(r.bucket, r.object_name)] = expected.get((r.bucket, r.object_name), "") + r.payload + "\n"
    assert stored == expected


def test_stream_batches(spark, settings, hot, model):
    valid, flags, _ = model
    expected = brute.batches([e for e in valid if not flags[(e["partition_id"], e["seq"])][1]])
    got = {(r.group_key, naive(r.window_start), r.n_events, r.payload)
           for r in streams.stateful_batch(spark, hot, settings).collect()}
    assert got == {(k[0], k[1], v["n_events"], v["payload"]) for k, v in expected.items()}
