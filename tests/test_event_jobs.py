"""Event-level jobs against the brute-force model, on the small and the odd tables."""

import datetime as dt

import pytest

import brute
from eventarc.functions import decode
from eventarc.plans import batches, events


def naive(t):
    if t is None:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(data):
    valid = brute.valid_events(data)
    return valid, brute.late_flags(valid), brute.batches(valid)


def test_filter_required_fields(spark, settings, data, model):
    got = {(r.partition_id, r.seq, naive(r.ts)) for r in events.filter_required_fields(spark, data, settings).collect()}
    assert got == {(e["partition_id"], e["seq"], e["ts"]) for e in model[0]}


def test_composite_key(spark, settings, data, model):
    got = {tuple(r) for r in events.composite_key(spark, data, settings).collect()}
    assert got == {(e["partition_id"], e["seq"], e["client"], e["app"], e["event_name"], e["group_key"])
                   for e in model[0]}


def test_json_compact(spark, settings, data):
    expected = set()
    for row in brute.records(data):
        reason, doc = brute.classify(row)
        if reason not in ("null_value", "malformed"):
            expected.add((row["partition_id"], row["seq"], brute.compact(doc)))
    rows = events.json_compact(spark, data, settings).collect()
    assert len(rows) == len(expected)
    assert {tuple(r) for r in rows} == expected
    assert all("\n" not in r.line for r in rows)


def test_quarantine_and_accounting(spark, settings, data, model):
    expected = {}
    for row in brute.records(data):
        reason, _ = brute.classify(row)
        if reason:
            expected[(row["partition_id"], row["seq"])] = reason
    rejects = events.quarantine_rejects(spark, data, settings).collect()
    assert {(r.partition_id, r.seq): r.reason for r in rejects} == expected
    accounting = events.ingest_accounting(spark, data, settings).collect()
    for r in accounting:
        assert r.n_records == r.null_value + r.malformed + r.not_object + r.missing_field + r.valid
    assert sum(r.valid for r in accounting) == len(model[0])
    assert sum(r.late for r in accounting) == sum(1 for v in model[1].values() if v[1])


def test_late_data_grace(spark, settings, data, model):
    got = {(r.partition_id, r.seq, naive(r.stream_time), r.late, r.kept_by_grace)
           for r in events.late_data_grace(spark, data, settings).collect()}
    assert got == {(k[0], k[1], v[0], v[1], v[2]) for k, v in model[1].items()}


def test_late_data_grace_small_blocks(spark, settings, data, model):
    tiny = settings.with_(clock_block_offsets=7)
    got = {(r.partition_id, r.seq, naive(r.stream_time), r.late)
           for r in events.late_data_grace(spark, data, tiny).collect()}
    assert got == {(k[0], k[1], v[0], v[1]) for k, v in model[1].items()}


def test_ndjson_batch(spark, settings, data, model):
    rows = batches.ndjson_batch(spark, data, settings).collect()
    got = {(r.group_key, naive(r.window_start), r.n_events, r.payload) for r in rows}
    assert got == {(k[0], k[1], v["n_events"], v["payload"]) for k, v in model[2].items()}
    assert all(r.payload.count("\n") == r.n_events - 1 for r in rows)


def test_payload_length_matches_payload(spark, settings, data, model):
    lengths = {(r.group_key, naive(r.window_start)): (r.payload_length, r.payload_bytes)
               for r in batches.payload_length(spark, data, settings).collect()}
    for key, b in model[2].items():
        payload = b["payload"]
        assert lengths[key] == (len(payload.encode("utf-16-le")) // 2, len(payload.encode("utf-8")) + 1)


@pytest.mark.parametrize("block_offsets", [1 << 20, 5])
def test_flush_on_size_laws(spark, settings, data, model, block_offsets):
    limit = 2000
    chunks = {}
    tuned = settings.with_(clock_block_offsets=block_offsets)
    for r in batches.flush_on_size(spark, data, tuned, limit=limit).collect():
        chunks.setdefault((r.group_key, naive(r.window_start)), []).append(r)
    assert chunks.keys() == model[2].keys()
    for key, parts in chunks.items():
        parts.sort(key=lambda r: r.chunk)
        assert [p.chunk for p in parts] == list(range(len(parts)))
        assert "\n".join(p.payload for p in parts) == model[2][key]["payload"]
        assert sum(p.n_events for p in parts) == model[2][key]["n_events"]
        for p in parts:
            last_line = p.payload.split("\n")[-1]
            assert p.chunk_bytes - (len(last_line.encode("utf-8")) + 1) < limit


def test_hot_keys_top(spark, settings, data, model):
    counts = {}
    for e in model[0]:
        counts[e["group_key"]] = counts.get(e["group_key"], 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    rows = sorted(events.hot_keys_top(spark, data, settings).collect(), key=lambda r: r.key_rank)
    assert [(r.group_key, r.n_records) for r in rows] == expected
    assert [r.key_rank for r in rows] == list(range(1, len(expected) + 1))


def test_decoding_remembers_a_bounded_number_of_records(spark, monkeypatch):
    rows = spark.createDataFrame([(0, n % 4, "[]") for n in range(8)], "partition_id int, seq long, raw string").coalesce(1)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 4)
    try:
        assert decode.decode_frame(rows, ["u1"], drop_copies=True).count() == 4
        monkeypatch.setattr(decode, "KEYS_KEPT", 4)
        found = decode.decode_frame(rows, ["u1"], drop_copies=True)
        assert found.count() == 8 and found.distinct().count() == 4
    finally:
        spark.conf.set(batch, before)
