"""More jobs against brute-force versions written from their rules."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import brute
from eventarc.plans import audits, batches, events, jobs
from eventarc.streaming import jobs as streams

UTC = dt.timezone.utc


def naive(t):
    if t is None:
        return None
    return t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(data):
    valid = brute.valid_events(data)
    folder = brute.latest_settings(data)["sdk_folder"]
    route_map = brute.routes(data)
    batch = brute.batches(valid)
    placed = {}
    for (key, start), b in batch.items():
        name = brute.object_name(folder, key, start)
        placed[(key, start)] = dict(b, object_name=name, bucket=brute.bucket_for(route_map, brute.client_of(name)),
                                    payload_bytes=len(b["payload"].encode("utf-8")) + 1)
    return dict(valid=valid, batches=placed, folder=folder, routes=route_map)


def test_windowed_key_time_slot_object_name(spark, settings, data, model):
    keys = {(r.group_key, naive(r.window_start)): r.windowed_key
            for r in batches.windowed_key(spark, data, settings).collect()}
    slots = {(r.group_key, naive(r.window_start)): (r.day, r.slot)
             for r in batches.time_slot(spark, data, settings).collect()}
    names = {(r.group_key, naive(r.window_start)): r.object_name
             for r in batches.object_name(spark, data, settings).collect()}
    for (key, start), b in model["batches"].items():
        assert keys[(key, start)] == f"{key}@{brute.stamp(start)}-{brute.stamp(b['window_end'])}"
        slot = brute.floor_to(start, 300)
        assert slots[(key, start)] == (slot.strftime("%Y%m%d"), brute.stamp(slot))
        assert names[(key, start)] == b["object_name"]


def test_route_bucket(spark, settings, data, model):
    got = {(r.group_key, naive(r.window_start)): (r.client, r.bucket, r.matched)
           for r in batches.route_bucket(spark, data, settings).collect()}
    for key, b in model["batches"].items():
        client = brute.client_of(b["object_name"])
        assert got[key] == (client, b["bucket"], client in model["routes"])


def test_route_coverage(spark, settings, data, model):
    counts = Counter(e["client"] for e in model["valid"])
    got = {r.client: (r.n_records, r.lookup_client, r.bucket, r.matched)
           for r in events.route_coverage(spark, data, settings).collect()}
    assert set(got) == set(counts)
    for client, n in counts.items():
        lookup = client.replace("/", "-").split("_", 1)[0]
        assert got[client] == (n, lookup, brute.bucket_for(model["routes"], lookup), lookup in model["routes"])


def test_tenant_usage_hourly(spark, settings, data, model):
    usage = defaultdict(lambda: [0, set(), set(), 0])
    for e in model["valid"]:
        b = model["batches"][(e["group_key"], e["window_start"])]
        u = usage[(e["client"], e["window_start"].replace(minute=0, second=0))]
        u[0] += 1
        u[1].add((e["group_key"], e["window_start"]))
        u[2].add(b["bucket"])
        u[3] += len(e["line"].encode("utf-8")) + 1
    got = {(r.client, naive(r.hour)): (r.n_events, r.n_batches, r.n_buckets, r.payload_bytes)
           for r in batches.tenant_usage_hourly(spark, data, settings).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2]), v[3]) for k, v in usage.items()}


def test_bucket_usage_and_histogram(spark, settings, data, model):
    usage = defaultdict(lambda: [set(), 0, 0, 0])
    bands = defaultdict(lambda: [0, 0, 0])
    for (key, start), b in model["batches"].items():
        u = usage[(b["bucket"], brute.floor_to(start, 300).strftime("%Y%m%d"))]
        u[0].add(b["object_name"])
        u[1] += 1
        u[2] += b["n_events"]
        u[3] += b["payload_bytes"]
        h = bands[(b["bucket"], b["payload_bytes"].bit_length() - 1)]
        h[0] += 1
        h[1] += b["n_events"]
        h[2] += b["payload_bytes"]
    got = {(r.bucket, r.day): (r.n_objects, r.n_batches, r.n_events, r.payload_bytes)
           for r in batches.bucket_usage_daily(spark, data, settings).collect()}
    assert got == {k: (len(v[0]), v[1], v[2], v[3]) for k, v in usage.items()}
    hist = {(r.bucket, r.size_band): (r.band_low_bytes, r.n_batches, r.n_events, r.payload_bytes)
            for r in batches.batch_size_histogram(spark, data, settings).collect()}
    assert hist == {k: (1 << k[1], *v) for k, v in bands.items()}


def test_payload_quantiles_within_tolerance(spark, settings, data, model):
    sizes = defaultdict(list)
    for b in model["batches"].values():
        sizes[b["bucket"]].append(b["payload_bytes"])
    for r in batches.approx_payload_quantiles(spark, data, settings).collect():
        values = sorted(sizes[r.bucket])
        n = len(values)
        assert (r.n_batches, r.max_bytes) == (n, values[-1])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        assert r.p50 <= r.p90 <= r.p99 <= r.max_bytes


def test_distinct_keys_per_slot(spark, settings, data, model):
    keys = defaultdict(set)
    counts = Counter()
    for e in model["valid"]:
        slot = brute.floor_to(e["window_start"], 300)
        keys[slot].add(e["group_key"])
        counts[slot] += 1
    rows = events.approx_distinct_keys_per_slot(spark, data, settings).collect()
    assert {naive(r.slot_start) for r in rows} == set(keys)
    for r in rows:
        exact = len(keys[naive(r.slot_start)])
        assert r.n_records == counts[naive(r.slot_start)]
        assert abs(r.approx_keys - exact) <= 0.05 * exact


def test_heavy_keys(spark, settings, data, model):
    counts = Counter(e["group_key"] for e in model["valid"])
    n = len(model["valid"])
    got = {r.group_key: r.est_records for r in events.approx_heavy_keys(spark, data, settings).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in got.items())


def test_key_profiles_and_catalogs(spark, settings, data, model):
    triples = defaultdict(list)
    for e in model["valid"]:
        triples[(e["client"], e["app"], e["event_name"])].append(e)
    catalog = {(r.client, r.app, r.event_name): (r.n_records, naive(r.first_ts), naive(r.last_ts), r.n_partitions)
               for r in events.event_name_catalog(spark, data, settings).collect()}
    assert catalog == {k: (len(v), min(e["ts"] for e in v), max(e["ts"] for e in v),
                           len({e["partition_id"] for e in v})) for k, v in triples.items()}
    by_key = defaultdict(set)
    for t in triples:
        by_key["_".join(t)].add(t)
    collisions = {(r.group_key, r.client, r.app, r.event_name): r.n_records
                  for r in events.group_key_collisions(spark, data, settings).collect()}
    assert collisions == {("_".join(t), *t): len(triples[t]) for k, ts in by_key.items() if len(ts) > 1 for t in ts}


def test_key_field_type_profile(spark, settings, data):
    counts = Counter()
    for row in brute.records(data):
        reason, doc = brute.classify(row)
        if reason in ("missing_field", None):
            for k in brute.KEYS:
                v = doc.get(k, KeyError) if k in doc else KeyError
                if v is KeyError:
                    kind = "absent"
                elif v is None:
                    kind = "null"
                elif isinstance(v, str):
                    kind = "empty_string" if v == "" else "string"
                elif isinstance(v, brute.Num):
                    kind = "integer" if v.integer else "fraction"
                elif isinstance(v, bool):
                    kind = "boolean"
                else:
                    kind = "object" if isinstance(v, dict) else "array"
                counts[(k, kind)] += 1
    got = {(r.field, r.json_type): r.n_records for r in events.key_field_type_profile(spark, data, settings).collect()}
    assert got == dict(counts)


def test_redelivered_records(spark, settings, data, model):
    groups = defaultdict(set)
    for row in brute.records(data):
        if brute.classify(row)[0] is None:
            groups[(row["partition_id"], row["raw"], brute.from_ms(brute.ms(row["ts"])))].add(row["seq"])
    got = {(r.partition_id, r.raw, naive(r.ts)): (r.n_copies, r.first_seq, r.last_seq)
           for r in events.redelivered_records(spark, data, settings).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) > 1}


def test_json_array_lines_and_skips(spark, settings, data):
    expected = {}
    accepted = set()
    for row in brute.records(data):
        reason, doc = brute.classify(row)
        if reason in ("null_value", "malformed"):
            continue
        accepted.add((row["partition_id"], row["seq"]))
        if isinstance(doc, list):
            expected[(row["partition_id"], row["seq"])] = ("".join("\n" + brute.compact(v) for v in doc), len(doc))
        else:
            expected[(row["partition_id"], row["seq"])] = (brute.compact(doc), 1)
    got = {(r.partition_id, r.seq): (r.text, r.n_lines) for r in events.json_array_to_lines(spark, data, settings).collect()}
    assert got == expected
    kept = {(r.partition_id, r.seq) for r in events.skip_malformed(spark, data, settings).collect()}
    assert kept == accepted


def test_late_event_profile(spark, settings, data, model):
    flags = brute.late_flags(model["valid"])
    bands = defaultdict(lambda: [0, 0, 0])
    for e in model["valid"]:
        stream_time, late, kept = flags[(e["partition_id"], e["seq"])]
        lateness = max(0, brute.ms(stream_time) - brute.ms(e["ts"]))
        band = next((name for limit, name in events.LATENESS_BANDS if lateness < limit), "10min+")
        b = bands[(e["partition_id"], band)]
        b[0] += 1
        b[1] += late
        b[2] += kept
    got = {(r.partition_id, r.band): (r.n_records, r.n_late, r.n_kept_by_grace)
           for r in events.late_event_profile(spark, data, settings).collect()}
    assert got == {k: tuple(v) for k, v in bands.items()}


def test_safe_key_collisions_and_oversized(spark, settings, data, model):
    by_safe = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for (key, _), b in model["batches"].items():
        s = by_safe[key.replace("/", "-")][key]
        s[0] += 1
        s[1] += b["n_events"]
    got = {(r.safe_key, r.group_key): (r.n_batches, r.n_events)
           for r in batches.safe_key_collisions(spark, data, settings).collect()}
    assert got == {(s, k): tuple(v) for s, keys in by_safe.items() if len(keys) > 1 for k, v in keys.items()}
    cap = 3000
    over = {(r.group_key, naive(r.window_start)) for r in batches.oversized_batches(spark, data, settings, cap).collect()}
    assert over == {k for k, b in model["batches"].items() if b["payload_bytes"] > cap}


def test_route_refresh(spark, settings, data, model):
    versions = sorted(brute.load(data, "config_versions"), key=lambda v: v["applied_at"])
    got = {(r.group_key, naive(r.window_start)): (r.version, r.object_name, r.bucket)
           for r in batches.route_refresh(spark, data, settings).collect()}
    for (key, start), b in model["batches"].items():
        end = b["window_end"]
        in_force = [v for v in versions if naive(v["applied_at"]) <= end]
        v = in_force[-1] if in_force else min(versions, key=lambda v: v["version"])
        name = brute.object_name(v["sdk_folder"], key, start, v["slot_seconds"])
        route_map = {r["client"]: r["bucket"] for r in v["routes"]}
        assert got[(key, start)] == (v["version"], name, brute.bucket_for(route_map, brute.client_of(name)))


def test_stream_usage_and_alerts(spark, settings, data, model):
    flags = brute.late_flags(model["valid"])
    usage = defaultdict(lambda: [0, set(), 0])
    minutes = defaultdict(Counter)
    for e in model["valid"]:
        minutes[e["ts"].replace(second=0, microsecond=0)][e["group_key"]] += 1
        if flags[(e["partition_id"], e["seq"])][1]:
            continue
        u = usage[(e["client"], brute.floor_to(e["window_start"], 300))]
        u[0] += 1
        u[1].add((e["group_key"], e["window_start"]))
        u[2] += len(e["line"].encode("utf-8")) + 1
    got = {(r.client, naive(r.slot_start)): (r.n_events, r.n_batches, r.payload_bytes)
           for r in streams.stream_tenant_usage(spark, data, settings).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in usage.items()}
    alerts = {(naive(r.minute), r.group_key): (r.n_records, r.minute_records)
              for r in streams.stream_hot_key_alerts(spark, data, settings).collect()}
    expected = {}
    for minute, counts in minutes.items():
        total = sum(counts.values())
        for key, n in counts.items():
            if n >= 0.05 * total:
                expected[(minute, key)] = (n, total)
    assert alerts == expected


def test_sink_log_and_read_lines(spark, settings, data, model):
    for r in jobs.sink_log(spark, data, settings).collect():
        assert json.loads(r.logged_value) == model["batches"][(r.group_key, naive(r.window_start))]["payload"]
    lines = audits.archive_read_lines(spark, data, settings).collect()
    expected = []
    for o in brute.load(data, "archive_objects"):
        body = o["body"]
        if not body:
            continue
        parts = body.split("\n")
        if body.endswith("\n"):
            parts = parts[:-1]
        for i, line in enumerate(parts, 1):
            try:
                brute.parse(line)
                ok = True
            except (ValueError, RecursionError):
                ok = False
            expected.append((o["bucket"], o["object_name"], i, line, ok))
    assert sorted(tuple(r) for r in lines) == sorted(expected)
