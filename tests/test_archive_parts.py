"""Objects in parts, events recovered from arrays, and the schema of events, against plain loops over the rows."""

import json
from collections import Counter, defaultdict

import pytest

import brute
from eventarc.operators.shapes import value_paths
from eventarc.plans import events, jobs, repairs


@pytest.fixture(params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def naive(time):
    return time.replace(tzinfo=None)


def placed(data, found):
    """Events with bucket and object name."""
    latest, route_map = brute.latest_settings(data), brute.routes(data)
    for event in found:
        name = brute.object_name(latest["sdk_folder"], event["group_key"], event["window_start"], latest["slot_seconds"])
        yield brute.bucket_for(route_map, brute.client_of(name)), name, event


@pytest.mark.parametrize("limit, block", [(10_000, 1 << 20), (700, 3)])
def test_object_parts(spark, settings, data, limit, block):
    objects = defaultdict(list)
    for bucket, name, event in placed(data, brute.valid_events(data)):
        objects[bucket, name].append((event["window_start"], event["group_key"].encode(), event["partition_id"], event["seq"], event["line"]))
    expected = {}
    for key, found in objects.items():
        before = 0
        for *_, line in sorted(found):
            first, text = expected.get((*key, before // limit), (before, ""))
            expected[(*key, before // limit)] = first, text + line + "\n"
            before += len(line.encode()) + 1
    own = settings.with_(clock_block_offsets=block)
    for _ in range(2 if limit == 700 else 1):  # a second run gives the same files
        rows = jobs.archive_object_parts(spark, data, own, limit=limit).collect()
        assert len(rows) == len(expected)
        for row in rows:
            first, text = expected[row.bucket, row.object_name, row.part]
            assert (row.first_byte, row.content) == (first, text)
            assert (row.n_lines, row.size_bytes) == (text.count("\n"), len(text.encode()))


def array_events(data):
    """Events and rejected elements of all records with an array root."""
    found, rejected = [], []
    for row in brute.records(data):
        reason, document = brute.classify(row)
        for place, element in enumerate(document if reason == "not_object" and isinstance(document, list) else []):
            if not isinstance(element, dict) or any(element.get(key) is None for key in brute.KEYS):
                rejected.append((row["partition_id"], row["seq"], place))
                continue
            start = brute.ms(row["ts"]) // 30000 * 30000
            found.append(dict(group_key="_".join(brute.key_text(element[key]) for key in brute.KEYS), line=brute.compact(element), window_start=brute.from_ms(start),
                              partition_id=row["partition_id"], seq=row["seq"], place=place))
    return found, rejected


def test_array_recovery(spark, settings, data):
    found, rejected = array_events(data)
    assert found
    stored = brute.batches(brute.valid_events(data))
    added = defaultdict(list)
    for event in sorted(found, key=lambda event: (event["partition_id"], event["seq"], event["place"])):
        added[event["group_key"], event["window_start"]].append(event["line"])
    lines = defaultdict(Counter)
    for bucket, name, event in placed(data, brute.valid_events(data) + found):
        lines[bucket, name][event["line"]] += 1

    rows = repairs.archive_array_recovery(spark, data, settings).collect()
    assert len(rows) == len(added)
    runs = jobs.archive_runs(spark, "archive_array_recovery", data, settings)
    for again in range(2):
        for row in rows:
            key = row.group_key, naive(row.window_start)
            before = stored.get(key)
            assert (row.n_stored, row.n_recovered) == (before["n_events"] if before else 0, len(added[key]))
            assert row.recovered_payload == "\n".join(added[key])
            whole = "\n".join(([before["payload"]] if before else []) + added[key])
            assert row.payload_length == len(whole.encode("utf-16-le")) // 2
        contents = {(row.bucket, row.object_name): Counter(row.content.split("\n")[:-1]) for row in runs.contents().collect()}
        assert contents == lines
        receipts = Counter((row.windowed_key, row.value) for row in runs.table("receipts").collect())
        assert all(receipts[row.windowed_key, str(row.payload_length)] == 1 for row in rows)
        assert sorted((row.partition_id, row.seq, row.place) for row in runs.table("rejected_elements").collect()) == sorted(rejected)
        rows = rows if again else repairs.recover_arrays(spark, data, "archive_array_recovery", settings).collect()


def kinds(value, path="$"):
    if isinstance(value, dict):
        yield path, "object"
        for name, member in value.items():
            yield from kinds(member, path + "." + json.dumps(name, ensure_ascii=False))
    elif isinstance(value, list):
        yield path, "array"
        for element in value:
            yield from kinds(element, path + "[]")
    elif isinstance(value, brute.Num):
        yield path, "integer" if value.integer else "fraction"
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}[type(value)]


def test_schema_catalog(spark, settings, data):
    expected = defaultdict(lambda: [0, 0, []])
    for row in brute.records(data):
        reason, document = brute.classify(row)
        if reason is None:
            for kind, n in Counter(kinds(document)).items():
                entry = expected[(brute.key_text(document["u1"]), brute.key_text(document["event_name"]), *kind)]
                entry[0] += n
                entry[1] += 1
                entry[2].append(brute.from_ms(brute.ms(row["ts"])))
    rows = events.event_schema_catalog(spark, data, settings).collect()
    assert {tuple(row[:4]): (row.n_values, row.n_records, naive(row.first_ts), naive(row.last_ts)) for row in rows} == {
        key: (values, records, min(times), max(times)) for key, (values, records, times) in expected.items()}
    assert len(rows) == len(expected)


def test_paths_of_a_document():
    assert value_paths({"a": [{"b": 1}, {"b": 1.5}], 'c"': ""}) == {
        ("$", "object"): 1, ('$."a"', "array"): 1, ('$."a"[]', "object"): 2, ('$."a"[]."b"', "integer"): 1, ('$."a"[]."b"', "fraction"): 1, ('$."c\\""', "string"): 1}


def test_all_tasks_read_the_parts(spark, settings, small):
    assert jobs.archive_object_parts(spark, small, settings).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
