"""Jobs that start from stored objects, against plain loops over the same objects."""

import datetime as dt
import itertools
import os
import random
import shutil
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute
from eventarc.operators import restore
from eventarc.plans import batches, events, restores
from eventarc.sources import tables

START = 1_782_864_000_000  # 2026-07-01 00:00 UTC


def shortest_ending(lines):
    """The definition itself: try every ending, the shortest first."""
    for start in range(len(lines) - 1, -1, -1):
        ending, reached, at = lines[start:], 0, 0
        while at < start and at <= reached:
            same = sum(1 for _ in itertools.takewhile(lambda pair: pair[0] == pair[1], zip(lines[at:start], ending)))
            reached = max(reached, at + same) if same else reached
            at += 1
        if reached >= start:
            return ending


def test_event_times():
    assert [restore.event_time(value) for value in (0, 253402300799999, 253402300800000, -1, True, "1", 1.0, None)] == [0, 253402300799999] + [None] * 6


def line(client, time, note="", event="login", more=""):
    """A made-up event as the archive stores it."""
    return f'{{"u1":"{client}","a2":"web","event_name":"{event}","t":{time},"n":"{note}"{more}}}'


@pytest.fixture(scope="module")
def archive(odd, tmp_path_factory):
    """The odd tables with objects added by hand: emissions repeated, a window in two objects, the archive's edges."""
    folder = str(tmp_path_factory.mktemp("archive"))
    for name in ("bucket_routes", "config_versions", "receipts", "sdk_messages"):
        shutil.copy(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{odd}/archive_objects.parquet")
    a, b, c = (line("zentrack", START + n, n, more=',"e":"\U0001f600"') for n in range(3))
    late, other = line("zentrack", START + 40_000), line("acme", START + 5)
    bodies = {
        "raw/20260701/rawlog.20260701_000000.zentrack_web_login.w0": [a, b, a, other, b, c, a, b, c, late],
        "raw/20260701/rawlog.20260701_000000.zentrack_web_login.w1": [a, a, b],
        "raw/20260701/rawlog.20260701_000000.acme_web_login.w0": [other, "", "{", line("acme", "1.5"), line("acme", -1), line("acme", '"1"'), line("acme", 9_000_000_000_000),
                                                                line("acme", 7, more=',"t":8'), line("acme", START, more=',"u1":null'), "[1]"],
        "stray.txt": [a],
    }
    rows = [(name, bucket, body, ended) for name, lines in bodies.items() for bucket, body, ended in (("one", "\n".join(lines), "\n"), ("two", "\n".join(lines[:2]), ""))]
    added = pa.table({"object_name": [r[0] for r in rows], "bucket": [r[1] for r in rows], "size_bytes": [len((r[2] + r[3]).encode()) for r in rows],
                      "last_modified": [dt.datetime(2026, 7, 1, 1, n % 3, tzinfo=dt.timezone.utc) for n in range(len(rows))], "body": [r[2] + r[3] for r in rows]})
    pq.write_table(pa.concat_tables([table, added.select(table.column_names).cast(table.schema)]), f"{folder}/archive_objects.parquet")
    return folder


@pytest.fixture(scope="module")
def model(archive):
    """What each object holds of each key and window, and the lines that nothing can be made of."""
    held, unusable = defaultdict(dict), set()
    for row in brute.load(archive, "archive_objects"):
        name, own = (row["bucket"], row["object_name"]), defaultdict(list)
        lines = (row["body"] or "").split("\n")
        for number, text in enumerate(lines if lines[-1] else lines[:-1], 1):
            reason, event = brute.classify({"raw": text})
            time = event.get("t") if reason is None else None
            if isinstance(time, brute.Num) and time.integer and 0 <= int(time.text) <= 253402300799999:
                own["_".join(brute.key_text(event[field]) for field in brute.KEYS), int(time.text) // 30_000 * 30_000].append(text)
            else:
                unusable.add((*name, number, text))
        for window, lines in own.items():
            held[window][name] = shortest_ending(lines)
    return held, unusable


def merged(objects):
    counts = Counter()
    for lines in objects.values():
        counts |= Counter(lines)
    return counts


def utc_ms(time):
    return round(time.replace(tzinfo=time.tzinfo or dt.timezone.utc).timestamp() * 1000)


def units(text):
    return len(text.encode("utf-16-le")) // 2


def test_rebatch(spark, settings, archive, model):
    held, unusable = model
    rows = restores.object_rebatch_by_event_time(spark, archive, settings).collect()
    assert {(row.group_key, utc_ms(row.window_start)) for row in rows} == set(held) and len(rows) == len(held)
    for row in rows:
        objects = held[row.group_key, utc_ms(row.window_start)]
        assert row.n_objects == len(objects) and Counter(row.payload.split("\n")) == merged(objects)
        assert row.n_events == merged(objects).total() and row.payload_length == units(row.payload)
        assert row.n_objects > 1 or row.payload.split("\n") == next(iter(objects.values()))
        assert utc_ms(row.window_end) - utc_ms(row.window_start) == 30_000
    aside = restores.archive_runs(spark, "object_rebatch_by_event_time", archive, settings).table("unusable").collect()
    assert {tuple(row) for row in aside} == unusable and len(aside) == len(unusable)
    assert sorted(row.payload for row in restores.archive_rebatch(spark, archive, settings).collect()) == sorted(row.payload for row in rows)


def test_event_table(spark, settings, archive, model):
    expected = sum((merged(objects) for objects in model[0].values()), Counter())
    for _ in range(2):  # a rerun replaces the rows
        rows = restores.archive_event_table(spark, archive, settings).collect()
        assert Counter(row.line for row in rows) == expected
    for row in rows:
        event = brute.parse(row.line)
        assert [row.client, row.app, row.event_name] == [brute.key_text(event[field]) for field in brute.KEYS]
        assert utc_ms(row.event_time) == int(event["t"].text) and row.day == row.event_time.astimezone(dt.timezone.utc).strftime("%Y%m%d")


def test_replay_is_in_time_order(spark, settings, archive, model, tmp_path):
    frame = restores.archive_replay(spark, archive, settings, n_partitions=3)
    rows = frame.collect()
    assert Counter(row.raw for row in rows) == sum((merged(objects) for objects in model[0].values()), Counter())
    partitions = defaultdict(list)
    for row in rows:
        assert row.topic == "replay" and 0 <= row.partition_id < 3
        partitions[row.partition_id].append((row.seq, row.ts))
    for own in partitions.values():
        own.sort()
        assert [seq for seq, _ in own] == list(range(len(own))) and [ts for _, ts in own] == sorted(ts for _, ts in own)
    frame.withColumn("msg_key", frame.topic).select(*tables.ENVELOPE.names).write.parquet(f"{tmp_path}/sdk_messages.parquet")
    assert events.late_data_grace(spark, str(tmp_path), settings).where("late").count() == 0
    again = batches.ndjson_batch(spark, str(tmp_path), settings).collect()
    assert {(row.group_key, utc_ms(row.window_start)): row.n_events for row in again} == {window: merged(objects).total() for window, objects in model[0].items()}


def test_numbering_over_many_tasks(spark):
    rows = [("hot" if n % 3 else str(n % 5), n * 7919 % 1000) for n in range(2000)]
    found = restore.number_in_order(spark.createDataFrame(rows, "g string, v int").repartition(7), "g", ["v"]).collect()
    for group, own in itertools.groupby(sorted((row.g, row.seq, row.v) for row in found), key=lambda row: row[0]):
        own = list(own)
        assert [row[1] for row in own] == list(range(len(own))) and [row[2] for row in own] == sorted(v for g, v in rows if g == group)


def test_relayout(spark, settings, archive, model):
    latest, routes = brute.latest_settings(archive), brute.routes(archive)
    expected = defaultdict(list)
    for (key, window), objects in model[0].items():
        name = brute.object_name(latest["sdk_folder"], key, brute.from_ms(window), latest["slot_seconds"])
        expected[brute.bucket_for(routes, brute.client_of(name)), name].append((window, merged(objects)))
    for _ in range(2):
        rows = restores.archive_relayout(spark, archive, settings).collect()
        assert {(row.bucket, row.object_name) for row in rows} == set(expected) and len(rows) == len(expected)
    for row in rows:
        own = sorted(expected[row.bucket, row.object_name], key=lambda batch: batch[0])
        assert (row.n_batches, row.n_events, row.size_bytes) == (len(own), sum(lines.total() for _, lines in own), len(row.body.encode()))
        assert Counter(row.body.split("\n")[:-1]) == sum((lines for _, lines in own), Counter())
        times = [int(brute.parse(text)["t"].text) // 30_000 for text in row.body.split("\n")[:-1]]
        assert times == sorted(times)


def test_payload_audit(spark, settings, archive, model):
    stored, whole = defaultdict(set), set()
    for (key, window), objects in model[0].items():
        start, end = (brute.stamp(brute.from_ms(time)) for time in (window, window + 30_000))
        for name, lines in objects.items():
            for n in range(1, len(lines) + 1):
                stored[f"{key}@{start}-{end}", units("\n".join(lines[:n]))].add(name)
            whole.add((f"{key}@{start}-{end}", units("\n".join(lines))))
    receipts = Counter((row["windowed_key"], int(row["value"])) for row in brute.load(archive, "receipts"))
    rows = restores.archive_payload_audit(spark, archive, settings).collect()
    assert {(row.windowed_key, row.payload_length): (row.n_receipts, row.n_objects) for row in rows} == {pair: (receipts[pair], len(stored[pair])) for pair in whole | set(receipts)}
    for row in rows:
        known = "unacknowledged" if not row.n_receipts else "stored" if row.n_objects else None
        assert row.status == known if known else row.status in ("unchecked", "missing")
    assert {row.status for row in rows} == {"unacknowledged", "stored", "unchecked", "missing"}


def test_erase_client(spark, settings, archive, tmp_path):
    rows = restores.archive_erase_client(spark, archive, settings).collect()
    expected = {}
    for row in brute.load(archive, "archive_objects"):
        if row["body"] is None or len(row["body"].encode()) != row["size_bytes"]:
            expected[row["bucket"], row["object_name"]] = ("unchecked", None, None, row["size_bytes"], None)
            continue
        lines = row["body"].split("\n")
        lines = lines if lines[-1] else lines[:-1]
        gone = [(event := brute.classify({"raw": text})[1]) is not None and isinstance(event, dict) and "u1" in event and event["u1"] is not None and brute.key_text(event["u1"]) == "zentrack"
                for text in lines]
        if any(gone):
            body = "".join(text + "\n" for text, hit in zip(lines, gone) if not hit)
            expected[row["bucket"], row["object_name"]] = ("rewritten" if body else "deleted", sum(gone), len(lines) - sum(gone), len(body.encode()), body)
    assert {(row.bucket, row.object_name): (row.action, row.n_removed, row.n_kept, row.size_bytes, row.body) for row in rows} == expected
    assert {action for action, *_ in expected.values()} == {"unchecked", "rewritten", "deleted"}
    listing = restores.archive_runs(spark, "archive_erase_client", archive, settings).table("listing")
    assert {row.action for row in restore.erased(listing, "zentrack", settings).collect()} == {"unchecked"}
    assert listing.count() == len(brute.load(archive, "archive_objects")) - sum(own[0] == "deleted" for own in expected.values())


def test_reroute(spark, settings, archive):
    objects, routes = brute.load(archive, "archive_objects"), brute.routes(archive)
    strays = {(row.bucket, row.object_name) for row in restores.tables.read_archive_objects(spark, archive).where(~restores.conforms(restores.F.col("object_name"))).collect()}
    groups = defaultdict(list)
    for row in objects:
        bucket = row["bucket"] if (row["bucket"], row["object_name"]) in strays else brute.bucket_for(routes, brute.client_of(row["object_name"]))
        groups[bucket, row["object_name"]].append(row)
    rows = restores.archive_reroute(spark, archive, settings)
    found = {(row.bucket, row.object_name): row for row in rows.collect()}
    assert set(found) == set(groups) and sum(row.n_sources for row in found.values()) == len(objects)
    for key, parts in groups.items():
        body = ""
        for part in sorted(parts, key=lambda part: (part["last_modified"], part["bucket"])):
            body = None if body is None or part["body"] is None else (body if not body or body.endswith("\n") else body + "\n") + part["body"]
        added = 0 if body is None else len(body.encode()) - sum(len(part["body"].encode()) for part in parts)
        row = found[key]
        assert (row.body, row.size_bytes, row.n_sources, row.moved) == (body, sum(part["size_bytes"] for part in parts) + added, len(parts), any(part["bucket"] != key[0] for part in parts))
        if row.moved and body is not None:
            runs = restores.archive_runs(spark, "archive_reroute", archive, settings)
            stored = os.path.join(runs.folder(runs.live()[0].name, "objects").removeprefix("file:"), *key)
            assert open(stored, encoding="utf-8", newline="").read() == body
    assert any(row.n_sources > 1 for row in found.values())
    again = restores.rerouted(rows.select(*tables.ARCHIVE_OBJECTS.names), tables.read_routes(spark, archive), settings)
    assert again.where("moved or n_sources > 1").count() == 0
