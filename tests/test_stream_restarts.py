"""Streams stopped at any point and started again, also under new settings, on a small made-up topic."""

import datetime as dt
import json
import os
import shutil
import uuid
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import brute
from eventarc.plans import jobs
from eventarc.streaming import jobs as streams

START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
PARTITIONS = 2


class Topic:
    """A topic dump that grows file by file, with its settings tables beside it."""

    def __init__(self, folder):
        self.folder, self.n_files, self.next = str(folder), 0, Counter()
        self.configure("first")
        pq.write_table(pa.table({"client": ["default", "acme"], "bucket": ["rest", "acme-raw"]}), f"{folder}/bucket_routes.parquet")

    def configure(self, sdk_folder):
        routes = [{"client": "default", "bucket": "rest"}]
        row = {"version": 1, "applied_at": START, "sdk_folder": sdk_folder, "slot_seconds": 300, "routes": routes}
        pq.write_table(pa.Table.from_pylist([row], pa.schema([("version", pa.int64()), ("applied_at", pa.timestamp("us", "UTC")), ("sdk_folder", pa.string()), ("slot_seconds", pa.int32()),
                       ("routes", pa.list_(pa.struct([("client", pa.string()), ("bucket", pa.string())])))])), f"{self.folder}/config_versions.parquet")

    def add(self, seconds, partitions=range(PARTITIONS), copies=1, note=""):
        """One record of each of two clients at each second, in each partition."""
        rows = []
        for partition in partitions:
            for second in seconds:
                for client in ("acme", "zeta") * copies:
                    seq = self.next[partition]
                    self.next[partition] += 1
                    raw = json.dumps({"u1": client, "a2": "web", "event_name": "go", "id": f"{partition}-{seq}", "note": note})
                    rows.append({"partition_id": partition, "seq": seq, "ts": START + dt.timedelta(seconds=second), "msg_key": None, "raw": raw})
        path = f"{self.folder}/sdk_messages_{self.n_files}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pa.schema([("partition_id", pa.int32()), ("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("msg_key", pa.string()), ("raw", pa.string())])), path)
        os.utime(path, (1_000_000 + self.n_files,) * 2)
        self.n_files += 1

    def folder_with_one_table(self):
        """The same tables in a new folder, with all messages so far in one file."""
        whole = f"{self.folder}/all-{uuid.uuid4().hex}"
        os.mkdir(whole)
        pq.write_table(pa.concat_tables([pq.read_table(f"{self.folder}/sdk_messages_{n}.parquet") for n in range(self.n_files)]), f"{whole}/sdk_messages.parquet")
        for name in ("bucket_routes", "config_versions"):
            shutil.copy(f"{self.folder}/{name}.parquet", f"{whole}/{name}.parquet")
        return whole

    def expected(self):
        """Lines of each key and window of all files so far: those in time, then the late ones."""
        valid = brute.valid_events(self.folder_with_one_table())
        late = brute.late_flags(valid)
        kept, dropped = ([event for event in valid if late[event["partition_id"], event["seq"]][1] == flag] for flag in (False, True))
        return ({key: Counter(own["payload"].split("\n")) for key, own in brute.batches(events).items()} for events in (kept, dropped))


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """The topics here are tiny."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def topic(tmp_path):
    return Topic(tmp_path)


@pytest.fixture
def own(settings):
    return settings.with_(work_root=f"{settings.work_root}/{uuid.uuid4().hex}")


def naive(time):
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def lines_of(rows, payload="payload"):
    found = defaultdict(Counter)
    for row in rows:
        found[row.group_key, naive(row.window_start)].update(row[payload].split("\n"))
    return dict(found)


def stored_lines(root):
    """Lines of every file under the store, by the object's path."""
    found = {}
    for folder, _, names in os.walk(root.removeprefix("file:")):
        for name in names:
            assert ".tmp-" not in name
            with open(f"{folder}/{name}", encoding="utf-8") as file:
                if not name.endswith(".crc"):
                    found[os.path.relpath(f"{folder}/{name}", root.removeprefix("file:"))] = Counter(file.read().split("\n")[:-1])
    return found


def check_archive(own, rows, expected):
    assert lines_of(rows) == expected and len(rows) == len(expected)
    objects = defaultdict(Counter)
    for row in rows:
        objects[f"{row.bucket}/{row.object_name}"].update(row.payload.split("\n"))
    assert stored_lines(own.paths.objects) == objects
    assert sorted(map(tuple, own.receipts().collect())) == sorted((row.windowed_key, str(row.payload_length)) for row in rows)


class Stopped(Exception):
    pass


def test_stopped_before_every_write(spark, own, topic, monkeypatch):
    real, left = DataFrameWriter.parquet, [0]

    def parquet(writer, path, *args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            real(writer, f"{path}/_temporary/0", *args, **kwargs)  # what a stopped write leaves
            raise Stopped(path)
        real(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    stops = 0
    for number, seconds in enumerate(([1, 20, 40], [45, 70, 100])):
        topic.add(seconds)
        for stop_at in range(1, 60):
            topic.configure(f"folder{number}-{stop_at}")
            left[0] = stop_at
            try:
                rows = streams.archive_stream(spark, topic.folder, own).collect()
                break
            except Exception as error:
                assert "Stopped" in str(error) or isinstance(error, Stopped)
                stops += 1
        expected, _ = topic.expected()
        left[0] = 0
        check_archive(streams.assembler(spark, "archive_stream", topic.folder, own), rows, expected)
    assert stops > 15


def test_open_windows_keep_their_name_under_new_settings(spark, own, topic):
    topic.add([1, 20])
    streams.archive_stream(spark, topic.folder, own)
    for folder, seconds in (("second", [25]), ("third", [31, 90]), ("third", [200])):
        topic.configure(folder)
        topic.add(seconds)
        rows = streams.archive_stream(spark, topic.folder, own).collect()
        check_archive(streams.assembler(spark, "archive_stream", topic.folder, own), rows, next(topic.expected()))
    assert {row.object_name.split("/")[0] for row in rows if naive(row.window_start) == START.replace(tzinfo=None)} == {"first"}
    assert streams.archive_stream(spark, topic.folder, own).count() == len(rows)


def test_state_does_not_grow(spark, own, topic):
    sizes = []
    for minute in range(5):
        topic.add([60 * minute + 1, 60 * minute + 31])
        streams.stateful_batch(spark, topic.folder, own)
        state = streams.assembler(spark, "stateful_batch", topic.folder, own, store=False)
        sizes.append(state._open(state.last_batch()).count())
    assert sizes == sizes[:1] * 5


def test_new_partition_extends_closed_windows(spark, own, topic):
    topic.add([1, 40, 80, 120], partitions=[0])
    streams.archive_stream(spark, topic.folder, own)
    topic.add([2, 50], partitions=[1])
    rows = streams.archive_stream(spark, topic.folder, own).collect()
    check_archive(streams.assembler(spark, "archive_stream", topic.folder, own), rows, next(topic.expected()))


def test_custom_writer_calls(spark, own, topic, tmp_path):
    log = tmp_path / "calls"
    log.mkdir()
    broken = tmp_path / "broken"

    def write(bucket, name, text):
        with open(f"{log}/{uuid.uuid4().hex}", "w", encoding="utf-8") as file:
            json.dump([bucket, name, text, broken.exists()], file)
        if broken.exists() and "zeta" in name:
            raise OSError("made to fail")
        return "acme" in name

    def calls():
        return [json.loads(file.read_text(encoding="utf-8")) for file in log.iterdir()]

    topic.add([1, 40, 80])
    broken.touch()
    with pytest.raises(Exception, match="made to fail"):
        streams.archive_stream_custom_writer(spark, topic.folder, own, writer=write)
    failed = {tuple(call[:3]) for call in calls() if "zeta" in call[1]}
    broken.unlink()
    topic.configure("changed")
    rows = streams.archive_stream_custom_writer(spark, topic.folder, own, writer=write).collect()
    taken = Counter(tuple(call[:3]) for call in calls() if not (call[3] and "zeta" in call[1]))
    assert failed and failed <= set(taken) and set(taken.values()) == {1} and taken.total() == len(rows) == 6
    assert all(row.ok == row.group_key.startswith("acme") and row.bytes_handed == row.receipt_value + 1 for row in rows)
    topic.add([85], partitions=[0])  # extends the last window; the others are not handed over again
    again = streams.archive_stream_custom_writer(spark, topic.folder, own, writer=write).collect()
    assert len(calls()) - taken.total() - len(failed) <= 2 + len(failed) and len(again) == 6
    assert {row.receipt_value for row in again} > {row.receipt_value for row in rows} or sum(row.receipt_value for row in again) > sum(row.receipt_value for row in rows)


def test_late_repair(spark, own, topic):
    topic.add([1, 50, 2, 100, 3, 40, 200, 101])
    kept, late = topic.expected()
    assert late
    for _ in range(2):  # the second run adds nothing
        rows = streams.archive_late_repair(spark, topic.folder, own).collect()
        assert lines_of(rows, "late_payload") == late
        backfill = {(row.group_key, row.window_start): row for row in jobs.archive_backfill(spark, topic.folder_with_one_table(), own).collect()}
        for row in rows:
            whole = backfill[row.group_key, row.window_start]
            assert (row.windowed_key, row.bucket, row.object_name, row.payload_length) == (whole.windowed_key, whole.bucket, whole.object_name, whole.payload_length)
            assert row.n_on_time == kept.get((row.group_key, naive(row.window_start)), Counter()).total() and row.n_on_time + row.n_late == whole.n_events
        objects = defaultdict(Counter)
        for row in backfill.values():
            objects[f"{row.bucket}/{row.object_name}"].update(row.payload.split("\n"))
        assert stored_lines(streams.assembler(spark, "archive_late_repair", topic.folder, own).paths.objects) == objects
