"""Sinks: the NDJSON object store, receipts, the dry-run log and pluggable writers.

Objects live at ``<root>/<bucket>/<object_name>``, the layout of the object
store itself (buckets and folders are created as needed). Batches are
shuffled so that each object's batches meet in one task, sorted by window,
and the task writes each object whole: its batches' payloads, each followed
by one newline. Writing a whole object replaces it, so a retried task or a
rerun never doubles content, and a range rerun touches only its own objects.

Files are written through ``pyarrow.fs``, which reaches local disks, HDFS and
cloud object stores with the same code; payloads never pass through the
driver.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType, TimestampType)

# Writers run on executors; ship this module with them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Text that a task reads from the store before it hands it on, to bound its memory.
BYTES_AT_ONCE = 16 << 20


class ObjectStore:
    """Whole-object puts and gets under a root URI or absolute path."""

    def __init__(self, root: str):
        # Spark names S3 by its connector, s3a; Arrow by the store itself.
        self.root = re.sub("^s3[an]://", "s3://", root.rstrip("/"))
        self._fs = None
        self._base = None
        self._made: set[str] = set()

    def make_parent(self, path: str) -> None:
        parent = path.rsplit("/", 1)[0]
        if parent not in self._made:
            self._open()[0].create_dir(parent, recursive=True)
            self._made.add(parent)

    def _open(self):
        if self._fs is None:
            from pyarrow import fs as pafs

            self._fs, self._base = pafs.FileSystem.from_uri(self.root)
        return self._fs, self._base

    def path(self, bucket: str, object_name: str) -> str:
        return f"{self._open()[1]}/{bucket}/{object_name}"

    def put(self, bucket: str, object_name: str, data: bytes | pa.Buffer) -> None:
        fs, _ = self._open()
        path = self.path(bucket, object_name)
        self.make_parent(path)
        # Write beside the target, then rename: readers never see half an object.
        temp = f"{path}.tmp-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp) as out:
            out.write(data)
        fs.move(temp, path)

    def open_writer(self, bucket: str, object_name: str) -> "ObjectWriter":
        """A stream that becomes the whole object when closed."""
        return ObjectWriter(self, bucket, object_name)

    def get(self, bucket: str, object_name: str) -> bytes | None:
        from pyarrow import fs as pafs

        fs, _ = self._open()
        path = self.path(bucket, object_name)
        if fs.get_file_info(path).type != pafs.FileType.File:
            return None
        with fs.open_input_stream(path) as src:
            return src.read()

    def __getstate__(self):
        return {"root": self.root}

    def __setstate__(self, state):
        self.__init__(state["root"])


class ObjectWriter:
    """Writes one object piece by piece; it replaces the object only when closed."""

    def __init__(self, store: ObjectStore, bucket: str, object_name: str):
        fs, _ = store._open()
        self._fs = fs
        self.path = store.path(bucket, object_name)
        self.size = 0
        store.make_parent(self.path)
        self._temp = f"{self.path}.tmp-{uuid.uuid4().hex}"
        self._out = fs.open_output_stream(self._temp)

    def write(self, data: bytes | pa.Buffer) -> None:
        self._out.write(data)
        self.size += len(data)

    def close(self) -> None:
        self._out.close()
        self._fs.move(self._temp, self.path)


_OBJECT_COLUMNS = ["bucket", "object_name", "day", "slot", "safe_key", "window_start", "window_end", "group_key",
                   "n_events", "payload"]


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _objects_in_order(batches: DataFrame) -> DataFrame:
    """Batches shuffled by object and sorted by window inside each task.

    An explicit partition count keeps adaptive execution from merging the
    write into a few tasks.
    """
    return (batches.select(*_OBJECT_COLUMNS).repartition(_tasks(batches), "bucket", "object_name")
            .sortWithinPartitions("bucket", "object_name", "window_start", "group_key"))


def store_objects(batches: DataFrame, root: str) -> DataFrame:
    """Lazily store every object of ``batches``; one manifest row per object.

    The writes happen when the returned DataFrame is computed (once). Each payload
    goes from Spark's rows straight into its object, so a task holds a few batches however
    large an object is.
    """
    store = ObjectStore(root)
    batches = batches.select(*_OBJECT_COLUMNS)
    small = [field for field in batches.schema if field.name != "payload"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = writer = None
        for batch in batches:
            sizes = []
            for *key, payload in zip(batch["bucket"].to_pylist(), batch["object_name"].to_pylist(), batch["payload"]):
                if key != own:
                    if writer is not None:
                        writer.close()
                    own, writer = key, store.open_writer(*key)
                text = payload.as_buffer()  # the bytes as Spark sent them, not copied
                writer.write(text)
                writer.write(b"\n")
                sizes.append(len(text) + 1)
            yield pa.RecordBatch.from_arrays([*(batch[field.name] for field in small), pa.array(sizes, pa.int64())],
                                             [*(field.name for field in small), "payload_bytes"])
        if writer is not None:
            writer.close()

    return manifest_rows(_objects_in_order(batches).mapInArrow(write, StructType([*small, StructField("payload_bytes", LongType())])))


def store_bodies(objects: DataFrame, root: str) -> DataFrame:
    """Lazily store each row's ``body`` as the object that its bucket and object_name give; one row per object stored."""
    store = ObjectStore(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, name, body in zip(batch["bucket"].to_pylist(), batch["object_name"].to_pylist(), batch["body"]):
                store.put(bucket, name, body.as_buffer())
            yield batch.select(["bucket", "object_name"])

    return objects.select("bucket", "object_name", "body").mapInArrow(write, "bucket string, object_name string")


STORED_BATCH = StructType([
    StructField("bucket", StringType()),
    StructField("object_name", StringType()),
    StructField("day", StringType()),
    StructField("slot", StringType()),
    StructField("safe_key", StringType()),
    StructField("group_key", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("windowed_key", StringType()),
    StructField("n_events", LongType()),
    StructField("payload_length", LongType()),
    StructField("payload_bytes", LongType()),
    StructField("first_ts", TimestampType()),
    StructField("last_ts", TimestampType()),
])

LINE_COLUMNS = ["bucket", "object_name", "day", "slot", "safe_key", "window_start", "window_end", "group_key",
                "windowed_key", "partition_id", "seq", "ts", "line"]
_BATCH_KEY = ["bucket", "object_name", "window_start", "group_key"]


def store_lines(lines: DataFrame, root: str) -> DataFrame:
    """Lazily store objects from event lines; one row per stored batch.

    Each object is every line of its batches, in (window_start, group_key,
    partition_id, seq) order, each followed by a newline, which is the same
    text as its batches' payloads each followed by a newline. Lines stream
    from the sorted shuffle into the object, so memory stays bounded however
    hot a key is. Copies of a record (same partition_id and seq) are written
    and counted once; a column ``place`` tells apart several events of one
    record. Each batch row carries its receipt length (UTF-16 code
    units without the final newline) and stored bytes.
    """
    store = ObjectStore(root)
    sized = (lines.withColumn("line_units", (F.octet_length(F.encode("line", "UTF-16BE")) / 2).cast("long"))
             .withColumn("line_bytes", F.octet_length("line").cast("long")))
    event = ["partition_id", "seq", *(["place"] if "place" in lines.columns else [])]
    ordered = (sized.select(*LINE_COLUMNS, *event[2:], "line_units", "line_bytes").repartition(_tasks(lines), "bucket", "object_name")
               .sortWithinPartitions(*_BATCH_KEY, *event))
    names = STORED_BATCH.fieldNames()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {"object": None, "writer": None, "record": None, "carry": None}
        for frame in frames:
            previous = frame[event].shift()
            if state["record"] is not None:
                previous.iloc[0] = state["record"]
            state["record"] = tuple(frame[event].iloc[-1])
            frame = frame[~(frame[event] == previous).all(axis=1)]
            if frame.empty:
                continue
            new_object = ((frame["bucket"] != frame["bucket"].shift())
                          | (frame["object_name"] != frame["object_name"].shift()))
            for _, run in frame.groupby(new_object.cumsum(), sort=False):
                key = (run["bucket"].iloc[0], run["object_name"].iloc[0])
                if key != state["object"]:
                    if state["writer"] is not None:
                        state["writer"].close()
                    state["object"], state["writer"] = key, store.open_writer(*key)
                state["writer"].write(("\n".join(run["line"]) + "\n").encode("utf-8"))
            parts = frame.groupby(_BATCH_KEY, sort=False).agg(
                day=("day", "first"), slot=("slot", "first"), safe_key=("safe_key", "first"),
                window_end=("window_end", "first"), windowed_key=("windowed_key", "first"),
                n_events=("seq", "size"), units=("line_units", "sum"), bytes=("line_bytes", "sum"),
                first_ts=("ts", "min"), last_ts=("ts", "max")).reset_index()
            carry = state["carry"]
            if carry is not None and tuple(parts.iloc[0][_BATCH_KEY]) == tuple(carry[_BATCH_KEY]):
                first = parts.iloc[0].copy()
                for col in ("n_events", "units", "bytes"):
                    first[col] += carry[col]
                first["first_ts"] = min(first["first_ts"], carry["first_ts"])
                first["last_ts"] = max(first["last_ts"], carry["last_ts"])
                parts.iloc[0] = first
            elif carry is not None:
                parts = pd.concat([carry.to_frame().T, parts], ignore_index=True)
            state["carry"] = parts.iloc[-1]
            if len(parts) > 1:
                yield _batch_rows(parts.iloc[:-1], names)
        if state["writer"] is not None:
            state["writer"].close()
        if state["carry"] is not None:
            yield _batch_rows(state["carry"].to_frame().T, names)

    return ordered.mapInPandas(write, STORED_BATCH)


def _batch_rows(parts: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    n = parts["n_events"].astype("int64")
    out = parts.assign(n_events=n, payload_length=parts["units"].astype("int64") + n - 1,
                       payload_bytes=parts["bytes"].astype("int64") + n)
    return out[names]


def manifest_rows(stored_batches: DataFrame) -> DataFrame:
    """One row per stored object: slot, key, batch, event and byte counts."""
    return (stored_batches.groupBy("bucket", "object_name")
            .agg(F.first("day").alias("day"), F.first("slot").alias("slot"), F.first("safe_key").alias("safe_key"),
                 F.count(F.lit(1)).alias("n_batches"), F.sum("n_events").alias("n_events"),
                 F.sum("payload_bytes").alias("size_bytes"), F.min("window_start").alias("first_window_start"),
                 F.max("window_end").alias("last_window_end")))


def read_objects(objects: DataFrame, root: str) -> DataFrame:
    """The rows of ``objects``, equal ones once, with the ``content`` of their object in the store (null if absent).

    Texts go straight from the store into the rows that ask for them. A join would
    take them for a small table, as Spark cannot see their size, and gather them on the driver.
    """
    store = ObjectStore(root)
    schema = StructType([*objects.schema.fields, StructField("content", StringType())])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            first, contents, n_bytes = 0, [], 0
            for bucket, name in zip(frame["bucket"], frame["object_name"]):
                data = store.get(bucket, name)
                contents.append(None if data is None else data.decode("utf-8"))
                n_bytes += len(data or b"")
                if n_bytes >= BYTES_AT_ONCE:
                    yield frame.iloc[first:first + len(contents)].assign(content=contents)
                    first, contents, n_bytes = first + len(contents), [], 0
            if contents:
                yield frame.iloc[first:].assign(content=contents)

    # The rows are few and small beside the texts, so the tasks are set here.
    return objects.distinct().repartition(_tasks(objects), "bucket", "object_name").mapInPandas(read, schema)


def receipt_rows(batches: DataFrame) -> DataFrame:
    """Receipt of each batch: windowed key and payload length as JSON number text."""
    return batches.select("windowed_key", F.col("payload_length").cast("string").alias("value"), "slot")


def send_receipts(batches: DataFrame, kafka_options: dict) -> None:
    """Publish the receipts of stored batches to a Kafka topic."""
    (receipt_rows(batches).select(F.col("windowed_key").alias("key"), "value").write.format("kafka")
     .options(**kafka_options).save())


def log_rows(batches: DataFrame) -> DataFrame:
    """Dry-run log: object name and the payload as one JSON string literal."""
    wrapped = F.to_json(F.struct(F.col("payload").alias("v")))
    quoted = F.substr(wrapped, F.lit(len('{"v":') + 1), F.length(wrapped) - len('{"v":}'))
    return batches.select("group_key", "window_start", "object_name", quoted.alias("logged_value"))


WRITER_STATUS = StructType([
    StructField("group_key", StringType()),
    StructField("window_start", TimestampType()),
    StructField("bucket", StringType()),
    StructField("object_name", StringType()),
    StructField("bytes_handed", LongType()),
    StructField("ok", BooleanType()),
])

Writer = Callable[[str, str, str], bool]


def accept_all(bucket: str, object_name: str, text: str) -> bool:
    """A writer that stores nothing and reports success (dry run)."""
    return True


class CallJournal:
    """Which batches a writer has taken, in a folder of lines that each task adds to as it goes.

    A task that fails has its calls written down, so they are not made again when the job is.
    """

    def __init__(self, root: str):
        self.store = ObjectStore(root)
        self._out = None

    def taken(self) -> dict[tuple[str, str], bool]:
        from pyarrow import fs as pafs

        fs, base = self.store._open()
        fs.create_dir(base, recursive=True)  # another task may be making it just now
        lines = []
        for file in fs.get_file_info(pafs.FileSelector(base)):
            with fs.open_input_stream(file.path) as source:
                lines += source.read().decode("utf-8").split("\n")[:-1]
        return {(key, window): ok for key, window, ok in map(json.loads, lines)}

    def add(self, key: str, window: str, ok: bool) -> None:
        if self._out is None:
            fs, base = self.store._open()
            self._out = fs.open_output_stream(f"{base}/{uuid.uuid4().hex}")
        self._out.write((json.dumps([key, window, ok]) + "\n").encode("utf-8"))
        self._out.flush()

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


def call_writer(batches: DataFrame, writer: Writer = accept_all, journal: str | None = None) -> DataFrame:
    """Hand each batch to ``writer`` on the executors; one status row per call.

    Batches of one object reach the same task in ascending window order, so
    the writer sees each object's appends in order. With a folder for a
    ``journal``, a job that is run again after an error goes on with the call that
    failed, with the same arguments. A call that was under way when an executor
    was lost may be made twice, so the writer must be idempotent. Only the text of the
    call under way is made a string.
    """
    ordered = (batches.repartition(_tasks(batches), "bucket", "object_name")
               .sortWithinPartitions("bucket", "object_name", "window_start", "group_key")
               .select("group_key", "window_start", "bucket", "object_name", "payload", F.col("window_start").cast("string").alias("window")))

    def hand_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = CallJournal(journal) if journal else None
        taken = calls.taken() if calls else {}
        try:
            for batch in batches:
                sizes, ok = [], []
                for key, window, bucket, name, payload in zip(*(batch[column].to_pylist() for column in ("group_key", "window", "bucket", "object_name")), batch["payload"]):
                    if (key, window) not in taken:
                        taken[key, window] = bool(writer(bucket, name, payload.as_py() + "\n"))
                        if calls:
                            calls.add(key, window, taken[key, window])
                    sizes.append(len(payload.as_buffer()) + 1)
                    ok.append(taken.pop((key, window)))
                given = [batch[column] for column in ("group_key", "window_start", "bucket", "object_name")]
                yield pa.RecordBatch.from_arrays([*given, pa.array(sizes, pa.int64()), pa.array(ok, pa.bool_())], WRITER_STATUS.names)
        finally:
            if calls:
                calls.close()

    return ordered.mapInArrow(hand_over, WRITER_STATUS)
