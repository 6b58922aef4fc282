"""Windows of a stream, kept while they are open and emitted once they are complete.

A window can no longer change once the clock of every partition of the topic
has passed its end plus the grace. Each micro-batch takes the lines of open
windows from the one before it, adds its own, emits the windows that have closed
and hands on the rest. So what is kept does not grow with the age of a
stream. Two places are written in turn, and a retried micro-batch finds what the
one before it left.

Windows still open when a run has read all its input are emitted then. If
they get more records later, they are emitted again, complete, under the name
that they already have, and take the place of what was emitted first; if
not, nothing more is done for them. A partition new to the topic can bring records for a
window that closed before: that one is taken up again in the same way.

Emissions are numbered: micro-batch ``b`` has the number ``2b``, and the end of a
run after it ``2b + 1``. The settings that an emission uses are kept under its number
before anything is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.config import DEFAULT, Settings
from eventarc.operators import archive, batching, chunks, routing
from eventarc.plans import batches
from eventarc.sinks import objects as sinks
from eventarc.sources import tables
from eventarc.streaming import clock
from eventarc.streaming.clock import clocked_records

#: Beyond so many hours, the table of emitted batches is read as a whole and filtered.
HOURS_READ_ONE_BY_ONE = 48
WINDOW = ["group_key", "window_start"]
NAMES = ["windowed_key", "bucket", "object_name", "day", "slot", "safe_key", "slot_start", "slot_seconds"]


@dataclass(frozen=True)
class StreamPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root}/{name}"


def hour_of(time: Column) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_millis(time) / F.lit(3_600_000)).cast("long")


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def latest(emitted: DataFrame, key: list[str], settings: Settings = DEFAULT) -> DataFrame:
    """Emitted rows without those that a later emission of the same key replaces. Few keys have several."""
    again = emitted.groupBy(*key).agg(F.max("batch_id").alias("_last"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    joined = emitted.join(routing.checked_small(again, settings.max_broadcast_rows, "replaced batches"), key, "left")
    return joined.where("_last is null or batch_id = _last").drop("_last")


class WindowAssembler:
    """Turns clocked records into complete batches, with names and buckets if ``store`` is set, and delivers them."""

    KEY = WINDOW
    OPEN = ("partition_id int, seq long, ts timestamp, group_key string, line string, window_start timestamp, "
            "window_end timestamp")

    def __init__(self, spark: SparkSession, data_dir: str, paths: StreamPaths, partitions: set[int], settings: Settings = DEFAULT, store: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.paths = paths
        self.partitions = partitions
        self.settings = settings
        self.store = store

    # What one micro-batch leaves to the next.

    def _clocks(self, batch_id: int) -> dict[int, int]:
        """The clock of each topic partition seen up to micro-batch ``batch_id``."""
        found = storage.read_if_written(self.spark, f"{self.paths.clocks}/{batch_id % 2}")
        rows = [] if found is None else found.where(F.col("batch_id") == batch_id).toLocalIterator()
        return {row.partition_id: row.clock for row in rows if row.partition_id is not None}

    def last_batch(self) -> int | None:
        found = [storage.read_if_written(self.spark, f"{self.paths.clocks}/{turn}") for turn in (0, 1)]
        return max((table.agg(F.max("batch_id")).first()[0] for table in found if table is not None), default=None)

    def _open(self, batch_id: int) -> DataFrame:
        found = storage.read_if_written(self.spark, f"{self.paths.open}/{batch_id % 2}") if batch_id >= 0 else None
        return self.spark.createDataFrame([], self.OPEN) if found is None else found

    def _closed(self, clocks: dict[int, int]) -> Column:
        """Whether a window can no longer change; none is closed while a partition has no clock."""
        now = min(clocks.values()) if clocks and self.partitions <= set(clocks) else None
        return F.unix_millis("window_end") + F.lit(self.settings.grace_seconds * 1000) <= F.lit(now) if now is not None else F.lit(False)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where("outcome <> 'valid'").select("partition_id", "seq", "ts", "raw", F.col("outcome").alias("reason"), "missing_field"),
                        self.paths.rejects, batch_id)
            before = self._clocks(batch_id - 1)
            seen = batch.where("stream_time is not null").groupBy("partition_id").agg(F.max(F.unix_millis("stream_time")).alias("clock"))
            clocks = before | {row.partition_id: max(row.clock, before.get(row.partition_id, row.clock)) for row in seen.toLocalIterator()}
            accepted = self.taken_up(batch.where("outcome = 'valid'"))
            kept = self._open(batch_id - 1)
            lines = kept.unionByName(accepted)
            if before and set(clocks) - set(before):  # only a new partition can have records for windows that closed before
                again = accepted.select(*WINDOW).distinct().join(kept, WINDOW, "left_anti")
                earlier = latest(self.emitted().where(F.col("batch_id") < 2 * batch_id), self.KEY, self.settings)
                lines = lines.unionByName(self.reopened(earlier.join(again, WINDOW, "left_semi")))
            ready, still_open = self.assembled(lines, accepted, self._closed(clocks), batch_id)
            self.emit(ready, 2 * batch_id)
            still_open.write.mode("overwrite").parquet(f"{self.paths.open}/{batch_id % 2}")
            rows = [(None, None, batch_id), *((partition, clock, batch_id) for partition, clock in clocks.items())]
            self.spark.createDataFrame(rows, "partition_id int, clock long, batch_id long").coalesce(1).write.mode("overwrite").parquet(f"{self.paths.clocks}/{batch_id % 2}")
        finally:
            batch.unpersist()

    def finish(self) -> None:
        """All input is read: emit the windows still open, unless this was done after the same micro-batch."""
        last = self.last_batch()
        if last is None or storage.read_if_written(self.spark, f"{self.paths.drained}/{last}") is not None:
            return
        self.emit(self.rest(self._open(last)), 2 * last + 1)
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.paths.drained}/{last}")

    def resume(self) -> None:
        """Complete the end of a run that was stopped in it, as it began, before anything new is read."""
        last = self.last_batch()
        if last is not None and storage.read_if_written(self.spark, f"{self.paths.begun}/{2 * last + 1}") is not None:
            self.finish()

    # How lines become batches; replaced where batches are cut into chunks.

    def taken_up(self, valid: DataFrame) -> DataFrame:
        return valid.select("partition_id", "seq", "ts", "group_key", "line", "window_start", "window_end")

    def assembled(self, lines: DataFrame, accepted: DataFrame, closed: Column, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The batches of closed windows, and what is kept of the others. ``accepted`` are the new ones of the lines."""
        return self.rest(lines.where(closed)), lines.where(~closed)

    def rest(self, lines: DataFrame) -> DataFrame:
        return batching.ndjson_batches(lines)

    def reopened(self, emitted: DataFrame) -> DataFrame:
        """The lines of emitted batches, in their order, ahead of those of any partition."""
        return emitted.select(F.lit(-1).alias("partition_id"), "first_ts", "group_key", "window_start", "window_end", F.posexplode(F.split("payload", "\n", -1)).alias("seq", "line")).select(
            "partition_id", F.col("seq").cast("long"), F.col("first_ts").alias("ts"), "group_key", "line", "window_start", "window_end")

    # Names, and what was emitted so far.

    def recorded(self, table: DataFrame, path: str, emission: int) -> DataFrame:
        """A settings table as this emission first read it."""
        path = f"{path}/{emission}"
        found = storage.read_if_written(self.spark, path)
        if found is None:  # also where an attempt was stopped in the middle of writing it
            table.coalesce(1).write.mode("overwrite").parquet(path)
            found = self.spark.read.parquet(path)
        return found

    def place(self, built: DataFrame, emission: int) -> DataFrame:
        """Object name and bucket of each batch under the latest settings version and the routing map."""
        latest_version = routing.latest_version(self.recorded(tables.read_config_versions(self.spark, self.data_dir), self.paths.settings, emission), self.settings)
        folder = self.settings.folder if self.settings.folder is not None else latest_version.folder
        routes = self.recorded(tables.read_routes(self.spark, self.data_dir), self.paths.routes, emission)
        named = archive.add_layout(built, folder, latest_version.slot_seconds, self.settings).withColumn("slot_seconds", F.lit(latest_version.slot_seconds))
        return archive.route(named, routes, self.settings).drop("client", "matched")

    def emitted(self, hours: list[int] | None = None) -> DataFrame:
        """All emitted rows whose window starts in one of ``hours``; with earlier and later emissions of one window."""
        root = self.paths.emitted
        if hours is None or len(hours) > HOURS_READ_ONE_BY_ONE:
            found = storage.read_if_written(self.spark, root)
            parts = [] if found is None else [found if hours is None else found.where(F.col("window_hour").isin(hours))]
        else:
            found = [storage.read_if_written(self.spark, f"{root}/window_hour={hour}") for hour in hours]
            parts = [part.withColumn("window_hour", F.lit(hour)) for part, hour in zip(found, hours) if part is not None]
        if not parts:
            names = ", ".join(f"{name} {'timestamp' if name == 'slot_start' else 'int' if name == 'slot_seconds' else 'string'}" for name in NAMES)
            return self.spark.createDataFrame([], f"group_key string, window_start timestamp, window_end timestamp, first_ts timestamp, chunk long, n_events long, payload string, {names}, batch_id long, window_hour long")
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        return every

    def emit(self, ready: DataFrame, emission: int) -> None:
        """Write the batches that are new or have more events than when they were last emitted, and deliver them."""
        staged = f"{self.paths.staged}/{emission % 4}"
        ready.withColumn("window_hour", hour_of(F.col("window_start"))).write.mode("overwrite").parquet(staged)
        ready = self.spark.read.parquet(staged)
        hours = [row.window_hour for row in ready.select("window_hour").distinct().toLocalIterator()]
        if not hours:
            return
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.paths.begun}/{emission}")
        if self.store:
            ready = self.place(ready, emission)
        earlier = self.emitted(hours).where(F.col("batch_id") < emission)
        names = [name for name in ready.columns if name in [*NAMES, "version"]]
        if not earlier.isEmpty():
            known = earlier.groupBy(*self.KEY).agg(F.max_by("n_events", "batch_id").alias("_n_events"))
            ready = ready.join(known, self.KEY, "left").where("_n_events is null or n_events <> _n_events").drop("_n_events")
            if names:  # a window keeps its first name
                first = earlier.groupBy(*WINDOW).agg(F.min_by(F.struct(*names), "batch_id").alias("_first"))
                ready = ready.join(first, WINDOW, "left").withColumns({name: F.when(F.col("_first").isNull(), F.col(name)).otherwise(F.col(f"_first.{name}")) for name in names}).drop("_first")
        write_batch(archive.add_lengths(ready), self.paths.emitted, emission, "window_hour")
        if self.store:
            fresh = self.emitted(hours).where(F.col("batch_id") == emission)
            self.deliver(fresh, emission)
            self.publish(fresh, emission)

    def deliver(self, fresh: DataFrame, emission: int) -> None:
        """Store the objects of newly emitted batches, each whole, from every batch that it holds so far."""
        slot_end = F.timestamp_millis(F.unix_millis("slot_start") + F.col("slot_seconds") * 1000 - 1)
        hours = fresh.select(F.explode(F.sequence(hour_of(F.col("slot_start")), hour_of(slot_end))).alias("hour")).distinct()
        touched = fresh.select("bucket", "object_name").distinct()
        every = latest(self.emitted([row.hour for row in hours.toLocalIterator()]).where(F.col("batch_id") <= emission), self.KEY, self.settings)
        sinks.store_objects(every.join(touched, ["bucket", "object_name"], "left_semi"), self.paths.objects).write.format("noop").mode("overwrite").save()

    def publish(self, fresh: DataFrame, emission: int) -> None:
        """Publish a receipt for each batch, after it was stored."""
        write_batch(fresh.select(*self.KEY, "windowed_key", F.col("payload_length").cast("string").alias("value")), self.paths.receipts, emission)

    def receipts(self) -> DataFrame:
        """The newest receipt of each batch."""
        return latest(self.spark.read.parquet(self.paths.receipts), self.KEY, self.settings).select("windowed_key", "value")

    def results(self) -> DataFrame:
        """Every batch as last emitted."""
        return latest(self.emitted(), self.KEY, self.settings)

    def run(self, source: DataFrame) -> DataFrame:
        """Take up everything that ``source`` has to give, and return every batch."""
        self.resume()
        writer = (clocked_records(source, self.settings).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.paths.checkpoint).trigger(availableNow=True))
        clock.start(writer, self.spark).awaitTermination()
        self.finish()
        return self.results()


class VersionedAssembler(WindowAssembler):
    """Places each batch under the settings version in force when its window closed; stores no objects."""

    def place(self, built: DataFrame, emission: int) -> DataFrame:
        config_versions = self.recorded(tables.read_config_versions(self.spark, self.data_dir), self.paths.settings, emission)
        return batches.place_by_version(built, config_versions, self.settings).drop("client", "matched")

    def deliver(self, fresh: DataFrame, emission: int) -> None:
        pass

    def publish(self, fresh: DataFrame, emission: int) -> None:
        pass


class ChunkAssembler(WindowAssembler):
    """Stores a window in chunks as they fill, each a file of its own in the folder of its object.

    Between micro-batches only what is left over from the last full chunk is kept.
    """

    KEY = [*WINDOW, "chunk"]
    OPEN = chunks.PIECES

    def taken_up(self, valid: DataFrame) -> DataFrame:
        return chunks.pieces(valid)

    def assembled(self, lines: DataFrame, accepted: DataFrame, closed: Column, batch_id: int) -> tuple[DataFrame, DataFrame]:
        path = f"{self.paths.cut}/{batch_id % 2}"
        chunks.cut(lines, self.settings.max_batch_bytes).write.mode("overwrite").parquet(path)
        cut = self.spark.read.parquet(path)
        return cut.where((F.col("full") | closed) & (F.col("n_events") > 0)), cut.where(~F.col("full") & ~closed).drop("full")

    def rest(self, lines: DataFrame) -> DataFrame:
        return lines.where("n_events > 0")

    def reopened(self, emitted: DataFrame) -> DataFrame:
        """The last chunk of each window; it is filled up before another one begins."""
        last = emitted.withColumn("_last", F.max("chunk").over(Window.partitionBy(*WINDOW))).where("chunk = _last")
        return last.select(*self.spark.createDataFrame([], self.OPEN).columns)

    def deliver(self, fresh: DataFrame, emission: int) -> None:
        part = F.concat("object_name", F.lit("/"), F.date_format("window_start", "yyyyMMdd_HHmmss"), F.lit("-"), F.lpad(F.col("chunk").cast("string"), 8, "0"))
        files = fresh.select("bucket", part.alias("object_name"), F.concat("payload", F.lit("\n")).alias("body"))
        sinks.store_bodies(files, self.paths.objects).write.format("noop").mode("overwrite").save()


class ChangelogAssembler(WindowAssembler):
    """Records every update of a window with its whole payload so far."""

    def assembled(self, lines: DataFrame, accepted: DataFrame, closed: Column, batch_id: int) -> tuple[DataFrame, DataFrame]:
        updated = self.rest(lines.join(accepted.select(*WINDOW).distinct(), WINDOW, "left_semi"))
        write_batch(updated.select(*WINDOW, "n_events", "payload"), self.paths.changelog, batch_id)
        return super().assembled(lines, accepted, closed, batch_id)


class WriterAssembler(WindowAssembler):
    """Hands batches to the user's writer instead of storing them."""

    def __init__(self, *args, writer: sinks.Writer, **kwargs):
        super().__init__(*args, **kwargs)
        self.writer = writer

    def deliver(self, fresh: DataFrame, emission: int) -> None:
        calls = sinks.call_writer(fresh, self.writer, journal=f"{self.paths.journal}/{emission}")
        write_batch(calls, self.paths.calls, emission)

    def calls(self) -> DataFrame:
        """The last call for each batch."""
        return latest(self.spark.read.parquet(self.paths.calls), self.KEY, self.settings)


class TopicAssembler(WindowAssembler):
    """Publishes receipts to a topic."""

    def __init__(self, *args, send: Callable[[DataFrame], None], **kwargs):
        super().__init__(*args, **kwargs)
        self.send = send

    def publish(self, fresh: DataFrame, emission: int) -> None:
        self.send(fresh.select(F.col("windowed_key").alias("key"), F.col("payload_length").cast("string").alias("value")))
