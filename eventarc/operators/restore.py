"""Events and batches read back from stored objects alone.

An object holds the batches of one slot, one after the other, without their
bounds; where a window was emitted more than once, its earlier emissions come
first. Each line carries its event time, which gives its window, so the lines of
a key and window can be told apart and the earlier emissions left out. This is
done where an object is read, in one pass over its lines; only the events that
remain are shuffled.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import emissions, jsontext, layout
from eventarc.functions.emissions import last_emission

cloudpickle.register_pickle_by_value(jsontext)
cloudpickle.register_pickle_by_value(emissions)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines given back to Spark at once, to bound a task's memory on large objects.
ROWS_AT_ONCE = 20_000
#: The last millisecond of the year 9999.
LAST_TIME = 253_402_300_799_999

STORED_LINES = ("bucket string, object_name string, line_no long, line string, client string, app string, event_name string, "
                "group_key string, event_ms long, window_ms long, place long, copy long, prefix_length long, whole boolean")
UNUSABLE = ["bucket", "object_name", "line_no", "line"]


def body_lines(body: str | None) -> list[str]:
    """The lines of a body. A final newline ends the last line and starts no new one."""
    lines = (body or "").split("\n")
    return lines if lines[-1] else lines[:-1]


def event_time(value) -> int | None:
    """Epoch milliseconds of a JSON integer from 1970 to 9999, else None."""
    if isinstance(value, jsontext.JsonNumber) and value.is_integer and len(value.text) < 20:
        value = int(value.text)
    return value if isinstance(value, int) and not isinstance(value, bool) and 0 <= value <= LAST_TIME else None


def utf16_units(text: str) -> int:
    return len(text) if text.isascii() else len(text.encode("utf-16-le", "surrogatepass")) // 2


def _rows_of_object(bucket: str, name: str, body: str | None, settings: Settings) -> Iterator[tuple]:
    windows = defaultdict(list)
    facts = {}
    for number, line in enumerate(body_lines(body), 1):
        if line not in facts:
            ok, event, _ = jsontext.parse(line)
            values = [event.get(field) for field in settings.key_fields] if ok and isinstance(event, dict) else [None]
            time = event_time(event.get(settings.time_field)) if None not in values else None
            facts[line] = None if time is None else ([jsontext.key_text(value) for value in values], time)
        if facts[line] is None:
            yield (bucket, name, number, line, *[None] * 10)
            continue
        texts, time = facts[line]
        windows[settings.key_delimiter.join(texts), time - time % (settings.window_seconds * 1000)].append((line, number))
    for (key, window), stored in windows.items():
        kept = last_emission([line for line, _ in stored])
        copies, length = Counter(), -1
        for place, (line, number) in enumerate(stored[len(stored) - len(kept):]):
            texts, time = facts[line]
            length += utf16_units(line) + 1
            yield (bucket, name, number, line, *(texts + [None, None])[:3], key, time, window, place, copies[line], length, place == len(kept) - 1)
            copies[line] += 1


def stored_lines(objects: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The lines of stored objects that belong to the last emission of their key and window, and the unusable ones.

    A usable line is a JSON object with the key fields and an event time;
    ``group_key`` is null for all others. ``place`` numbers the lines of an
    object's batch, ``copy`` its equal ones, both from 0; ``prefix_length`` is the
    UTF-16 length of the batch's payload up to the line, and ``whole`` marks its end.
    """
    columns = [part.split()[0] for part in STORED_LINES.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for frame in frames:
            for bucket, name, body in zip(frame["bucket"], frame["object_name"], frame["body"]):
                for row in _rows_of_object(bucket, name, body, settings):
                    rows.append(row)
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame.from_records(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=columns)

    return objects.select("bucket", "object_name", "body").where("body <> ''").mapInPandas(read, STORED_LINES)


def restored_events(lines: DataFrame) -> DataFrame:
    """One row per archived event, from :func:`stored_lines`.

    Objects can hold the same key and window, after a change of settings or
    under several writers. An event then counts as often as in the object with most copies of it.
    ``objects`` lists those whose batch starts with the event.
    """
    first_of = F.collect_set(F.when(F.col("place") == 0, F.struct("bucket", "object_name")))
    event = ["group_key", "window_ms", "line", "copy", "client", "app", "event_name", "event_ms"]
    return (lines.where("group_key is not null").groupBy(*event).agg(F.min("place").alias("place"), first_of.alias("objects"))
            .withColumn("event_time", F.timestamp_millis("event_ms")).withColumn("window_start", F.timestamp_millis("window_ms")))


def restored_batches(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per key and window of :func:`restored_events`, with its payload; n_objects of the objects hold it."""
    items = F.array_sort(F.collect_list(F.struct("place", "line", "copy")))
    built = events.groupBy("group_key", "window_start").agg(items.alias("_items"), F.flatten(F.collect_list("objects")).alias("_objects"))
    payload = F.array_join(F.transform("_items", lambda item: item["line"]), "\n")
    return built.select("group_key", "window_start", layout.add_seconds(F.col("window_start"), settings.window_seconds).alias("window_end"),
                        F.size(F.array_distinct("_objects")).cast("long").alias("n_objects"), F.size("_items").cast("long").alias("n_events"),
                        payload.alias("payload")).withColumn("payload_length", layout.utf16_length(F.col("payload")))


def unchecked() -> Column:
    """Whether an object's body is unknown or not as long as the store listed it."""
    return F.col("body").isNull() | (layout.utf8_bytes(F.col("body")) != F.col("size_bytes"))


def erased(objects: DataFrame, client: str, settings: Settings = DEFAULT) -> DataFrame:
    """What erasing ``client`` does to each stored object that it concerns, or that cannot be checked."""
    field = settings.key_fields[0]

    def is_clients(line: str) -> bool:
        ok, event, _ = jsontext.parse(line)
        return ok and isinstance(event, dict) and jsontext.key_text(event.get(field)) == client

    def erase(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for bucket, name, body in zip(frame["bucket"], frame["object_name"], frame["body"]):
                lines = body_lines(body)
                kept = [line for line in lines if not is_clients(line)]
                if len(kept) < len(lines):
                    text = "".join(line + "\n" for line in kept)
                    rows.append((bucket, name, "rewritten" if kept else "deleted", len(lines) - len(kept), len(kept), len(text.encode()), text))
            yield pd.DataFrame.from_records(rows, columns=["bucket", "object_name", "action", "n_removed", "n_kept", "size_bytes", "body"])

    changed = objects.where(~unchecked()).select("bucket", "object_name", "body").mapInPandas(
        erase, "bucket string, object_name string, action string, n_removed long, n_kept long, size_bytes long, body string")
    return changed.unionByName(objects.where(unchecked()).select("bucket", "object_name", F.lit("unchecked").alias("action"), "size_bytes"), allowMissingColumns=True)


def number_in_order(rows: DataFrame, group: str, order: list[str], number: str = "seq") -> DataFrame:
    """``rows`` numbered from 0 within each group, in the given order, however large a group is.

    Rows are sorted over all tasks; each task's share of a group then starts
    where the shares before it end. The numbers stand only once the sorted rows are fixed, so these are checkpointed.
    """
    placed = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (placed.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
              .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).drop("_n", "_first"))
    return placed.join(shares, [group, "_task"]).withColumn(number, F.col("_row") + F.col("_offset")).drop("_task", "_row", "_offset")
