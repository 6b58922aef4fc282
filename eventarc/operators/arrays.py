"""Events that producers sent several to a message, as the elements of a JSON array."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import decode, jsontext

cloudpickle.register_pickle_by_value(jsontext)
cloudpickle.register_pickle_by_value(decode)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements given back to Spark at once, to bound a task's memory on long arrays.
ROWS_AT_ONCE = 20_000
ELEMENTS = ("partition_id int, seq long, ts timestamp, place long, reason string, client string, app string, "
            "event_name string, group_key string, line string")


def array_elements(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per element of each record whose ``raw`` is a JSON array; ``place`` counts from 0.

    An element that is an object with the key fields is an event with the
    record's time. All others have a ``reason`` and no key. Copies of a record stay.
    """
    columns = [part.split()[0] for part in ELEMENTS.split(", ")]

    def row(record: tuple, place: int, element, exact: bool) -> tuple:
        line = jsontext.compact(element, exact)
        if not isinstance(element, dict):
            return (*record, place, decode.NOT_OBJECT, None, None, None, None, line)
        values = [element.get(field) for field in settings.key_fields]
        if any(value is None for value in values):
            return (*record, place, decode.MISSING_FIELD, None, None, None, None, line)
        texts = [jsontext.key_text(value) for value in values]
        return (*record, place, None, *(texts + [None, None])[:3], settings.key_delimiter.join(texts), line)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for frame in frames:
            for *record, raw in zip(frame["partition_id"], frame["seq"], frame["ts"], frame["raw"]):
                ok, document, exact = jsontext.parse(raw)
                for place, element in enumerate(document if ok and isinstance(document, list) else ()):
                    rows.append(row(record, place, element, exact))
                    if len(rows) == ROWS_AT_ONCE:
                        yield pd.DataFrame.from_records(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=columns)

    arrays = messages.select("partition_id", "seq", "ts", "raw").where(F.col("raw").rlike(r"^[ \t\r\n]*\["))
    return arrays.mapInPandas(read, ELEMENTS)
