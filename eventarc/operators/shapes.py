"""The schema of schemaless events: every member path with its JSON types.

Events of one kind mostly share their shape, the paths and types of their
values. Each record is reduced to a digest of its shape where it is parsed, and a
task gives the shape itself only once. So what is shuffled is one narrow row for
each record and one wide row for each shape, never the values.
"""

from __future__ import annotations

import hashlib
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventarc.config import DEFAULT, Settings
from eventarc.functions import jsontext
from eventarc.operators import records

cloudpickle.register_pickle_by_value(jsontext)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPED = ("partition_id int, seq long, ts timestamp, client string, event_name string, shape string, "
          "members array<struct<path: string, json_type: string, n: long>>")


def value_paths(document) -> Counter:
    """How often each (path, JSON type) occurs in a parsed document; ``$`` is the root, ``[]`` an array's element."""
    found: Counter = Counter()
    waiting = [("$", document)]
    while waiting:
        path, value = waiting.pop()
        kind = jsontext.json_type(value)
        found[path, "string" if kind == "empty_string" else kind] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{jsontext.string_text(name)}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    return found


def shaped_records(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Valid records with client, event name and the digest of their shape.

    ``members`` holds the shape on the first record of a task that has it, else null.
    """
    fields = settings.key_fields

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for frame in frames:
            rows = []
            for partition_id, seq, ts, raw in zip(frame["partition_id"], frame["seq"], frame["ts"], frame["raw"]):
                ok, document, _ = jsontext.parse(raw)
                if not ok or not isinstance(document, dict) or any(document.get(field) is None for field in fields):
                    continue
                members = sorted((*key, n) for key, n in value_paths(document).items())
                shape = hashlib.blake2b(repr(members).encode("utf-8"), digest_size=16).hexdigest()
                texts = [jsontext.key_text(document[field]) for field in (fields[0], fields[-1])]
                rows.append((partition_id, seq, ts, *texts, shape, None if shape in seen else members))
                seen.add(shape)
            yield pd.DataFrame.from_records(rows, columns=["partition_id", "seq", "ts", "client", "event_name", "shape", "members"])

    return records.spread(messages.select("partition_id", "seq", "ts", "raw").where("raw is not null")).mapInPandas(read, SHAPED)


def schema_catalog(messages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per client, event name, path and JSON type, with its values, records and first and last time."""
    shaped = records.materialize(shaped_records(messages, settings))
    kind = ["client", "event_name"]
    used = (records.distinct_records(shaped.drop("members")).groupBy(*kind, "shape")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    shapes = shaped.where("members is not null").select("shape", "members").distinct()
    return (used.join(shapes, "shape").select(*kind, "n_records", "first_ts", "last_ts", F.inline("members"))
            .groupBy(*kind, "path", "json_type")
            .agg(F.sum(F.col("n") * F.col("n_records")).alias("n_values"), F.sum("n_records").alias("n_records"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
