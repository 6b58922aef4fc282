"""Arrow-batched decoding of event values.

One pandas UDF parses each record value once and returns, as a struct, all
the facts later steps need: the reject reason, the key texts of the key
fields, optionally their JSON types, and optionally the compact line that is
archived. Everything downstream of it (filters, keys, windows, aggregates,
joins) is built from Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from eventarc.functions import jsontext

# Ship these helpers to Python workers with each UDF, so that workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(jsontext)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_VALUE = "null_value"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"
#: Records that a task remembers to drop their copies.
KEYS_KEPT = 200_000
REJECT_REASONS = (NULL_VALUE, MALFORMED, NOT_OBJECT, MISSING_FIELD)


def decoded_schema(key_fields: Sequence[str], with_line: bool, with_types: bool) -> StructType:
    fields = [
        StructField("reason", StringType()),
        StructField("missing_field", StringType()),
        StructField("is_object", StringType()),
    ]
    fields += [StructField(f"k{i}", StringType()) for i in range(len(key_fields))]
    if with_types:
        fields += [StructField(f"t{i}", StringType()) for i in range(len(key_fields))]
    if with_line:
        fields.append(StructField("line", StringType()))
    return StructType(fields)


def _decode_one(raw, key_fields, with_line, with_types):
    n = len(key_fields)
    if raw is None:
        return (NULL_VALUE, None, None) + (None,) * n + ((None,) * n if with_types else ()) + ((None,) if with_line else ())
    ok, doc, exact = jsontext.parse(raw)
    if not ok:
        return (MALFORMED, None, None) + (None,) * n + ((None,) * n if with_types else ()) + ((None,) if with_line else ())
    line = (jsontext.compact(doc, exact),) if with_line else ()
    if not isinstance(doc, dict):
        return (NOT_OBJECT, None, "0") + (None,) * n + ((None,) * n if with_types else ()) + line
    texts = []
    types = []
    missing = None
    for name in key_fields:
        present = name in doc
        value = doc.get(name)
        if (not present or value is None) and missing is None:
            missing = name
        texts.append(jsontext.key_text(value) if present else None)
        if with_types:
            types.append(jsontext.json_type(value, present))
    reason = MISSING_FIELD if missing is not None else None
    return (reason, missing, "1") + tuple(texts) + tuple(types) + line


def decode_frame(messages: DataFrame, key_fields: Sequence[str], with_line: bool = True, with_types: bool = False,
                 keep_raw: bool = False, drop_copies: bool = False) -> DataFrame:
    """``messages`` with struct column ``d`` holding the decoded facts of ``raw``.

    The decoding is its own operator (``mapInPandas``): filters on its output
    are not copied into it, so every value is parsed exactly once, and a plan
    that reads the decoded rows twice can reuse one exchange.

    With ``drop_copies``, a row whose (partition_id, seq) the task has already
    seen is dropped before it is parsed. This is the map-side half of
    de-duplication: a record copied any number of times leaves each task at
    most once, with no shuffle and no sort of the wide rows. The task keeps
    up to ``KEYS_KEPT`` keys and then begins anew, so its memory is bounded; a
    copy that comes later than that is left to the caller, like copies in other tasks.
    """
    key_fields = tuple(key_fields)
    facts = decoded_schema(key_fields, with_line, with_types)
    passed = [c for c in messages.columns if c != "raw"] + (["raw"] if keep_raw else [])
    out_schema = StructType([messages.schema[c] for c in passed]
                            + [StructField("d_" + f.name, f.dataType) for f in facts.fields])
    names = facts.fieldNames()

    def decode_batches(frames):
        seen = set()
        for frame in frames:
            if drop_copies:
                if len(seen) >= KEYS_KEPT:
                    seen = set()
                fresh = []
                for key in zip(frame["partition_id"].tolist(), frame["seq"].tolist()):
                    fresh.append(key not in seen)
                    seen.add(key)
                frame = frame[fresh]
            if frame.empty:
                continue
            rows = [_decode_one(v, key_fields, with_line, with_types) for v in frame["raw"]]
            decoded = pd.DataFrame.from_records(rows, columns=["d_" + n for n in names], index=frame.index)
            yield pd.concat([frame[passed], decoded], axis=1)

    out = messages.mapInPandas(decode_batches, out_schema)
    return out.select(*passed, F.struct(*[F.col("d_" + n).alias(n) for n in names]).alias("d"))


def decode_column(raw: Column, key_fields: Sequence[str], with_line: bool = True, with_types: bool = False) -> Column:
    """Struct column with the decoded facts of ``raw`` (see module doc)."""
    key_fields = tuple(key_fields)
    schema = decoded_schema(key_fields, with_line, with_types)
    names = schema.fieldNames()

    @F.pandas_udf(schema)
    def decode_values(values: pd.Series) -> pd.DataFrame:
        rows = [_decode_one(v, key_fields, with_line, with_types) for v in values]
        return pd.DataFrame.from_records(rows, columns=names)

    # Marked nondeterministic only so that the optimizer evaluates it once
    # instead of copying it into every filter that reads its fields.
    return decode_values.asNondeterministic()(raw)


def array_lines_column(raw: Column) -> Column:
    """Struct(text, n_lines) splitting an array root into one line per element."""
    schema = StructType([StructField("valid", StringType()), StructField("text", StringType()),
                         StructField("n_lines", IntegerType())])

    @F.pandas_udf(schema)
    def split_arrays(values: pd.Series) -> pd.DataFrame:
        out = []
        for v in values:
            ok, doc, exact = (False, None, False) if v is None else jsontext.parse(v)
            if not ok:
                out.append((None, None, None))
            else:
                text, n = jsontext.array_lines(doc, exact)
                out.append(("1", text, n))
        return pd.DataFrame.from_records(out, columns=["valid", "text", "n_lines"]).astype({"n_lines": "Int32"})

    return split_arrays.asNondeterministic()(raw)


def strict_json_column(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON document (null for null)."""

    @F.pandas_udf("boolean")
    def is_strict_json(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else jsontext.parse(v)[0] for v in values], dtype="boolean")

    return is_strict_json(text)
