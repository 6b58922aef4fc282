"""Column expressions for windows, slots, names and lengths.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Times are epoch-aligned by floor division on milliseconds, which
is also correct before 1970, and printed in UTC (the session zone is set to
UTC by :func:`eventarc.sources.tables.prepare_session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP = "yyyyMMdd_HHmmss"
DAY = "yyyyMMdd"


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def floor_time(ts: Column, seconds) -> Column:
    """``ts`` rounded down to a whole multiple of ``seconds`` since the epoch."""
    ms = F.unix_millis(ts)
    step = _as_col(seconds).cast("long") * F.lit(1000)
    return F.timestamp_millis(ms - F.pmod(ms, step))


def add_seconds(ts: Column, seconds) -> Column:
    return F.timestamp_millis(F.unix_millis(ts) + _as_col(seconds).cast("long") * F.lit(1000))


def stamp(ts: Column) -> Column:
    """UTC time as yyyyMMdd_HHmmss."""
    return F.date_format(ts, STAMP)


def windowed_key(group_key: Column, start: Column, end: Column, delimiter: str = "@") -> Column:
    """Receipt key: key, delimiter, window start, '-', window end."""
    return F.concat(group_key, F.lit(delimiter), stamp(start), F.lit("-"), stamp(end))


def safe_key(group_key: Column) -> Column:
    """Group key usable in an object name: every '/' becomes '-'."""
    return F.translate(group_key, "/", "-")


def object_name(folder, day: Column, slot: Column, key: Column, writer_tag) -> Column:
    """``<folder>/<day>/rawlog.<slot>.<safe key>.<writer tag>``."""
    return F.concat(_as_col(folder), F.lit("/"), day, F.lit("/rawlog."), slot, F.lit("."), key, F.lit("."),
                    _as_col(writer_tag))


def client_from_object_name(name: Column, delimiter: str = "_") -> Column:
    """Client named by an archive object name, or null.

    Text after the second '/', then after the second '.', then before the
    first delimiter. A remainder made only of delimiters gives null; one that
    starts with the delimiter gives the empty string. The delimiter is
    literal.
    """
    after_folders = F.get(F.split(name, "/", 3), 2)
    after_prefix = F.get(F.split(after_folders, "[.]", 3), 2)
    only_delimiters = F.regexp_like(after_prefix, F.lit("^(" + _regex_quote(delimiter) + ")+$"))
    return F.when(only_delimiters, F.lit(None).cast("string")).otherwise(
        F.substring_index(after_prefix, delimiter, 1))


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text).cast("long")
