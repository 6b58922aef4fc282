"""Strict JSON decoding and compact re-encoding of event values.

Spark's built-in JSON functions cannot give the archived form exactly:
``to_json(parse_json(...))`` sorts object members, ``get_json_object`` keeps
repeated members and accepts single quotes, and neither spells numbers the
way the archive does. These helpers run inside Arrow-batched pandas UDFs
(see :mod:`eventarc.functions.decode`), one pass per record, and everything
after them stays in Spark.

Rules implemented here:

* a value is valid only if it is exactly one strict JSON document, with
  nothing but JSON white space around it (no NaN/Infinity, no single quotes,
  no trailing text);
* a repeated member name keeps its last value at its first position;
* integers keep their source digits; other numbers are written as the
  shortest decimal that reads back as the same double, with at least one
  fraction digit, in E notation at magnitude 1e7 or more or below 1e-3;
  those too large for a double keep their source text;
* strings are written with only quote, backslash and control characters
  escaped; every other character is written as itself.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

_ENCODE_STRING = json.encoder.encode_basestring  # C accelerated, no ASCII escaping
_SURROGATE = re.compile("[\ud800-\udfff]")


class JsonNumber:
    """A JSON number kept as the text the archive writes for it."""

    __slots__ = ("text", "is_integer")

    def __init__(self, text: str, is_integer: bool):
        self.text = text
        self.is_integer = is_integer


def double_text(value: float) -> str:
    """Text of a double: shortest round-trip digits, Java-style layout."""
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    magnitude = abs(value)
    if 1e-3 <= magnitude < 1e7:
        text = repr(value)
        if "e" in text or "E" in text:  # cannot happen in this range, kept for safety
            text = format(Decimal(text), "f")
        if "." not in text:
            text += ".0"
        return text
    sign, digits, exponent = Decimal(repr(value)).as_tuple()
    digits_text = "".join(str(d) for d in digits).rstrip("0") or "0"
    point_exponent = exponent + len(digits) - 1
    mantissa = digits_text[0] + "." + (digits_text[1:] or "0")
    return ("-" if sign else "") + mantissa + "E" + str(point_exponent)


def _parse_float(text: str) -> JsonNumber:
    value = float(text)
    return JsonNumber(text if math.isinf(value) else double_text(value), False)


def _parse_int(text: str) -> JsonNumber:
    return JsonNumber(text, True)


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _needs_exact_float(text: str) -> float:
    # Python writes these floats differently from the archive: flag the
    # document for the exact (slower) path.
    value = float(text)
    if value != 0.0 and not (1e-3 <= abs(value) < 1e7):
        _STATE["exact"] = True
    return value


# An integer written as -0 keeps its sign only on the exact path.
_NEGATIVE_ZERO = re.compile(r"(?<![\w.\-])-0(?![\d.eE])")

class _Cache(dict):
    """Per-process cache of parsers; it travels to workers empty."""

    def __reduce__(self):
        return (_Cache, ())


_STATE = _Cache()


def _decoders() -> tuple[json.JSONDecoder, json.JSONDecoder]:
    # Built lazily: the C scanner cannot be pickled, and this module is
    # shipped to Python workers by value. In both decoders a repeated member
    # name keeps its first position and its last value (plain dict order).
    decoders = _STATE.get("decoders")
    if decoders is None:
        fast = json.JSONDecoder(parse_float=_needs_exact_float, parse_constant=_reject_constant, strict=True)
        exact = json.JSONDecoder(parse_float=_parse_float, parse_int=_parse_int,
                                 parse_constant=_reject_constant, strict=True)
        decoders = _STATE["decoders"] = (fast, exact)
    return decoders


def parse(raw: str) -> tuple[bool, object, bool]:
    """Parse one strict JSON document.

    Returns (ok, value, exact). Most documents take the fast path, whose
    numbers are Python ints and floats; documents with floats that Python
    spells differently, or with -0, are parsed again keeping every number as
    a :class:`JsonNumber` (exact is then True).
    """
    fast, exact = _decoders()
    _STATE["exact"] = False
    try:
        value = fast.decode(raw)
    except json.JSONDecodeError:
        return False, None, False
    except RecursionError:
        return False, None, False
    except ValueError:  # a non-standard constant, or an integer too long for Python's int
        try:
            return True, exact.decode(raw), True
        except ValueError:
            return False, None, False
    if _STATE["exact"] or ("-0" in raw and _NEGATIVE_ZERO.search(raw)):
        return True, exact.decode(raw), True
    return True, value, False


def _storable(text: str) -> str:
    """Escape lone surrogates, which cannot be stored as UTF-8."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return _SURROGATE.sub(lambda m: "\\u%04x" % ord(m.group()), text)


def string_text(value: str) -> str:
    """A string or member name as the archive writes it, in quotes."""
    return _storable(_ENCODE_STRING(value))


def compact(value, exact: bool = True) -> str:
    """Compact JSON text of a value returned by :func:`parse`."""
    if not exact:
        encoder = _STATE.get("encoder")
        if encoder is None:
            encoder = _STATE["encoder"] = json.JSONEncoder(ensure_ascii=False, check_circular=False,
                                                           separators=(",", ":"))
        return _storable(encoder.encode(value))
    return _compact_exact(value)


def _scalar(value) -> str:
    if isinstance(value, str):
        return string_text(value)
    if isinstance(value, JsonNumber):
        return value.text
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, float):
        return double_text(value)
    if isinstance(value, int):
        return str(value)
    return "null"


def _compact_exact(value) -> str:
    """Without recursion, so that nesting cannot exhaust the stack. Tuples on the stack are text to write as it is."""
    out, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, tuple):
            out.append(item[0])
        elif isinstance(item, dict):
            parts = [("{",)]
            for n, (name, member) in enumerate(item.items()):
                parts += [("," * (n > 0) + string_text(name) + ":",), member]
            stack += [("}",), *reversed(parts)]
        elif isinstance(item, list):
            parts = [("[",)]
            for n, element in enumerate(item):
                parts += [(",",), element] if n else [element]
            stack += [("]",), *reversed(parts)]
        else:
            out.append(_scalar(item))
    return "".join(out)


def key_text(value) -> str | None:
    """Text a key field contributes to the group key; None for JSON null."""
    if value is None:
        return None
    if isinstance(value, str):
        return _storable(value)
    if isinstance(value, JsonNumber):
        return value.text
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, float):
        return double_text(value)
    if isinstance(value, int):
        return str(value)
    return ""  # objects and arrays


def json_type(value, present: bool = True) -> str:
    """Type name of a member value, as reported by the key field profile."""
    if not present:
        return "absent"
    if value is None:
        return "null"
    if isinstance(value, str):
        return "empty_string" if value == "" else "string"
    if isinstance(value, JsonNumber):
        return "integer" if value.is_integer else "fraction"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    if isinstance(value, dict):
        return "object"
    return "array"


def array_lines(value, exact: bool) -> tuple[str, int]:
    """Per-element lines of an array root, each preceded by a newline."""
    if isinstance(value, list):
        return "".join("\n" + compact(v, exact) for v in value), len(value)
    return compact(value, exact), 1
