"""Decoding rules of event values, without Spark."""

import pytest

from eventarc.functions import jsontext
from eventarc.functions.decode import _decode_one

KEYS = ("u1", "a2", "event_name")


def decode(raw):
    return _decode_one(raw, KEYS, True, True)


@pytest.mark.parametrize("raw, key", [
    ('{"u1":"c","a2":"a","event_name":"e"}', "c_a_e"),
    ('{"u1":"","a2":"a","event_name":"e"}', "_a_e"),
    ('{"u1":"null","a2":7,"event_name":false}', "null_7_false"),
    ('{"u1":1.50,"a2":1e3,"event_name":1.0}', "1.5_1000.0_1.0"),
    ('{"u1":{"b":1},"a2":[],"event_name":"{x}"}', "__{x}"),
    ('{"u1":"x","u1":"c","a2":"a","event_name":"e"}', "c_a_e"),
    ('{"u1":"a_b","a2":"c","event_name":"d"}', "a_b_c_d"),
    ('{"u1":"a","a2":"b_c","event_name":"d"}', "a_b_c_d"),
    ('  {"u1":"caf\\u00e9 ","a2":"a","event_name":"\\ud83d\\ude00"}\n', "café _a_😀"),
])
def test_group_key_text(raw, key):
    out = decode(raw)
    assert out[0] is None
    assert "_".join(out[3:6]) == key


@pytest.mark.parametrize("raw, reason, missing", [
    ('{"u1":null,"a2":"a","event_name":"e"}', "missing_field", "u1"),
    ('{"U1":"c","a2":"a","event_name":"e"}', "missing_field", "u1"),
    ('{"u1":"c","event_name":"e"}', "missing_field", "a2"),
    ('[{"u1":"c","a2":"a","event_name":"e"}]', "not_object", None),
    ('"just text"', "not_object", None),
    ("{'u1':'c','a2':'a','event_name':'e'}", "malformed", None),
    ('{"u1":', "malformed", None),
    ("", "malformed", None),
    ('{"u1":"c","a2":"a","event_name":"e"} trailing', "malformed", None),
    ('{"u1":NaN,"a2":"a","event_name":"e"}', "malformed", None),
    (None, "null_value", None),
])
def test_reject_reasons(raw, reason, missing):
    out = decode(raw)
    assert out[0] == reason
    assert out[1] == missing


def test_key_field_types():
    out = decode('{"u1":"","a2":12,"event_name":2.5e1,"x":1}')
    assert out[6:9] == ("empty_string", "integer", "fraction")
    out = decode('{"u1":true,"a2":{},"event_name":[1]}')
    assert out[6:9] == ("boolean", "object", "array")
    out = decode('{"u1":null,"event_name":"x"}')
    assert out[6:9] == ("null", "absent", "string")


@pytest.mark.parametrize("raw, line", [
    ('{"z": 1, "a": 1.50}', '{"z":1,"a":1.5}'),
    ('{"a": 1, "b": 2, "a": 3}', '{"a":3,"b":2}'),
    ('{"n": -0, "m": 3.25e-1, "big": 1e7, "tiny": 1e-4, "i": 123456789012345678901234567890}',
     '{"n":-0,"m":0.325,"big":1.0E7,"tiny":1.0E-4,"i":123456789012345678901234567890}'),
    ('{"s": "tab\\there \\"q\\" back\\\\slash \\u00e9 \\ud83d\\ude00 \\/"}',
     '{"s":"tab\\there \\"q\\" back\\\\slash é 😀 /"}'),
    ('[1, "s", null, true]', '[1,"s",null,true]'),
])
def test_compact_line(raw, line):
    ok, doc, exact = jsontext.parse(raw)
    assert ok
    assert jsontext.compact(doc, exact) == line
    again_ok, again, again_exact = jsontext.parse(line)
    assert jsontext.compact(again, again_exact) == line


@pytest.mark.parametrize("raw, text, n", [
    ('[{"z": 1}, "s", null]', '\n{"z":1}\n"s"\nnull', 3),
    ("[]", "", 0),
    ('{"a": 1}', '{"a":1}', 1),
])
def test_array_lines(raw, text, n):
    ok, doc, exact = jsontext.parse(raw)
    assert jsontext.array_lines(doc, exact) == (text, n)


@pytest.mark.parametrize("value, text", [
    (1.5, "1.5"), (1000.0, "1000.0"), (0.001, "0.001"), (1e7, "1.0E7"), (12345678.0, "1.2345678E7"),
    (1e-4, "1.0E-4"), (-2.5e-5, "-2.5E-5"), (0.0, "0.0"), (1e23, "1.0E23"), (9999999.0, "9999999.0"),
])
def test_double_text(value, text):
    assert jsontext.double_text(value) == text
