"""Brute-force, single-process versions of the archive's rules, for tests.

Written straight from the rules with plain Python loops over the Parquet
rows, independent of the Spark jobs: records are de-duplicated by
(partition_id, seq), validated, keyed, windowed, batched and clocked one by
one.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
KEYS = ("u1", "a2", "event_name")


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(data_dir: str) -> list[dict]:
    seen = {}
    for row in load(data_dir, "sdk_messages"):
        seen.setdefault((row["partition_id"], row["seq"]), row)
    return list(seen.values())


class Num:
    def __init__(self, text, integer):
        self.text, self.integer = text, integer


def java_double(x: float) -> str:
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    r = repr(x)
    mant, _, exp = r.partition("e")
    exp = int(exp) if exp else 0
    neg = mant.startswith("-")
    mant = mant.lstrip("-")
    whole, _, frac = mant.partition(".")
    digits = (whole + frac).lstrip("0")
    point = len(whole) + exp  # decimal point position relative to the digit string start of whole+frac
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    point -= lead_zeros
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
    else:
        text = digits[0] + "." + (digits[1:] or "0") + "E" + str(point - 1)
    return ("-" if neg else "") + text


def parse(raw):
    def bad(_):
        raise ValueError("constant")

    return json.loads(raw, parse_int=lambda s: Num(s, True), parse_float=lambda s: Num(java_double(float(s)), False),
                      parse_constant=bad, object_pairs_hook=lambda pairs: dict(pairs))


def compact(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, Num):
        return v.text
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    return {True: "true", False: "false", None: "null"}[v]


def key_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, Num):
        return v.text
    if v is True or v is False:
        return "true" if v else "false"
    return ""


def classify(row):
    """(reason, doc) with reason None for a valid record."""
    raw = row["raw"]
    if raw is None:
        return "null_value", None
    try:
        doc = parse(raw)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", doc
    for k in KEYS:
        if doc.get(k) is None:
            return "missing_field", doc
    return None, doc


def ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=UTC).timestamp() * 1000) if t.tzinfo is None else int(t.timestamp() * 1000)


def from_ms(m: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(m / 1000, UTC).replace(tzinfo=None)


def valid_events(data_dir: str) -> list[dict]:
    out = []
    for row in records(data_dir):
        reason, doc = classify(row)
        if reason is None:
            texts = [key_text(doc[k]) for k in KEYS]
            start = ms(row["ts"]) // 30000 * 30000
            out.append(dict(partition_id=row["partition_id"], seq=row["seq"], ts=from_ms(ms(row["ts"])),
                            client=texts[0], app=texts[1], event_name=texts[2], group_key="_".join(texts),
                            line=compact(doc), window_start=from_ms(start), window_end=from_ms(start + 30000)))
    return out


def late_flags(events: list[dict], grace_ms: int = 3000) -> dict:
    """(partition_id, seq) -> (stream_time, late, kept_by_grace)."""
    out = {}
    by_part = defaultdict(list)
    for e in events:
        by_part[e["partition_id"]].append(e)
    for part, evs in by_part.items():
        clock = None
        for e in sorted(evs, key=lambda e: e["seq"]):
            t = ms(e["ts"])
            clock = t if clock is None else max(clock, t)
            end = ms(e["window_end"])
            late = end + grace_ms <= clock
            out[(part, e["seq"])] = (from_ms(clock), late, (not late) and end <= clock)
    return out


def batches(events: list[dict]) -> dict:
    """(group_key, window_start) -> dict(n_events, payload, window_end)."""
    groups = defaultdict(list)
    for e in events:
        groups[(e["group_key"], e["window_start"])].append(e)
    out = {}
    for key, evs in groups.items():
        evs.sort(key=lambda e: (e["partition_id"], e["seq"]))
        out[key] = dict(n_events=len(evs), payload="\n".join(e["line"] for e in evs),
                        window_end=evs[0]["window_end"], first_ts=min(e["ts"] for e in evs),
                        last_ts=max(e["ts"] for e in evs))
    return out


def stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%d_%H%M%S")


def floor_to(t: dt.datetime, seconds: int) -> dt.datetime:
    return from_ms(ms(t) // (seconds * 1000) * (seconds * 1000))


def client_of(name: str):
    parts = name.split("/", 2)
    if len(parts) < 3:
        return None
    rest = parts[2].split(".", 2)
    if len(rest) < 3:
        return None
    tail = rest[2]
    if tail and set(tail) == {"_"}:
        return None
    return tail.split("_", 1)[0]


def latest_settings(data_dir: str) -> dict:
    return max(load(data_dir, "config_versions"), key=lambda v: v["version"])


def routes(data_dir: str) -> dict:
    return {r["client"]: r["bucket"] for r in load(data_dir, "bucket_routes")}


def object_name(folder: str, group_key: str, window_start: dt.datetime, slot_seconds: int = 300) -> str:
    slot = floor_to(window_start, slot_seconds)
    return f"{folder}/{slot.strftime('%Y%m%d')}/rawlog.{stamp(slot)}.{group_key.replace('/', '-')}.w0"


def bucket_for(route_map: dict, client):
    return route_map.get(client, route_map.get("default"))
