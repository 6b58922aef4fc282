"""The hold-back emission pass against a record-by-record model of the rule."""

import os
import random
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import brute
from eventarc.functions.partitioning import murmur2
from eventarc.plans import replays
from eventarc.plans.replays import EMISSIONS, _hold_emissions

HOLD = 30_000


def sequential(records, hold):
    """Record by record: a hold starts at the first update and emits the payload so far when it ends."""
    out = []
    by_window = {}
    for key, start, clock, line in records:
        by_window.setdefault((key, start), []).append((clock, line))
    for (key, start), rows in sorted(by_window.items()):
        rows.sort(key=lambda r: r[0])
        held_since, no = None, 0
        for i, (clock, _) in enumerate(rows):
            if held_since is None:
                held_since = clock
            if i == len(rows) - 1 or rows[i + 1][0] >= held_since + hold:
                no += 1
                payload = "\n".join(line for _, line in rows[: i + 1])
                out.append((key, pd.Timestamp(start), no, pd.Timestamp(max(clock, held_since + hold), unit="ms"),
                            i + 1, len(payload.encode("utf-16-be")) // 2, len(payload.encode("utf-8")) + 1))
                held_since = None
    return sorted(out)


def per_clock_frames(records, frame_rows):
    rows = {}
    for key, start, clock, line in records:
        n, u16, u8 = rows.get((key, start, clock), (0, 0, 0))
        rows[(key, start, clock)] = (n + 1, u16 + len(line.encode("utf-16-be")) // 2, u8 + len(line.encode("utf-8")))
    table = pd.DataFrame([(k, pd.Timestamp(s), c, n, u16, u8) for (k, s, c), (n, u16, u8) in sorted(rows.items())],
                         columns=["group_key", "window_start", "clock_ms", "n", "utf16_len", "utf8_bytes"])
    return [table.iloc[i:i + frame_rows] for i in range(0, len(table), frame_rows)]


def vectorized(records, hold, frame_rows):
    frames = list(_hold_emissions(hold)(iter(per_clock_frames(records, frame_rows))))
    got = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=[f.name for f in EMISSIONS.fields])
    return sorted((r.group_key, pd.Timestamp(r.window_start), int(r.emission_no), pd.Timestamp(r.emitted_at),
                   int(r.n_events), int(r.payload_length), int(r.appended_bytes)) for r in got.itertuples())


def random_records(rng, n):
    # Made-up lines; some hold a character outside the BMP and some are empty.
    lines = ["a", "{\"x\":1}", "été", "\U0001f600 smile", "", "long " * 20]
    out = []
    for _ in range(n):
        key = rng.choice(["k1", "k2", "k/3", "über"])
        start = rng.choice([1_700_000_000_000, 1_700_000_030_000])
        # clocks from the window start to past the next hold, with many ties
        clock = start + rng.choice([0, 0, 5, 29_999, 30_000, 30_001, 31_000, rng.randrange(0, 90_000)])
        out.append((key, start, clock, rng.choice(lines)))
    return out


def test_matches_record_by_record_model():
    rng = random.Random(7)
    for trial in range(60):
        records = random_records(rng, rng.randrange(1, 120))
        expected = sequential(records, HOLD)
        for frame_rows in (1, 3, 1000):
            assert vectorized(records, HOLD, frame_rows) == expected, (trial, frame_rows)


def test_ties_never_split_and_hold_chain():
    start = 1_700_000_000_000
    records = [("k", start, start + c, "x") for c in (0, 10, 30_000, 30_000, 59_999, 60_000)]
    got = vectorized(records, HOLD, 2)
    assert [(r[2], r[4]) for r in got] == [(1, 2), (2, 5), (3, 6)]
    assert got[0][3] == pd.Timestamp(start + 30_000, unit="ms")


def test_no_input_no_output():
    assert list(_hold_emissions(HOLD)(iter([]))) == []


def test_keys_hash_as_kafka_hashes_them():
    # Published test values of the Kafka client, as signed numbers.
    for key, value in [(b"21", -973932308), (b"foobar", -790332482), (b"a-little-bit-long-string", -985981536),
                       (b"a-little-bit-longer-string", -1486304829), (b"abc", 479470107)]:
        assert murmur2(key) == value % (1 << 32)


def test_lateness_replay_covers_every_record_for_any_partition_id(spark, settings, small, tmp_path):
    data = str(tmp_path / "tables")
    shutil.copytree(small, data, copy_function=shutil.copyfile)
    os.chmod(data, 0o755)
    messages = pq.read_table(f"{small}/sdk_messages.parquet")
    spread = pc.cast(pc.multiply(messages["partition_id"], pa.scalar(4096, pa.int32())), pa.int32())
    pq.write_table(messages.set_column(messages.schema.get_field_index("partition_id"), "partition_id", spread),
                   f"{data}/sdk_messages.parquet")
    rows = replays.reference_lateness_replay(spark, data, settings, tasks=3).collect()
    valid = {(e["partition_id"] * 4096, e["seq"]): e["group_key"] for e in brute.valid_events(small)}
    assert {(r.partition_id, r.seq): r.group_key for r in rows} == valid and len(rows) == len(valid)
    assert all(r.task == (murmur2(r.group_key.encode("utf-8")) & 0x7FFFFFFF) % 3 for r in rows)
    # Each task's clock only moves forward, and a record is late by the window's end and the grace.
    assert all(r.late_by_task == (r.window_end.timestamp() + 3 <= r.task_stream_time.timestamp()) for r in rows)
