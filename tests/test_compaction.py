"""Compaction keeps every event; only copies of early emissions go."""

import brute
from eventarc.plans import audits


def units(*lines):
    return len("\n".join(lines).encode("utf-16-le")) // 2


def test_compaction_keeps_every_object_and_event(spark, settings, odd):
    objects = {(r["bucket"], r["object_name"]): r["body"] for r in brute.load(odd, "archive_objects")}
    rows = audits.archive_compaction(spark, odd, settings).collect()
    assert {(r.bucket, r.object_name) for r in rows} == set(objects) and len(rows) == len(objects)
    assert sum(r.removed_lines or 0 for r in rows) > 0
    for r in rows:
        old = objects[(r.bucket, r.object_name)]
        if old is None or not r.removed_lines:
            assert r.body == old
        else:
            assert set(r.body.split("\n")) == set(old.split("\n"))
            assert old.count("\n") - r.body.count("\n") == r.removed_lines
