"""Jobs with reference SQL compared with DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from eventarc.plans import audits, events

CASES = [
    (audits.client_from_object_name, audits.CLIENT_FROM_OBJECT_NAME_SQL),
    (audits.object_size_check, audits.OBJECT_SIZE_CHECK_SQL),
    (audits.nonconforming_objects, audits.NONCONFORMING_OBJECTS_SQL),
    (audits.client_storage_usage, audits.CLIENT_STORAGE_USAGE_SQL),
    (audits.client_attribution_audit, audits.CLIENT_ATTRIBUTION_AUDIT_SQL),
    (audits.receipt_final_lengths, audits.RECEIPT_FINAL_LENGTHS_SQL),
    (audits.receipt_emission_delay, audits.RECEIPT_EMISSION_DELAY_SQL),
    (audits.route_changes, audits.ROUTE_CHANGES_SQL),
    (audits.double_archived_lines, audits.DOUBLE_ARCHIVED_LINES_SQL),
    (events.offset_gaps, events.OFFSET_GAPS_SQL),
]
TABLES = ["sdk_messages", "bucket_routes", "config_versions", "archive_objects", "receipts"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, settings, request, which, job, sql):
    data = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    expected = con.sql(sql)
    df = job(spark, data, settings)
    assert df.columns == expected.columns
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in expected.fetchall()), key=repr)
    assert got == want
