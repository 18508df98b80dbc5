"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal

import duckdb
import pytest

from sealwright import jobs

TABLES = ["store_objects", "object_events", "keyring_documents", "manifests"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


@pytest.mark.parametrize("name", sorted(jobs.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = con.sql(jobs.REFERENCE_SQL[name])
    idx = [rel.columns.index(c) for c in cols]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert got == expected
