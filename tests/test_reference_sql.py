"""Every job with a reference SQL statement returns the rows DuckDB computes.

The statements live beside the jobs (``hirelake/plans/sql``) and are run in
DuckDB over the raw Parquet tables, registered as views under their names.
Rows are compared as multisets, with floating values rounded.
"""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from hirelake.plans import current, quality
from hirelake.plans import sql as reference_sql
from hirelake.runtime import fresh_location
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_TABLES
from hirelake.sources.raw import read_raw


def _current_job(table):
    def job(spark, folder):
        # Merge the table in two batches, the second one twice: idempotent merges.
        store = fresh_location(spark, f"current-{table}")
        rows = read_raw(spark, folder, table)
        cut = F.lit("2023-01-01T00:00:00+00:00").cast("timestamp")
        current.merge_batch(store, rows.where(F.col("loaded_at") <= cut), table)
        current.merge_batch(store, rows.where(F.col("loaded_at") > cut), table)
        return current.merge_batch(store, rows.where(F.col("loaded_at") > cut), table)
    return job


JOBS = {
    "repeated_raw_keys": quality.repeated_raw_keys_job,
    "raw_category_values": quality.raw_category_values_job,
    "load_volume_by_day": quality.load_volume_by_day_job,
    "late_arrivals": quality.late_arrivals_job,
    "current_candidates": _current_job(RAW_CANDIDATES),
    "current_applications": _current_job(RAW_APPLICATIONS),
}


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=key)


def _duckdb(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)


@pytest.mark.parametrize("which", ["smallest", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    result = JOBS[name](spark, folder)
    expected = _duckdb(folder).sql(reference_sql.statement(name))
    assert result.columns == expected.columns
    assert _bag(result.collect()) == _bag(expected.fetchall())
