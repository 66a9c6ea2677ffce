"""Exports in CSV, JSON lines and Parquet land in the raw tables unchanged."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pytest

from hirelake.plans.loading import ingest_ats_export
from hirelake.runtime import fresh_location
from hirelake.schemas import RAW_CANDIDATES, RAW_SCHEMAS, RAW_TABLES
from hirelake.sources import raw
from hirelake.sources.raw import EXPORT_FORMATS, read_export, read_raw, write_export

LOADED = dt.datetime(2024, 5, 1, 3, 4, 5, 123456)

# Made-up candidate rows for the test: NULLs, empty strings, surrounding white
# space, quotes, commas, new lines, other scripts and a decomposed accent.
ODD_CANDIDATES = [
    (1, "Ada", "LinkedIn", dt.date(2020, 1, 1), LOADED),
    (2, "", "", None, LOADED),
    (3, None, None, dt.date(2021, 2, 3), LOADED),
    (4, "  padded\t", "　Referral", dt.date(2022, 3, 4), LOADED),
    (5, 'say "hi", ok', "line\nbreak", dt.date(2023, 4, 5), LOADED),
    (6, "Zoé Ꮎ", "career page", dt.date(2024, 5, 6), LOADED),
    (6, "Zoé Ꮎ", "career page", dt.date(2024, 5, 6), LOADED),
    (None, '""', ",", None, LOADED),
]


@pytest.mark.parametrize("fmt", EXPORT_FORMATS)
def test_made_up_rows_round_trip(spark, fmt):
    rows = spark.createDataFrame(ODD_CANDIDATES, RAW_SCHEMAS[RAW_CANDIDATES])
    export_root = fresh_location(spark, "export-test")
    write_export(rows, f"{export_root}/{RAW_CANDIDATES}", fmt)
    back = read_export(spark, f"{export_root}/{RAW_CANDIDATES}", RAW_CANDIDATES, fmt)
    assert Counter(tuple(r) for r in back.collect()) == Counter(ODD_CANDIDATES)


@pytest.mark.parametrize("fmt", EXPORT_FORMATS)
def test_odd_tables_round_trip(spark, odd, fmt):
    export_root = fresh_location(spark, "export-test")
    for t in RAW_TABLES:
        write_export(read_raw(spark, odd, t), f"{export_root}/{t}", fmt)
    raw_root = fresh_location(spark, "raw-test")
    counts = {r.source_table: r.rows for r in
              ingest_ats_export(spark, export_root, fmt, raw_root).collect()}
    for t in RAW_TABLES:
        source = read_raw(spark, odd, t)
        landed = spark.read.schema(RAW_SCHEMAS[t]).parquet(f"{raw_root}/{t}")
        assert counts[t] == source.count()
        assert landed.exceptAll(source).count() == 0
        assert source.exceptAll(landed).count() == 0


def test_salary_keeps_its_digits(spark):
    schema = RAW_SCHEMAS["raw_applications"]
    rows = [(1, 2, "Junior", None, None, decimal.Decimal("12345.678900000"), LOADED)]
    df = spark.createDataFrame(rows, schema)
    root = fresh_location(spark, "export-test")
    write_export(df, f"{root}/a", "csv")
    assert read_export(spark, f"{root}/a", "raw_applications", "csv").first().expected_salary \
        == decimal.Decimal("12345.678900000")


def test_csv_export_is_written_in_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(raw, "CSV_RECORDS_PER_FILE", 2)
    rows = raw.conform(spark.range(5).coalesce(1).selectExpr(
        "id AS candidate_id", "'two\nlines' AS full_name", "'' AS source",
        "DATE'2024-01-01' AS profile_created_date", "TIMESTAMP'2024-01-02 03:04:05' AS loaded_at"), RAW_CANDIDATES)
    path = f"{fresh_location(spark, 'export-test')}/{RAW_CANDIDATES}"
    write_export(rows, path, "csv")
    back = read_export(spark, path, RAW_CANDIDATES, "csv")
    assert len(back.inputFiles()) == 3
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, rows.collect()))
