"""The mart as of past loads, the change audit, the Parquet export and the views."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hirelake.plans import metrics
from hirelake.plans.model import (
    MART_COLUMNS,
    dm_hiring_process,
    dm_hiring_process_as_loaded,
    mart_changes_between_loads,
    mart_from_folder,
)
from hirelake.plans.warehouse import (
    export_hiring_mart,
    publish_metric_views,
    read_hiring_mart_export,
)
from hirelake.runtime import fresh_database, fresh_location
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS
from hirelake.sources.catalog import replace_table
from hirelake.sources.raw import read_raw_tables


def _raws(spark, folder):
    raw = read_raw_tables(spark, folder)
    return raw[RAW_CANDIDATES], raw[RAW_APPLICATIONS], raw[RAW_INTERVIEWS]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_as_loaded_edges(spark, odd):
    raws = _raws(spark, odd)
    last = max(r.agg(F.max("loaded_at")).first()[0] for r in raws)
    first = min(r.agg(F.min("loaded_at")).first()[0] for r in raws)
    assert _bag(dm_hiring_process_as_loaded(*raws, last)) == _bag(dm_hiring_process(*raws))
    assert dm_hiring_process_as_loaded(*raws, first.replace(year=first.year - 1)).count() == 0


def test_changes_between_loads_match_brute_force(spark, odd):
    raws = _raws(spark, odd)
    t1, t2 = "2022-01-01T00:00:00+00:00", "2024-06-01T00:00:00+00:00"
    m1 = _bag(dm_hiring_process_as_loaded(*raws, t1))
    m2 = _bag(dm_hiring_process_as_loaded(*raws, t2))
    expected = Counter({("added",) + k: v for k, v in (m2 - m1).items()})
    expected.update({("removed",) + k: v for k, v in (m1 - m2).items()})
    changes = mart_changes_between_loads(*raws, t1, t2)
    assert changes.columns == ["change"] + MART_COLUMNS
    assert _bag(changes) == expected
    assert mart_changes_between_loads(*raws, t1, t1).count() == 0


def test_export_reads_back_as_the_mart(spark, odd):
    mart = mart_from_folder(spark, odd)
    folder = fresh_location(spark, "export-test")
    export_hiring_mart(mart, folder)
    counts = export_hiring_mart(mart, folder)
    back = read_hiring_mart_export(spark, folder, mart.schema)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in mart.schema]
    assert _bag(back) == _bag(mart)
    per_month = Counter({r.applied_month: r.rows for r in counts.collect()})
    expected = Counter({r.m: r.n for r in mart.groupBy(F.trunc("applied_date", "MM").alias("m"))
                        .agg(F.count(F.lit(1)).alias("n")).collect()})
    assert per_month == expected


def test_smaller_export_replaces_the_larger_one(spark, odd):
    mart = mart_from_folder(spark, odd)
    folder = fresh_location(spark, "export-test")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        export_hiring_mart(mart, folder)
        recent = mart.where("applied_date >= '2024-01-01'")
        export_hiring_mart(recent, folder)
        assert _bag(read_hiring_mart_export(spark, folder, mart.schema)) == _bag(recent)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_views_equal_the_metric_jobs(spark, smallest):
    database = fresh_database(spark, "views_test")
    mart = replace_table(mart_from_folder(spark, smallest), f"{database}.dm_hiring_process")
    publish_metric_views(spark, database)
    active = spark.table(f"{database}.monthly_active_applications")
    hires = spark.table(f"{database}.cumulative_hires_by_source")
    assert _bag(active) == _bag(metrics.monthly_active_applications(mart))
    assert _bag(hires) == _bag(metrics.cumulative_hires_by_source(mart))
