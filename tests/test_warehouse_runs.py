"""Full refresh, incremental refresh and streaming runs give the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hirelake.plans import metrics
from hirelake.plans.incremental import IncrementalWarehouse
from hirelake.plans.model import mart_from_folder
from hirelake.plans.quality import dq_alerts
from hirelake.plans.staging import stage_interviews
from hirelake.plans.warehouse import DERIVED_TABLES, refresh_warehouse
from hirelake.runtime import ensure_checkpoint_dir, fresh_database, fresh_location
from hirelake.schemas import RAW_APPLICATIONS, RAW_INTERVIEWS, RAW_TABLES
from hirelake.sources.raw import read_raw, read_raw_tables
from hirelake.streaming.landing import stream_ats_exports
from hirelake.streaming.warehouse import StreamingWarehouse

CUTOFFS = ["2021-01-01T00:00:00+00:00", "2024-01-01T00:00:00+00:00"]


def _same_bag(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    return a.columns == b.columns and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _as_of(raw, cutoff):
    return {t: df.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp")) for t, df in raw.items()}


@pytest.fixture(scope="module")
def full(spark, smallest):
    database = fresh_database(spark, "full_test")
    counts = refresh_warehouse(read_raw_tables(spark, smallest), database)
    return database, sorted(tuple(r) for r in counts.collect())


def test_refresh_twice_gives_same_tables(spark, smallest, full):
    database, counts = full
    again = refresh_warehouse(read_raw_tables(spark, smallest), database)
    assert sorted(tuple(r) for r in again.collect()) == counts
    raw_rows = {t: read_raw(spark, smallest, t).count() for t in RAW_TABLES}
    assert raw_rows == {t: read_raw(spark, smallest, t).count() for t in RAW_TABLES}


def test_refresh_is_not_stopped_by_leftover_files(spark, smallest, full):
    _, counts = full
    database = fresh_database(spark, "leftover_test")
    home = spark.sql(f"DESCRIBE DATABASE {database}").where("info_name = 'Location'").first()[1]
    spark.range(3).write.parquet(f"{home}/stg_candidates")
    result = refresh_warehouse(read_raw_tables(spark, smallest), database)
    assert sorted(tuple(r) for r in result.collect()) == counts


def test_incremental_runs_take_rows_that_land_late(spark, smallest):
    raw = read_raw_tables(spark, smallest)
    last = raw[RAW_APPLICATIONS].agg(F.max("loaded_at")).first()[0]
    warehouse = IncrementalWarehouse(spark, fresh_location(spark, "late-test"), period="year")
    # First without half of the rows loaded at the very last moment, and without the latest
    # loads of another table; these land before the second run.
    shared = {t: df.withColumn("loaded_at", F.least("loaded_at", F.lit(last))) for t, df in raw.items()}
    shared = {t: df.withColumn("loaded_at", F.when(F.pmod(F.hash(df.columns[0]), F.lit(9)) == 0, F.lit(last))
                               .otherwise(F.col("loaded_at"))) for t, df in shared.items()}
    first = dict(shared)
    first[RAW_APPLICATIONS] = shared[RAW_APPLICATIONS].where((F.col("loaded_at") < F.lit(last)) | (F.col("app_id") % 2 == 0))
    first[RAW_INTERVIEWS] = shared[RAW_INTERVIEWS].where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp"))
    warehouse.refresh(first)
    got = warehouse.refresh(shared)
    want = refresh_warehouse(shared, fresh_database(spark, "late_full_test"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_alert_ids_run_one_to_n_in_check_order(spark, full):
    database, _ = full
    alerts = spark.table(f"{database}.dq_alerts")
    ids = sorted(r.alert_id for r in alerts.select("alert_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    order = ["interview_before_application", "decision_before_application", "duplicate_interview"]
    spans = {r.check_name: (r.lo, r.hi) for r in
             alerts.groupBy("check_name").agg(F.min("alert_id").alias("lo"),
                                               F.max("alert_id").alias("hi")).collect()}
    present = [spans[c] for c in order if c in spans]
    assert all(a[1] < b[0] for a, b in zip(present, present[1:]))


def _broken(raw):
    out = dict(raw)
    out[RAW_INTERVIEWS] = raw[RAW_INTERVIEWS].withColumn(
        "interview_id", F.raise_error(F.lit("unreadable")).cast("bigint"))
    return out


def test_incremental_runs_equal_full_refresh(spark, smallest, full):
    database, counts = full
    raw = read_raw_tables(spark, smallest)
    warehouse = IncrementalWarehouse(spark, fresh_location(spark, "incremental-test"), period="quarter")
    warehouse.refresh(_as_of(raw, CUTOFFS[0]))
    with pytest.raises(Exception):
        warehouse.refresh(_broken(_as_of(raw, CUTOFFS[1])))
    warehouse.refresh(_as_of(raw, CUTOFFS[1]))
    result = warehouse.refresh(raw)
    assert sorted(tuple(r) for r in result.collect()) == counts
    assert sorted(tuple(r) for r in warehouse.refresh(raw).collect()) == counts
    for name in DERIVED_TABLES:
        drop = ("alert_id",) if name == "dq_alerts" else ()
        assert _same_bag(warehouse.table(name), spark.table(f"{database}.{name}"), drop), name


def _write_wave(spark, folder, root, first, pattern):
    second = F.lit("2023-01-01").cast("date")
    most = 0
    for t in RAW_TABLES:
        rows = read_raw(spark, folder, t)
        rows = rows.where(F.to_date("loaded_at") < second) if first \
            else rows.where(F.to_date("loaded_at") >= second)
        rows = rows.withColumn("period", F.date_format("loaded_at", pattern))
        most = max(most, rows.select("period").distinct().count())
        rows.repartition("period").write.mode("append").partitionBy("period").parquet(f"{root}/{t}")
    return most


def test_streaming_warehouse_with_restart_equals_batch(spark, smallest):
    export_root = fresh_location(spark, "stream-test-exports")
    folders = {t: f"{export_root}/{t}" for t in RAW_TABLES}
    outputs = {"cumulative_hires_by_source": metrics.cumulative_hires_by_source}
    warehouse = StreamingWarehouse(spark, fresh_location(spark, "stream-test"),
                                   ["alerts", "mart"], outputs, period="year")
    checkpoint = f"{ensure_checkpoint_dir(spark)}/stream-test-{id(warehouse)}"
    for first in (True, False):
        files = _write_wave(spark, smallest, export_root, first, "yyyy-MM")
        warehouse.run(folders, checkpoint, max(1, math.ceil(files / 2)))
    raw = read_raw_tables(spark, smallest)
    assert _same_bag(warehouse.table("stg_interviews"), stage_interviews(raw[RAW_INTERVIEWS]))
    alerts = warehouse.table("dq_alerts")
    assert _same_bag(alerts, dq_alerts(raw[RAW_INTERVIEWS], raw[RAW_APPLICATIONS]), ("alert_id",))
    assert alerts.where("alert_id <= 0").count() == 0
    assert alerts.select("alert_id").distinct().count() == alerts.count()
    assert _same_bag(warehouse.table("dm_hiring_process"), mart_from_folder(spark, smallest))
    assert _same_bag(warehouse.table("cumulative_hires_by_source"),
                     metrics.cumulative_hires_by_source_job(spark, smallest))


def test_landing_stream_lands_each_file_once(spark, smallest):
    export_root = fresh_location(spark, "landing-test-exports")
    raw_root = fresh_location(spark, "landing-test-raw")
    checkpoint = f"{ensure_checkpoint_dir(spark)}/landing-test-{export_root[-12:]}"
    for first in (True, False):
        _write_wave(spark, smallest, export_root, first, "yyyy-MM-dd")
        counts = stream_ats_exports(spark, export_root, raw_root, checkpoint)
    again = stream_ats_exports(spark, export_root, raw_root, checkpoint)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in counts.collect())
    for t in RAW_TABLES:
        landed = spark.read.parquet(f"{raw_root}/{t}").select(*read_raw(spark, smallest, t).columns)
        assert _same_bag(landed, read_raw(spark, smallest, t)), t
