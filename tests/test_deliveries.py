"""Deliveries are loaded once, also when handed in again or after a load that was stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.functions import month_start, utc_date
from hirelake.plans.deliveries import create_raw_layer, load_deliveries, load_log
from hirelake.runtime import fresh_database
from hirelake.schemas import RAW_CANDIDATES
from hirelake.sources.raw import read_raw


def test_every_row_is_loaded_once(spark, odd):
    database = fresh_database(spark, "delivery_test")
    create_raw_layer(spark, database)
    table = f"{database}.{RAW_CANDIDATES}"
    # A row that was in the table before stays.
    spark.sql(f"INSERT INTO {table} (candidate_id) VALUES (-1)")
    raw = read_raw(spark, odd, RAW_CANDIDATES)
    rows = raw.withColumn("delivery", month_start(utc_date("loaded_at")))
    early = rows.where("delivery < '2022-01-01'")
    load_deliveries(early, database, RAW_CANDIDATES)
    with pytest.raises(Exception, match="unreadable"):
        load_deliveries(rows.withColumn("source", F.when(F.col("delivery") < "2025-01-01", F.col("source")).otherwise(
            F.raise_error(F.lit("unreadable")))), database, RAW_CANDIDATES)
    # As if a load had been stopped between writing a delivery and recording it.
    spark.sql(f"INSERT INTO {table} PARTITION (delivery = '2024-03-01') (candidate_id) VALUES (-2)")
    create_raw_layer(spark, database)
    for again in (rows, early, rows):
        load_deliveries(again, database, RAW_CANDIDATES)
    loaded = spark.table(table).drop("delivery")
    before = loaded.where("candidate_id = -1")
    assert before.count() == 1
    others = loaded.where("candidate_id IS NULL OR candidate_id <> -1")
    assert others.exceptAll(raw).count() == raw.exceptAll(others).count() == 0
    want = {(RAW_CANDIDATES, r["delivery"], r["count"]) for r in rows.groupBy("delivery").count().collect()}
    log = [tuple(r) for r in load_log(spark, database).select("source_table", "delivery", "rows").collect()]
    assert set(log) == want and len(log) == len(want)
