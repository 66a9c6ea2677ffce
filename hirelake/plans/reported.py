"""How reports on past months grew as late records came in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import month_series, month_start, trim_whitespace, utc_date
from hirelake.operators import running_total
from hirelake.plans.staging import valid_applications, valid_candidates, valid_interviews
from hirelake.schemas import DECLARED_COLUMNS, PASSED, RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS
from hirelake.sources.raw import read_raw_tables


def hires_as_reported(raw: dict[str, DataFrame]) -> DataFrame:
    """Hires of each month as reports made at the end of each load month gave them.

    A hire enters the reports once its application, its candidate and a passed interview are all
    loaded, and never leaves them.  So each hire is worked out once, with the month that
    completes it, and the reports are running totals over those months.
    """
    def first(rows: DataFrame, name: str, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min("loaded_at").alias(name))

    applications = first(valid_applications(raw[RAW_APPLICATIONS]).where("decision_date IS NOT NULL"),
                         "applied", *DECLARED_COLUMNS[RAW_APPLICATIONS])
    candidates = first(valid_candidates(raw[RAW_CANDIDATES]), "known", "candidate_id",
                       trim_whitespace("full_name").alias("full_name"), trim_whitespace("source").alias("source"))
    passes = first(valid_interviews(raw[RAW_INTERVIEWS]).where(F.col("outcome") == PASSED), "passed", "app_id")
    complete = month_start(utc_date(F.greatest("applied", "known", "passed")))
    added = (applications.join(passes, "app_id").join(candidates, "candidate_id")
             .groupBy(month_start("decision_date").alias("hire_month"), complete.alias("load_month"))
             .agg(F.count("*").alias("added")))
    last = reduce(DataFrame.unionAll, [rows.select("loaded_at") for rows in raw.values()]).agg(
        month_start(utc_date(F.max("loaded_at")))).first()[0]
    months = added.groupBy("hire_month").agg(F.min("load_month").alias("first")).select(
        "hire_month", F.explode(month_series("first", F.lit(last).cast("date"))).alias("load_month"))
    reports = running_total(months.join(added, ["hire_month", "load_month"], "left"),
                            ["hire_month"], ["load_month"], "added", "hires")
    return reports.select("hire_month", "load_month", "hires",
                          (F.col("hires") / F.max("hires").over(Window.partitionBy("hire_month"))).alias("reported_share"))


def hires_as_reported_job(spark: SparkSession, folder: str) -> DataFrame:
    return hires_as_reported(read_raw_tables(spark, folder))
