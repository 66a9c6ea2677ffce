"""Reports over the hiring mart and the facts.

Counts of distinct applications per month are the heavy part.  The open periods
of each application are first cut so that none overlap, then equal periods are
counted, and only these counts are spread over the months they span.  So no row is
made for each application and month, and a placeholder application with very many
rows costs one row per month in which it was applied for.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import current_utc_date, days_between, month_label, month_start
from hirelake.operators import explode_active_months
from hirelake.plans.model import (
    dim_roles,
    fact_applications,
    fact_interviews,
    mart_from_folder,
)
from hirelake.plans.staging import stage_applications, stage_candidates, stage_interviews
from hirelake.schemas import NO_SHOW, PASSED, RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS
from hirelake.sources.raw import read_raw


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The report date: the given one, or today's UTC date when None."""
    if as_of is None:
        return current_utc_date()
    return F.lit(str(as_of)).cast("date")


def _active_rows(mart: DataFrame, as_of, keep: list[str]) -> DataFrame:
    end = F.coalesce(F.col("decision_date"), as_of_date(as_of))
    return explode_active_months(mart.where(F.col("applied_date").isNotNull()),
                                 "applied_date", end, keep)


def _active_counts(mart: DataFrame, as_of, counted: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """``out``: the distinct values of ``counted`` that are open in each month, for each value of ``by``."""
    end = F.coalesce(F.col("decision_date"), as_of_date(as_of))
    periods = (mart.where(F.col("applied_date").isNotNull())
               .groupBy(counted, *by, month_start("applied_date").alias("first_month"))
               .agg(F.max(month_start(end)).alias("last_month")))
    earlier = (Window.partitionBy(counted, *by).orderBy("first_month")
               .rowsBetween(Window.unboundedPreceding, -1))
    # A period starts no sooner than the month after all earlier ones of the same value.
    apart = periods.withColumn("first_month", F.greatest(
        "first_month", F.add_months(F.max("last_month").over(earlier), 1)))
    counts = (apart.where(F.col("first_month") <= F.col("last_month"))
              .groupBy(*by, "first_month", "last_month").agg(F.count(counted).alias(out)))
    return (explode_active_months(counts, "first_month", F.col("last_month"), [*by, out])
            .groupBy("active_month", *by).agg(F.sum(out).alias(out)))


def monthly_active_applications(mart: DataFrame, as_of=None) -> DataFrame:
    """Distinct applications open in each month, applied month to decision month or as_of."""
    return (_active_counts(mart, as_of, "app_id", "active_applications")
            .select("active_month", month_label("active_month").alias("month_label"),
                    "active_applications")
            .orderBy("active_month"))


def approx_monthly_active_applications(mart: DataFrame, as_of=None,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct open applications per month (HyperLogLog++, ``rsd`` error)."""
    active = _active_rows(mart, as_of, ["app_id"])
    return (active.groupBy("active_month")
            .agg(F.approx_count_distinct("app_id", rsd).cast("double")
                 .alias("active_applications_est"))
            .select("active_month", month_label("active_month").alias("month_label"),
                    "active_applications_est")
            .orderBy("active_month"))


def monthly_active_candidates(mart: DataFrame, as_of=None) -> DataFrame:
    """Distinct candidates with at least one application open in each month."""
    return (_active_counts(mart, as_of, "candidate_id", "active_candidates")
            .select("active_month", month_label("active_month").alias("month_label"),
                    "active_candidates")
            .orderBy("active_month"))


def active_applications_by_role(mart: DataFrame, as_of=None) -> DataFrame:
    """Distinct open applications per month and role level."""
    return (_active_counts(mart, as_of, "app_id", "active_applications", ["role_level"])
            .orderBy("active_month", "role_level"))


def hires(mart: DataFrame) -> DataFrame:
    """Mart rows that are hires: decided, with at least one passed interview."""
    return mart.where(F.col("decision_date").isNotNull() & (F.col("passed_interview_count") > 0))


# The hires metric, defined once for the reports here and for the stored views.
MONTHLY_HIRES_BY_SOURCE_SQL = """
SELECT candidate_source AS source, trunc(decision_date, 'MM') AS hire_month, count(*) AS hires_this_month
FROM {mart}
WHERE decision_date IS NOT NULL AND passed_interview_count > 0
GROUP BY ALL
"""
CUMULATIVE_HIRES_BY_SOURCE_SQL = """
SELECT source, hire_month, date_format(hire_month, 'yyyy-MM') AS month_label, hires_this_month,
       sum(hires_this_month) OVER (
           PARTITION BY source ORDER BY hire_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS cumulative_hires
FROM {monthly_hires}
ORDER BY source NULLS FIRST, hire_month
"""


def monthly_hires_by_source(mart: DataFrame) -> DataFrame:
    """Hire rows per source and decision month; absent pairs have no row."""
    return mart.sparkSession.sql(MONTHLY_HIRES_BY_SOURCE_SQL, mart=mart)


def cumulative_hires_by_source(mart: DataFrame) -> DataFrame:
    """Monthly hires per source with a month label and the source's running total."""
    return mart.sparkSession.sql(CUMULATIVE_HIRES_BY_SOURCE_SQL, monthly_hires=monthly_hires_by_source(mart))


def monthly_hires_by_role(mart: DataFrame) -> DataFrame:
    """Hire rows per role level and decision month, in seniority order."""
    roles = dim_roles(mart.sparkSession)
    counts = (hires(mart)
              .groupBy("role_level", month_start("decision_date").alias("hire_month"))
              .agg(F.count(F.lit(1)).alias("hires_this_month")))
    return (counts.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "hire_month", "hires_this_month")
            .orderBy("level_order", "hire_month"))


def hire_rate_by_source(mart: DataFrame) -> DataFrame:
    """Per source: decided mart rows, hires among them and the hire share."""
    decided = mart.where(F.col("decision_date").isNotNull())
    return (decided.groupBy(F.col("candidate_source").alias("source"))
            .agg(F.count(F.lit(1)).alias("closed_applications"),
                 F.count_if(F.col("passed_interview_count") > 0).alias("hires"))
            .withColumn("hire_rate", F.col("hires").cast("double")
                        / F.col("closed_applications").cast("double")))


def source_quality_by_month(mart: DataFrame) -> DataFrame:
    """Per source and application month: mart rows and the share with a pass.

    Shows whether a sourcing channel's quality drifts over time; rows without an
    applied date are left out.
    """
    dated = mart.where(F.col("applied_date").isNotNull())
    return (dated.groupBy(F.col("candidate_source").alias("source"),
                          month_start("applied_date").alias("applied_month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("passed_interview_count") > 0).alias("passed_applications"))
            .withColumn("pass_rate", F.col("passed_applications").cast("double")
                        / F.col("applications").cast("double")))


def hiring_funnel_by_role(mart: DataFrame, stg_interviews: DataFrame) -> DataFrame:
    """Per role level and application month: how far applications got.

    ``applications`` counts distinct mart applications applied that month,
    ``interviewed`` those with at least one staged interview, ``passed`` those
    with a staged pass, and ``hired`` those with a mart row that is a hire
    (decided, with a pass).  Rows without an applied date are left out.  The
    interview side is one aggregate row per application, so a hot application
    adds one row, not its interviews.
    """
    apps = (mart.where(F.col("applied_date").isNotNull())
            .groupBy("app_id", "role_level", month_start("applied_date").alias("applied_month"))
            .agg(F.bool_or(F.col("decision_date").isNotNull()
                           & (F.col("passed_interview_count") > 0)).alias("_hired")))
    interviews = stg_interviews.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.bool_or(F.col("outcome") == PASSED).alias("_passed"))
    joined = apps.join(interviews, "app_id", "left")
    counts = joined.groupBy("role_level", "applied_month").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("_passed").isNotNull()).alias("interviewed"),
        F.count_if(F.coalesce(F.col("_passed"), F.lit(False))).alias("passed"),
        F.count_if(F.col("_hired")).alias("hired"))
    return (counts.join(F.broadcast(dim_roles(mart.sparkSession)), "role_level", "inner")
            .select("role_level", "level_order", "applied_month",
                    month_label("applied_month").alias("month_label"),
                    "applications", "interviewed", "passed", "hired")
            .orderBy("level_order", "applied_month"))


def monthly_applications_by_source(mart: DataFrame) -> DataFrame:
    """Mart rows and distinct candidates per source and application month."""
    return (mart.groupBy(F.col("candidate_source").alias("source"),
                         month_start("applied_date").alias("applied_month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_distinct("candidate_id").alias("distinct_candidates"))
            .orderBy(F.col("source").asc_nulls_first(), F.col("applied_month").asc_nulls_first()))


def interview_outcomes_by_month(fact_interviews_df: DataFrame) -> DataFrame:
    """Interview fact rows and distinct applications per month and outcome."""
    return (fact_interviews_df
            .groupBy(month_start("interview_date").alias("interview_month"), "outcome")
            .agg(F.count(F.lit(1)).alias("interviews"),
                 F.count_distinct("app_id").alias("applications")))


def interview_load_by_week(fact_interviews_df: DataFrame) -> DataFrame:
    """Interviews held per ISO week and outcome, with the week's no-show share.

    Weeks start on Monday; ``iso_year`` is the year of the week's Thursday, so
    the days around New Year fall in the ISO year their week belongs to. The
    week totals come from a window over the aggregated rows (at most one row
    per outcome in a week), never over the interviews themselves.
    """
    week = F.date_trunc("week", "interview_date").cast("date")
    by_outcome = (fact_interviews_df
                  .where(F.col("interview_date").isNotNull())
                  .groupBy(week.alias("interview_week"), "outcome")
                  .agg(F.count(F.lit(1)).alias("interviews"),
                       F.count_distinct("app_id").alias("applications")))
    in_week = Window.partitionBy("interview_week")
    no_shows = F.sum(F.when(F.col("outcome") == NO_SHOW, F.col("interviews"))
                     .otherwise(F.lit(0))).over(in_week)
    return by_outcome.select(
        "interview_week",
        F.year(F.date_add("interview_week", 3)).alias("iso_year"),
        F.weekofyear("interview_week").alias("iso_week"),
        "outcome", "interviews", "applications",
        (no_shows / F.sum("interviews").over(in_week)).cast("double").alias("no_show_share"))


def _day_stats(closed: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("closed_applications"),
            F.avg("days_to_decision").cast("double").alias("avg_days"),
            F.min("days_to_decision").alias("min_days"),
            F.max("days_to_decision").alias("max_days")]


def time_to_decision_by_role(facts: DataFrame) -> DataFrame:
    """Closed applications and their days to decision per role, in seniority order."""
    roles = dim_roles(facts.sparkSession)
    closed = facts.where(F.col("decision_date").isNotNull())
    stats = closed.groupBy("role_level").agg(*_day_stats(closed))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "closed_applications",
                    "avg_days", "min_days", "max_days")
            .orderBy("level_order"))


def time_to_decision_by_role_month(facts: DataFrame) -> DataFrame:
    """Closed applications and days to decision per role and decision month."""
    roles = dim_roles(facts.sparkSession)
    closed = facts.where(F.col("decision_date").isNotNull())
    stats = closed.groupBy("role_level", month_start("decision_date").alias("decision_month")) \
        .agg(*_day_stats(closed))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "decision_month", "closed_applications",
                    "avg_days", "min_days", "max_days")
            .orderBy("level_order", "decision_month"))


def open_application_aging(facts: DataFrame, as_of=None) -> DataFrame:
    """Per role: open applications and their least, mean and greatest age at as_of."""
    roles = dim_roles(facts.sparkSession)
    open_rows = facts.where((F.col("pipeline_status") == "Active")
                            & F.col("applied_date").isNotNull()) \
        .withColumn("age_days", days_between(as_of_date(as_of), F.col("applied_date")))
    stats = open_rows.groupBy("role_level").agg(
        F.count(F.lit(1)).alias("open_applications"),
        F.count_distinct("app_id").alias("distinct_open"),
        F.min("age_days").alias("min_age_days"),
        F.avg("age_days").cast("double").alias("avg_age_days"),
        F.max("age_days").alias("max_age_days"))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "open_applications", "distinct_open",
                    "min_age_days", "avg_age_days", "max_age_days")
            .orderBy("level_order"))


def expected_salary_by_role(mart: DataFrame) -> DataFrame:
    """Per role: mart rows, rows stating a salary, and least, greatest and mean salary."""
    roles = dim_roles(mart.sparkSession)
    stats = mart.groupBy("role_level").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count("expected_salary").alias("with_salary"),
        F.min("expected_salary").alias("min_salary"),
        F.max("expected_salary").alias("max_salary"),
        F.avg(F.col("expected_salary").cast("double")).alias("avg_salary"))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "applications", "with_salary",
                    "min_salary", "max_salary", "avg_salary")
            .orderBy("level_order"))


# Rank accuracy of the percentile sketches: rank error at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_expected_salary_quantiles_by_role(mart: DataFrame) -> DataFrame:
    """Median and 90th percentile salary per role from a mergeable quantile sketch."""
    roles = dim_roles(mart.sparkSession)
    stated = mart.where(F.col("expected_salary").isNotNull())
    stats = stated.groupBy("role_level").agg(
        F.count(F.lit(1)).alias("with_salary"),
        F.percentile_approx("expected_salary", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "with_salary",
                    F.col("_q")[0].cast("decimal(38,9)").alias("p50_salary"),
                    F.col("_q")[1].cast("decimal(38,9)").alias("p90_salary"))
            .orderBy("level_order"))


def approx_decision_days_by_role(facts: DataFrame) -> DataFrame:
    """Median and 90th percentile days to decision per role, closed applications."""
    roles = dim_roles(facts.sparkSession)
    closed = facts.where(F.col("decision_date").isNotNull()
                         & F.col("days_to_decision").isNotNull())
    stats = closed.groupBy("role_level").agg(
        F.count(F.lit(1)).alias("closed_applications"),
        F.percentile_approx("days_to_decision", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q"))
    return (stats.join(F.broadcast(roles), "role_level", "inner")
            .select("role_level", "level_order", "closed_applications",
                    F.col("_q")[0].cast("long").alias("p50_days"),
                    F.col("_q")[1].cast("long").alias("p90_days"))
            .orderBy("level_order"))


def approx_distinct_candidates_by_source(stg_candidates: DataFrame,
                                         rsd: float = 0.01) -> DataFrame:
    """Estimated distinct candidate ids per staged source (HyperLogLog++)."""
    return (stg_candidates.groupBy("source")
            .agg(F.approx_count_distinct("candidate_id", rsd).cast("double")
                 .alias("candidates_est")))


def top_candidates_by_applications(stg_applications: DataFrame, k: int = 20) -> DataFrame:
    """Candidates ranked by staged application rows; ties at rank k all stay.

    Counting is a partial aggregation.  The rank needs every candidate's count,
    but ranks above k are pruned per count value first: counts are grouped
    (one row per distinct count, a small table), ranked there, and only the
    candidates whose count ranks within k are kept.
    """
    per_cand = stg_applications.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("app_id").alias("distinct_applications"))
    # Candidates per distinct count: at most as many rows as distinct counts.
    by_count = per_cand.groupBy("applications").agg(F.count(F.lit(1)).alias("_cands"))
    w = Window.orderBy(F.col("applications").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = by_count.withColumn(
        "rank", (F.coalesce(F.sum("_cands").over(w), F.lit(0)) + 1).cast("long")) \
        .where(F.col("rank") <= k).select("applications", "rank")
    return (per_cand.join(F.broadcast(ranked), "applications", "inner")
            .select("candidate_id", "applications", "distinct_applications", "rank")
            .orderBy("rank", "candidate_id"))


def monthly_active_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_applications(mart_from_folder(spark, folder))


def approx_monthly_active_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_applications(mart_from_folder(spark, folder))


def monthly_active_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_candidates(mart_from_folder(spark, folder))


def active_applications_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_applications_by_role(mart_from_folder(spark, folder))


def monthly_hires_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hires_by_source(mart_from_folder(spark, folder))


def cumulative_hires_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_hires_by_source(mart_from_folder(spark, folder))


def monthly_hires_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_hires_by_role(mart_from_folder(spark, folder))


def hire_rate_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return hire_rate_by_source(mart_from_folder(spark, folder))


def source_quality_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_quality_by_month(mart_from_folder(spark, folder))


def hiring_funnel_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return hiring_funnel_by_role(mart_from_folder(spark, folder),
                                 stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)))


def monthly_applications_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_applications_by_source(mart_from_folder(spark, folder))


def expected_salary_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return expected_salary_by_role(mart_from_folder(spark, folder))


def approx_expected_salary_quantiles_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_expected_salary_quantiles_by_role(mart_from_folder(spark, folder))


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return fact_applications(stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)))


def time_to_decision_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_to_decision_by_role(_facts(spark, folder))


def time_to_decision_by_role_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_to_decision_by_role_month(_facts(spark, folder))


def open_application_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    return open_application_aging(_facts(spark, folder))


def approx_decision_days_by_role_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_decision_days_by_role(_facts(spark, folder))


def approx_distinct_candidates_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_candidates_by_source(
        stage_candidates(read_raw(spark, folder, RAW_CANDIDATES)))


def top_candidates_by_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_candidates_by_applications(
        stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)))


def interview_load_by_week_job(spark: SparkSession, folder: str) -> DataFrame:
    return interview_load_by_week(
        fact_interviews(stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)),
                        stage_applications(read_raw(spark, folder, RAW_APPLICATIONS))))


def interview_outcomes_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return interview_outcomes_by_month(
        fact_interviews(stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)),
                        stage_applications(read_raw(spark, folder, RAW_APPLICATIONS))))
