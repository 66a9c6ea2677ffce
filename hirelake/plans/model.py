"""Star schema and the per-application hiring mart.

The mart pairs each application with its candidate and counts passed
interviews.  Its plan aggregates before it joins: application rows collapse to
distinct versions, candidate rows to distinct (id, name, source), passes to one
count per application, and only then are the three joined.  No aggregation
follows the candidate join, so adaptive execution may split the pooled
placeholder candidate's partition freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import days_between
from hirelake.operators import repeat_rows
from hirelake.schemas import (
    PASSED,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    ROLE_LEVELS,
)
from hirelake.sources.raw import read_raw, read_raw_tables
from hirelake.plans.staging import stage_applications, stage_candidates, stage_interviews

MART_COLUMNS = [
    "app_id", "candidate_id", "candidate_name", "candidate_source", "role_level",
    "applied_date", "decision_date", "pipeline_status", "days_to_decision",
    "expected_salary", "passed_interview_count",
]
FACT_APPLICATION_COLUMNS = [
    "app_id", "candidate_id", "role_level", "applied_date", "decision_date",
    "expected_salary", "days_to_decision", "pipeline_status",
]


def dim_candidates(stg_candidates: DataFrame) -> DataFrame:
    """The staged candidates, unchanged: no deduplication, no surrogate key."""
    return stg_candidates.select("candidate_id", "full_name", "source", "profile_created_date")


def dim_roles(spark: SparkSession) -> DataFrame:
    """The three accepted role levels with their seniority order."""
    return spark.createDataFrame(ROLE_LEVELS, "role_level string, level_order bigint")


def with_decision(applications: DataFrame) -> DataFrame:
    """Add what follows from the two dates: signed days to decision and Active/Closed status."""
    status = F.when(F.col("decision_date").isNull(), F.lit("Active")).otherwise(F.lit("Closed"))
    return applications.withColumns({
        "days_to_decision": days_between("decision_date", "applied_date"), "pipeline_status": status})


def fact_applications(stg_applications: DataFrame) -> DataFrame:
    """Staged applications plus signed days to decision and Active/Closed status."""
    return with_decision(stg_applications).select(*FACT_APPLICATION_COLUMNS)


def fact_interviews(stg_interviews: DataFrame, stg_applications: DataFrame) -> DataFrame:
    """Staged interviews with their application's candidate and applied date.

    An interview pairs with every staged row of its application, so an
    application staged twice doubles its interviews; interviews of unstaged
    applications leave.  The pooled placeholder application is a hot join key,
    which adaptive skew-join handling splits.
    """
    apps = stg_applications.select("app_id", "candidate_id", "applied_date")
    return stg_interviews.join(apps, "app_id", "inner").select(
        "interview_id", "app_id", "interview_date", "outcome", "candidate_id", "applied_date")


def passes_per_application(stg_interviews: DataFrame, stg_applications: DataFrame) -> DataFrame:
    """(app_id, passes): the number of fact_interviews rows with outcome Passed.

    Equal to staged passes times the application's staged row count.  Both are counted in
    one aggregation over the two tables, so neither is joined to the other.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    copies = stg_applications.select("app_id", one.alias("_copies"), none.alias("_passes"))
    passes = (stg_interviews.where(F.col("outcome") == PASSED)
              .select("app_id", none.alias("_copies"), one.alias("_passes")))
    counts = copies.unionByName(passes).where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.sum("_copies").alias("_copies"), F.sum("_passes").alias("_passes"))
    return counts.where((F.col("_copies") > 0) & (F.col("_passes") > 0)).select(
        "app_id", (F.col("_passes") * F.col("_copies")).alias("passes"))


def dm_hiring_process_from_staged(stg_candidates: DataFrame, stg_applications: DataFrame,
                                  stg_interviews: DataFrame) -> DataFrame:
    """The hiring mart from the three staged tables."""
    # Dealt out and sorted by application once, for counting equal rows and for the join.  The least
    # role level of equal rows is their own; a minimum of text is found by sorting, which takes less
    # memory than a hash table.  What follows from the dates is added last, so it is never shuffled.
    keys = ["app_id", "candidate_id", "applied_date", "decision_date", "expected_salary"]
    app_side = (stg_applications.select(*keys, F.col("role_level").alias("_role")).repartition("app_id")
                .groupBy(*keys, "_role")
                .agg(F.count(F.lit(1)).alias("_app_rows"), F.min("_role").alias("role_level")).drop("_role")
                .join(passes_per_application(stg_interviews, stg_applications), "app_id", "left")
                .select(*keys, "role_level",
                        (F.col("_app_rows") * F.coalesce(F.col("passes"), F.lit(0))).alias("_passed")))
    cand_side = (dim_candidates(stg_candidates)
                 .groupBy("candidate_id", "full_name", "source")
                 .agg(F.count(F.lit(1)).alias("_cand_rows")))
    return with_decision(app_side.join(cand_side, "candidate_id", "inner")).select(
        "app_id", "candidate_id",
        F.col("full_name").alias("candidate_name"),
        F.col("source").alias("candidate_source"),
        "role_level", "applied_date", "decision_date", "pipeline_status",
        "days_to_decision", "expected_salary",
        (F.col("_passed") * F.col("_cand_rows")).cast("long").alias("passed_interview_count"))


def dm_hiring_process(raw_candidates: DataFrame, raw_applications: DataFrame,
                      raw_interviews: DataFrame) -> DataFrame:
    """The hiring mart from the three raw tables, staged on the way."""
    return dm_hiring_process_from_staged(stage_candidates(raw_candidates),
                                         stage_applications(raw_applications),
                                         stage_interviews(raw_interviews))


def cutoff_timestamp(cutoff) -> Column:
    """A cutoff as a timestamp column: ISO text with a zone offset, or a datetime."""
    return F.lit(cutoff).cast("timestamp")


def loaded_by(raw: DataFrame, cutoff) -> DataFrame:
    """The raw rows loaded at or before ``cutoff``."""
    return raw.where(F.col("loaded_at") <= cutoff_timestamp(cutoff))


def dm_hiring_process_as_loaded(raw_candidates: DataFrame, raw_applications: DataFrame,
                                raw_interviews: DataFrame, cutoff) -> DataFrame:
    """The mart as it stood at ``cutoff``: built only from rows loaded by then."""
    return dm_hiring_process(loaded_by(raw_candidates, cutoff),
                             loaded_by(raw_applications, cutoff),
                             loaded_by(raw_interviews, cutoff))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added and removed between two versions of the mart, as multisets."""
    balance = (after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
               .groupBy(*MART_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0"))
    return repeat_rows(balance.select(
        F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), *MART_COLUMNS,
        F.abs("_n").alias("_n")), "_n")


def mart_changes_between_loads(raw_candidates: DataFrame, raw_applications: DataFrame,
                               raw_interviews: DataFrame, first_cutoff, second_cutoff) -> DataFrame:
    """What loads between two cutoffs added to and removed from the mart."""
    raws = (raw_candidates, raw_applications, raw_interviews)
    return mart_changes(dm_hiring_process_as_loaded(*raws, first_cutoff),
                        dm_hiring_process_as_loaded(*raws, second_cutoff))


# Cutoffs used by the jobs below: mid-2024 for the past mart and one year
# earlier and later for the change audit.  Loads run from late 2018 to the end
# of 2026, so each cutoff splits the history.
AS_LOADED_CUTOFF = "2024-07-01T00:00:00+00:00"
CHANGES_FROM = "2024-01-01T00:00:00+00:00"
CHANGES_TO = "2025-01-01T00:00:00+00:00"


def dim_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_candidates(stage_candidates(read_raw(spark, folder, RAW_CANDIDATES)))


def fact_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_applications(stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)))


def fact_interviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_interviews(stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS)),
                           stage_applications(read_raw(spark, folder, RAW_APPLICATIONS)))


def mart_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The hiring mart over a folder's raw tables."""
    raw = read_raw_tables(spark, folder)
    return dm_hiring_process(raw[RAW_CANDIDATES], raw[RAW_APPLICATIONS], raw[RAW_INTERVIEWS])


def dm_hiring_process_as_loaded_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return dm_hiring_process_as_loaded(raw[RAW_CANDIDATES], raw[RAW_APPLICATIONS],
                                       raw[RAW_INTERVIEWS], AS_LOADED_CUTOFF)


def mart_changes_between_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return mart_changes_between_loads(raw[RAW_CANDIDATES], raw[RAW_APPLICATIONS],
                                      raw[RAW_INTERVIEWS], CHANGES_FROM, CHANGES_TO)
