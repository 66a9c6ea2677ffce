"""Remove personal data of candidates who have not been active for long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import days_between
from hirelake.plans.metrics import as_of_date
from hirelake.runtime import fresh_location, reliable_checkpoint
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS, VALID_OUTCOMES
from hirelake.sources.raw import read_raw_tables, write_raw_tables

KEPT_DAYS = 730
REMOVED = "Removed"


def is_note() -> Column:
    """Interviewers at times type notes where an outcome belongs; staging drops such rows anyway."""
    return ~F.col("outcome").isin(VALID_OUTCOMES)


def expired_candidates(raw: dict[str, DataFrame], as_of=None, days: int = KEPT_DAYS) -> DataFrame:
    """Candidates whose last activity lies more than ``days`` days before ``as_of`` (default: today).

    With it come the numbers of their raw rows that hold a name, a salary or a note.  Candidates
    without any date have not expired.  Rows are counted per application first, so neither a
    placeholder candidate nor a placeholder application gathers its rows in one task.
    """
    profiles = raw[RAW_CANDIDATES].groupBy("candidate_id").agg(
        F.max("profile_created_date").alias("day"), F.count("full_name").alias("names"))
    interviews = raw[RAW_INTERVIEWS].where("app_id IS NOT NULL").groupBy("app_id").agg(
        F.max("interview_date").alias("interviewed"), F.count_if(is_note()).alias("notes"))
    applications = (raw[RAW_APPLICATIONS].groupBy("candidate_id", "app_id")
                    .agg(F.max(F.greatest("applied_date", "decision_date")).alias("applied"),
                         F.count("expected_salary").alias("salaries"))
                    .join(interviews, "app_id", "left")
                    .select("candidate_id", F.greatest("applied", "interviewed").alias("day"), "salaries", "notes"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(f"{column}_removed")

    return (profiles.unionByName(applications, allowMissingColumns=True).where("candidate_id IS NOT NULL")
            .groupBy("candidate_id").agg(F.max("day").alias("last_activity_date"), total("names"), total("salaries"), total("notes"))
            .where(days_between(as_of_date(as_of), "last_activity_date") > days))


def anonymize_expired_candidates(raw: dict[str, DataFrame], folder: str, as_of=None, days: int = KEPT_DAYS) -> DataFrame:
    """Write copies of the raw tables to a new ``folder``, without expired candidates' personal data.

    Names become a fixed word, salaries and notes NULL; all other values and the given tables
    stay as they are, so a warehouse built from the copies has as many rows.  Returns
    :func:`expired_candidates`.
    """
    expired = reliable_checkpoint(expired_candidates(raw, as_of, days))
    people = expired.select("candidate_id", F.lit(True).alias("expired"))
    theirs = (raw[RAW_APPLICATIONS].where("app_id IS NOT NULL").join(people, "candidate_id")
              .select("app_id", "expired").distinct())

    def without(table: str, key: str, gone: DataFrame, column: str, value, held) -> DataFrame:
        rows = raw[table].join(gone, key, "left")
        return rows.withColumn(column, F.when(F.col("expired") & held, value).otherwise(F.col(column)))

    write_raw_tables({
        RAW_CANDIDATES: without(RAW_CANDIDATES, "candidate_id", people, "full_name", F.lit(REMOVED), F.col("full_name").isNotNull()),
        RAW_APPLICATIONS: without(RAW_APPLICATIONS, "candidate_id", people, "expected_salary", F.lit(None), F.lit(True)),
        RAW_INTERVIEWS: without(RAW_INTERVIEWS, "app_id", theirs, "outcome", F.lit(None), is_note()),
    }, folder)
    return expired


def anonymize_expired_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return anonymize_expired_candidates(read_raw_tables(spark, folder), fresh_location(spark, "anonymized"))
