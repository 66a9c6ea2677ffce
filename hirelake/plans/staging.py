"""Staging layer: narrow cleaning of the raw ATS tables.

Staging drops rows that cannot be keyed or categorised and trims names and
sources; it does not deduplicate candidates or applications and does not test
dates.  Interviews alone are deduplicated per slot (application, day, outcome),
keeping the lowest interview id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import trim_whitespace
from hirelake.operators import lowest_per_key
from hirelake.schemas import (
    DECLARED_COLUMNS,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    VALID_OUTCOMES,
    VALID_ROLES,
)
from hirelake.sources.raw import read_raw

# The columns that identify one interview slot.
SLOT = ["app_id", "interview_date", "outcome"]


def valid_candidates(raw_candidates: DataFrame) -> DataFrame:
    """Raw candidate rows with an id and a name."""
    return raw_candidates.where(F.col("candidate_id").isNotNull() & F.col("full_name").isNotNull())


def stage_candidates(raw_candidates: DataFrame) -> DataFrame:
    """Rows with an id and a name, name and source trimmed of Unicode White_Space."""
    return valid_candidates(raw_candidates).select(
        "candidate_id",
        trim_whitespace("full_name").alias("full_name"),
        trim_whitespace("source").alias("source"),
        "profile_created_date")


def valid_applications(raw_applications: DataFrame) -> DataFrame:
    """Raw application rows with both ids and an accepted role level."""
    return raw_applications.where(
        F.col("app_id").isNotNull() & F.col("candidate_id").isNotNull()
        & F.col("role_level").isin(VALID_ROLES))


def stage_applications(raw_applications: DataFrame) -> DataFrame:
    """Rows with both ids and a role of exactly Junior, Senior or Executive."""
    return valid_applications(raw_applications).select(*DECLARED_COLUMNS[RAW_APPLICATIONS])


def valid_interviews(raw_interviews: DataFrame) -> DataFrame:
    """Interview rows whose outcome is exactly one of the accepted values."""
    return raw_interviews.where(F.col("outcome").isin(VALID_OUTCOMES))


def stage_interviews(raw_interviews: DataFrame) -> DataFrame:
    """One row per slot with a valid outcome: the lowest interview id, NULL lowest."""
    slots = valid_interviews(raw_interviews).select(*DECLARED_COLUMNS[RAW_INTERVIEWS])
    return lowest_per_key(slots, SLOT, "interview_id")


def stage_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged candidates of a folder's raw tables."""
    return stage_candidates(read_raw(spark, folder, RAW_CANDIDATES))


def stage_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged applications of a folder's raw tables."""
    return stage_applications(read_raw(spark, folder, RAW_APPLICATIONS))


def stage_interviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged interviews of a folder's raw tables."""
    return stage_interviews(read_raw(spark, folder, RAW_INTERVIEWS))
