"""Who the candidates are: the history of their profiles, and people registered twice."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hirelake.functions import trim_whitespace
from hirelake.operators import connected_components
from hirelake.plans.staging import stage_candidates
from hirelake.schemas import RAW_CANDIDATES, RAW_SCHEMAS, WHITESPACE
from hirelake.sources.partitions import in_partitions, overwrite_partitions, read_partitions, touched
from hirelake.sources.raw import read_raw

_SPACE = re.compile(f"[{WHITESPACE}]+")
PROFILE = ["full_name", "source", "profile_created_date"]
# Partitions of a history table: choose more for a table of many terabytes.
BUCKETS = 16


def comparable_name(name: str | None) -> str | None:
    """A name without differences in case, Unicode composition and white space.

    None for names of which nothing can be seen.
    """
    if name is None or all(unicodedata.category(c) in ("Cc", "Cf", "Zs", "Zl", "Zp") for c in name):
        return None
    lower = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())
    return _SPACE.sub(" ", lower).strip(" ")


@F.pandas_udf(StringType())
def _comparable(names: pd.Series) -> pd.Series:
    return names.map(comparable_name, na_action="ignore")


def possible_duplicate_candidates(stg_candidates: DataFrame) -> DataFrame:
    """Candidate ids that share a name with another id, directly or through further ids.

    One row per such id with the lowest id and the size of its group.  An id may have several
    names.  Every id is linked to the lowest one of each of its names only, so a name that very many
    people have costs no more than one link for each of them.
    """
    # Spark has no function for Unicode composition; each spelling is looked at once.
    names = (stg_candidates.select("candidate_id", "full_name").distinct()
             .select("candidate_id", _comparable("full_name").alias("name")).where("name IS NOT NULL"))
    first = names.groupBy("name").agg(F.min("candidate_id").alias("b"), F.max("candidate_id").alias("top")).where("b < top")
    members = connected_components(names.join(first, "name").select(F.col("candidate_id").alias("a"), "b"))
    groups = members.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    every = members.unionByName(groups.select(F.col("root").alias("node"), "root"))
    return every.join(groups, "root").select(
        F.col("node").alias("candidate_id"), F.col("root").alias("group_id"), "group_size")


def _versions(states: DataFrame) -> DataFrame:
    """One row per unbroken run of equal states; ``states`` has one row per id and ``valid_from``."""
    order = Window.partitionBy("candidate_id").orderBy("valid_from")
    state = F.struct(*PROFILE)
    changes = states.withColumn("before", F.lag(state).over(order)).where(
        F.col("before").isNull() | ~state.eqNullSafe(F.col("before")))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(order))
            .select("candidate_id", *PROFILE, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def _states(rows: DataFrame) -> DataFrame:
    """The profile of each candidate at each load time; of several the greatest, NULL lowest."""
    return (rows.groupBy("candidate_id", "valid_from").agg(F.max(F.struct(*PROFILE)).alias("state"))
            .select("candidate_id", "valid_from", "state.*"))


def _staged_with_load_time(raw_candidates: DataFrame) -> DataFrame:
    return (raw_candidates.where("candidate_id IS NOT NULL AND full_name IS NOT NULL")
            .select("candidate_id", trim_whitespace("full_name").alias("full_name"),
                    trim_whitespace("source").alias("source"), "profile_created_date",
                    F.col("loaded_at").alias("valid_from")))


def candidate_history(raw_candidates: DataFrame) -> DataFrame:
    """Which name, source and profile date each candidate had from when to when."""
    return _versions(_states(_staged_with_load_time(raw_candidates)))


def _history_schema(spark: SparkSession) -> StructType:
    empty = candidate_history(spark.createDataFrame([], RAW_SCHEMAS[RAW_CANDIDATES]))
    return StructType([*empty.schema, StructField("bucket", IntegerType())])


def read_candidate_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table kept in ``folder``."""
    return read_partitions(spark, folder, _history_schema(spark), "bucket").drop("bucket")


def add_to_candidate_history(folder: str, load: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add a load of raw candidates to the history in ``folder``; returns the whole history.

    Versions that the load replaces are closed.  Loads come whole and in the order of their load
    times; one that is added again changes nothing.  Only the partitions of the load's candidates
    are written, and all loads of a table must use the same number of ``buckets``.
    """
    spark = load.sparkSession
    bucket = F.pmod(F.xxhash64("candidate_id"), F.lit(buckets)).cast("int")
    new = _staged_with_load_time(load)
    known = read_partitions(spark, folder, _history_schema(spark), "bucket").where(
        in_partitions(F.col("bucket"), touched(new.select(bucket.alias("bucket")), "bucket")))
    # A version stands for the state at its start, which is all that later loads are compared with.
    states = _states(known.select(*new.columns).unionByName(new))
    overwrite_partitions(_versions(states).withColumn("bucket", bucket), folder, "bucket")
    return read_candidate_history(spark, folder)


def possible_duplicate_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return possible_duplicate_candidates(stage_candidates(read_raw(spark, folder, RAW_CANDIDATES)))
