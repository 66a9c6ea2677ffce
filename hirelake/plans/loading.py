"""Landing ATS exports into the raw tables.

Exports are read with the declared schemas (never inferred) and appended
unchanged: no trimming, case folding or Unicode normalization, and repeated
rows stay repeated.  CSV options keep empty strings apart from NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.runtime import fresh_location, reliable_checkpoint
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS, RAW_TABLES
from hirelake.sources.damaged import SOUND, read_damaged_export
from hirelake.sources.raw import land, read_export, read_raw


def land_export(export: DataFrame, raw_root: str, table: str) -> DataFrame:
    """Append an export of ``table`` to the raw table under ``raw_root``."""
    return land(export, f"{raw_root.rstrip('/')}/{table}", table)


def ingest_ats_export(spark: SparkSession, export_root: str, fmt: str,
                      raw_root: str) -> DataFrame:
    """Append every table of an export folder (``<export_root>/<table>``) to raw.

    Returns one row per raw table with the number of rows it holds afterwards.
    """
    rows = []
    for t in RAW_TABLES:
        landed = land_export(read_export(spark, f"{export_root.rstrip('/')}/{t}", t, fmt),
                             raw_root, t)
        rows.append((t, landed.count()))
    return spark.createDataFrame(rows, "source_table string, rows bigint")


def ingest_damaged_exports(spark: SparkSession, export_root: str, raw_root: str, quarantine: str) -> DataFrame:
    """Land the sound records of CSV exports and append the broken ones to ``quarantine``.

    Each table is parsed once and kept in the checkpoint folder, so a record goes to exactly one
    of the two, also if executors are lost.  Returns the number of records by table and reason.
    """
    counts = []
    for table in RAW_TABLES:
        rows = reliable_checkpoint(read_damaged_export(spark, f"{export_root.rstrip('/')}/{table}", table))
        land_export(rows.where(F.col("reason") == SOUND), raw_root, table)
        named = rows.withColumn("source_table", F.lit(table))
        (named.where(F.col("reason") != SOUND).select("source_table", "reason", "record")
         .write.mode("append").parquet(quarantine))
        counts.append(named.groupBy("source_table", "reason").agg(F.count("*").alias("records")))
    return reduce(DataFrame.unionAll, counts)


def _land_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    # The stored raw table stands in for an export file of the same rows.
    return land_export(read_raw(spark, folder, table), fresh_location(spark, "raw"), table)


def land_raw_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return _land_job(spark, folder, RAW_CANDIDATES)


def land_raw_applications_job(spark: SparkSession, folder: str) -> DataFrame:
    return _land_job(spark, folder, RAW_APPLICATIONS)


def land_raw_interviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return _land_job(spark, folder, RAW_INTERVIEWS)
