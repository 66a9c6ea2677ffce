"""Current-state tables: the latest loaded version of each candidate or application.

A current-state table is merged batch by batch.  It is partitioned by a hash of the id, and
a merge rewrites only the partitions whose ids the batch holds.  Merging the same batch
again, also after a merge that was stopped, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hirelake.operators import latest_per_key
from hirelake.schemas import RAW_KEYS, RAW_SCHEMAS
from hirelake.sources.partitions import in_partitions, overwrite_partitions, read_partitions, touched
from hirelake.sources.raw import conform

# Partitions of a current-state table: choose more for a table of many terabytes.
BUCKETS = 16


def latest_versions(rows: DataFrame, table: str) -> DataFrame:
    """The latest loaded row per non-NULL id of a raw table."""
    return latest_per_key(rows, RAW_KEYS[table], "loaded_at")


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_partitions(spark, folder, StructType([*RAW_SCHEMAS[table], StructField("bucket", IntegerType())]), "bucket")


def read_current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The current-state table kept in ``folder``."""
    return _stored(spark, folder, table).drop("bucket")


def merge_batch(folder: str, batch: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge one batch of raw rows into the current-state table in ``folder`` and return it.

    All merges into one table must use the same number of ``buckets``.
    """
    key = F.col(RAW_KEYS[table])
    new = (conform(batch, table).where(key.isNotNull())
           .withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")))
    stored = _stored(batch.sparkSession, folder, table)
    overwrite_partitions(latest_versions(
        stored.where(in_partitions(F.col("bucket"), touched(new, "bucket"))).unionByName(new), table), folder, "bucket")
    return read_current(batch.sparkSession, folder, table)
