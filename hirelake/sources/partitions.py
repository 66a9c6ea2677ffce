"""Parquet tables of which a run replaces only the partitions that it has rows for.

Spark's dynamic partition overwrite writes new files first and swaps them in when the
job commits, so a table may be read in the very query that replaces parts of it, and a run
that is done again after a stop leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_partitions(spark: SparkSession, folder: str, schema: StructType, by: str) -> DataFrame:
    """The table in ``folder``, partitioned by ``by``; one that was never written has no rows."""
    fields = [field for field in schema if field.name != by] + [field for field in schema if field.name == by]
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(by).parquet(folder)
    return spark.read.schema(StructType(fields)).parquet(folder).select(*schema.names)


def overwrite_partitions(rows: DataFrame, folder: str, by: str) -> None:
    """Replace the partitions of ``by`` that occur in ``rows``; all others stay as they are.

    Large partitions are written by several tasks.
    """
    _overwrite(rows.hint("rebalance", by), folder, by)


def overwrite_partitions_in_place(rows: DataFrame, folder: str, by: str) -> None:
    """As :func:`overwrite_partitions`, for ``rows`` that a join or an aggregation has just dealt out.

    Tasks write the rows that they hold, without a further shuffle; each adds a file to every
    partition that it has rows for.
    """
    _overwrite(rows, folder, by)


def overwrite_partition(rows: DataFrame, folder: str, by: str, value: int) -> None:
    """Replace the partition ``value`` of ``by``; tasks write the rows that they hold, without a shuffle."""
    _overwrite(rows.withColumn(by, F.lit(value)), folder, by)


def _overwrite(rows: DataFrame, folder: str, by: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(folder))


def touched(rows: DataFrame, by: str) -> list:
    """The partitions that ``rows`` belong to: one small value for each."""
    return [row[0] for row in rows.select(by).distinct().collect()]


def in_partitions(by: Column, values: Iterable) -> Column:
    """Whether ``by``, which may be NULL, is one of ``values``.  Spark prunes partitions by it."""
    values = list(values)
    known = by.isin([value for value in values if value is not None])
    return known | by.isNull() if None in values else known & by.isNotNull()
