"""Catalog tables for teams that keep the raw layer as tables rather than folders.

Creates the namespace and the three raw tables with their declared schemas
(keeping tables that exist), appends literal rows or query results by column
name under the declared types, empties a table, and stores or reads views.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelake.runtime import fresh_location
from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create the database ``name`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType, partition: str | None = None) -> None:
    """Create an empty Parquet table with ``schema``; an existing table is kept as it is.

    Overwriting a table with a ``partition`` column replaces only the partitions that the new rows have.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{parts}")


def create_raw_tables(spark: SparkSession, database: str) -> list[str]:
    """The namespace and its three raw tables; returns their full names."""
    create_namespace(spark, database)
    names = []
    for table in RAW_TABLES:
        create_table_if_absent(spark, f"{database}.{table}", RAW_SCHEMAS[table])
        names.append(f"{database}.{table}")
    return names


def append_query(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by name and casting to its types."""
    target = df.sparkSession.table(name).schema
    df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target]) \
        .write.insertInto(name)


def append_rows(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> None:
    """Append literal rows given in the table's column order.

    Values may be given as text (dates as ``yyyy-MM-dd``, numbers as digits);
    each is cast to the column's declared type, as an insert of literals would.
    """
    target = spark.table(name).schema
    as_text = StructType([StructField(f.name, StringType(), True) for f in target])
    text_rows = [tuple(None if v is None else str(v) for v in row) for row in rows]
    append_query(spark.createDataFrame(text_rows, as_text), name)


def point_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Make table ``name`` read the Parquet files in ``folder``, and return it.

    An existing table of the same columns only changes its location, so readers never
    find it missing.  Its earlier files stay where they are.
    """
    schema = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` in full with ``df`` and return the stored table.

    The rows go to a fresh folder first, so a run that is stopped changes nothing and
    whatever it left behind is never in the way of the next one.
    """
    folder = fresh_location(df.sparkSession, name.replace(".", "-"))
    df.write.parquet(folder)
    return point_table(df.sparkSession, name, folder)


def reset_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Replace table ``name`` with an empty one of ``schema``."""
    return replace_table(spark.createDataFrame([], schema), name)


def replace_view(spark: SparkSession, name: str, sql: str) -> None:
    """Store ``sql`` as view ``name``, evaluated again on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view of the catalog."""
    return spark.table(name)
