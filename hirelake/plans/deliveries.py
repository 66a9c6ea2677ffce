"""Loading deliveries of ATS exports into catalog tables, each exactly once.

The raw tables are partitioned by delivery.  A load replaces the partitions of deliveries that
the load log does not list yet, and lists them once they are written whole.  A delivery that is
handed in again is passed over, and one whose load was stopped is written anew, so neither adds
a row twice or leaves one out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES
from hirelake.sources.catalog import append_query, create_namespace, create_table_if_absent, scan_table
from hirelake.sources.partitions import in_partitions, touched

DELIVERY = StructField("delivery", DateType())
LOAD_LOG = "load_log"
LOG_SCHEMA = StructType([StructField("source_table", StringType()), DELIVERY, StructField("rows", LongType())])


def create_raw_layer(spark: SparkSession, database: str) -> None:
    """The database, its raw tables and the load log; what exists is kept as it is."""
    create_namespace(spark, database)
    create_table_if_absent(spark, f"{database}.{LOAD_LOG}", LOG_SCHEMA)
    for table in RAW_TABLES:
        create_table_if_absent(spark, f"{database}.{table}", StructType([*RAW_SCHEMAS[table], DELIVERY]), partition="delivery")


def load_deliveries(handed_in: DataFrame, database: str, table: str) -> None:
    """Append deliveries of ``table`` that have not been loaded yet.

    ``handed_in`` has the table's declared columns and ``delivery``, the day that names the
    delivery each row belongs to.
    """
    spark = handed_in.sparkSession
    loaded = load_log(spark, database).where(F.col("source_table") == table)
    new = handed_in.where("delivery IS NOT NULL").join(loaded, "delivery", "left_anti").select(
        *RAW_SCHEMAS[table].names, "delivery")
    deliveries = touched(new, "delivery")
    if deliveries:
        new.hint("rebalance", "delivery").write.insertInto(f"{database}.{table}", overwrite=True)
        written = scan_table(spark, f"{database}.{table}").where(in_partitions(F.col("delivery"), deliveries))
        append_query(written.groupBy("delivery").agg(F.count("*").alias("rows"))
                     .withColumn("source_table", F.lit(table)).coalesce(1), f"{database}.{LOAD_LOG}")


def load_log(spark: SparkSession, database: str) -> DataFrame:
    """The deliveries that have been loaded, with their numbers of rows."""
    return scan_table(spark, f"{database}.{LOAD_LOG}")
