"""Writing the warehouse: staged tables, star schema, mart, views and exports.

Tables live in a catalog database and are replaced in full on each build, so
a rerun (also after a stop part-way) gives the same tables.  Downstream layers
read the tables just written rather than recomputing them from raw, which is
what a data team's scheduled refresh does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hirelake.functions import month_start
from hirelake.plans.metrics import CUMULATIVE_HIRES_BY_SOURCE_SQL, MONTHLY_HIRES_BY_SOURCE_SQL
from hirelake.plans.model import (
    dim_candidates,
    dim_roles,
    dm_hiring_process_from_staged,
    fact_applications,
    fact_interviews,
    mart_from_folder,
)
from hirelake.plans.quality import dq_alerts, staging_rejects
from hirelake.plans.staging import stage_applications, stage_candidates, stage_interviews
from hirelake.runtime import fresh_database, fresh_location
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS
from hirelake.sources.catalog import replace_table, replace_view
from hirelake.sources.raw import read_raw_tables

# Today's UTC date in Spark SQL, independent of the session time zone.
UTC_TODAY_SQL = "date_from_unix_date(CAST(floor(unix_micros(current_timestamp()) / 86400000000) AS INT))"

# Monthly active applications over a mart table: each row with an applied date
# is active from its applied month to its decision month (today when open),
# both included.  Periods of one application are cut so that none overlap, and equal
# periods are counted before they are spread over their months.  Months are integer
# offsets plus add_months, so the result does not depend on the session time zone.
MONTHLY_ACTIVE_APPLICATIONS_SQL = f"""
SELECT active_month,
       date_format(active_month, 'yyyy-MM') AS month_label,
       sum(applications) AS active_applications
FROM (
  SELECT applications,
         explode(transform(sequence(0, (year(last_month) * 12 + month(last_month))
                                         - (year(first_month) * 12 + month(first_month))),
                           k -> add_months(first_month, k))) AS active_month
  FROM (
    SELECT first_month, last_month, count(app_id) AS applications
    FROM (
      SELECT app_id, last_month,
             greatest(first_month, add_months(max(last_month) OVER (
               PARTITION BY app_id ORDER BY first_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
             ), 1)) AS first_month
      FROM (
        SELECT app_id,
               trunc(applied_date, 'MM') AS first_month,
               max(trunc(coalesce(decision_date, {UTC_TODAY_SQL}), 'MM')) AS last_month
        FROM {{mart}}
        WHERE applied_date IS NOT NULL
        GROUP BY ALL
      ) periods
    ) apart
    WHERE first_month <= last_month
    GROUP BY ALL
  ) counts
) months
GROUP BY active_month
ORDER BY active_month
"""

METRIC_VIEWS = ["monthly_active_applications", "cumulative_hires_by_source"]
STAGED_TABLES = ["stg_candidates", "stg_applications", "stg_interviews", "dq_alerts"]
STAR_TABLES = ["dim_candidates", "dim_roles", "fact_applications", "fact_interviews"]
DERIVED_TABLES = STAGED_TABLES + STAR_TABLES + ["dm_hiring_process"]


def row_counts(spark: SparkSession, database: str, names: list[str], label: str) -> DataFrame:
    rows = [(n, spark.table(f"{database}.{n}").count()) for n in names]
    return spark.createDataFrame(rows, f"{label} string, rows bigint")


def build_staging(raw: dict[str, DataFrame], database: str) -> None:
    """Write the three staged tables and the alert log."""
    replace_table(stage_candidates(raw[RAW_CANDIDATES]), f"{database}.stg_candidates")
    replace_table(stage_applications(raw[RAW_APPLICATIONS]), f"{database}.stg_applications")
    replace_table(stage_interviews(raw[RAW_INTERVIEWS]), f"{database}.stg_interviews")
    build_alert_log(raw, database)


def build_alert_log(raw: dict[str, DataFrame], database: str) -> DataFrame:
    """Write the alert log and return it."""
    return replace_table(dq_alerts(raw[RAW_INTERVIEWS], raw[RAW_APPLICATIONS]), f"{database}.dq_alerts")


def build_quarantine(raw: dict[str, DataFrame], database: str) -> DataFrame:
    """Write the raw rows that staging drops to a table of their own and return it."""
    return replace_table(staging_rejects(raw), f"{database}.staging_rejects")


def build_star_schema(spark: SparkSession, database: str) -> None:
    """Write the two dimensions and two facts from the staged tables in ``database``."""
    candidates, applications, interviews = _staged(spark, database)
    replace_table(dim_candidates(candidates), f"{database}.dim_candidates")
    replace_table(dim_roles(spark), f"{database}.dim_roles")
    replace_table(fact_applications(applications), f"{database}.fact_applications")
    replace_table(fact_interviews(interviews, applications), f"{database}.fact_interviews")


def build_mart(spark: SparkSession, database: str) -> DataFrame:
    """Write dm_hiring_process from the staged tables in ``database`` and return it."""
    return replace_table(dm_hiring_process_from_staged(*_staged(spark, database)),
                         f"{database}.dm_hiring_process")


def _staged(spark: SparkSession, database: str) -> list[DataFrame]:
    return [spark.table(f"{database}.stg_{name}") for name in ("candidates", "applications", "interviews")]


def publish_metric_views(spark: SparkSession, database: str) -> None:
    """Create or replace the two metric views over the mart in ``database``."""
    names = {"mart": f"{database}.dm_hiring_process", "monthly_hires": f"{database}.monthly_hires_by_source"}
    for name, sql in (("monthly_hires_by_source", MONTHLY_HIRES_BY_SOURCE_SQL),
                      ("monthly_active_applications", MONTHLY_ACTIVE_APPLICATIONS_SQL),
                      ("cumulative_hires_by_source", CUMULATIVE_HIRES_BY_SOURCE_SQL)):
        replace_view(spark, f"{database}.{name}", sql.format(**names))


def refresh_warehouse(raw: dict[str, DataFrame], database: str) -> DataFrame:
    """Rebuild all nine derived tables and both views; raw tables are only read."""
    spark = raw[RAW_CANDIDATES].sparkSession
    build_staging(raw, database)
    build_star_schema(spark, database)
    build_mart(spark, database)
    publish_metric_views(spark, database)
    return row_counts(spark, database, DERIVED_TABLES + METRIC_VIEWS, "relation").select(
        "relation", F.when(F.col("relation").isin(METRIC_VIEWS), "view").otherwise("table").alias("kind"), "rows")


def export_hiring_mart(mart: DataFrame, folder: str) -> DataFrame:
    """Write the mart as Parquet partitioned by applied month; rows per partition.

    Months are written in parallel, and a large one is split by size.  The folder's
    earlier content is replaced whatever the session's overwrite mode.
    """
    spark = mart.sparkSession
    out = mart.withColumn("applied_month", month_start("applied_date"))
    (out.hint("rebalance", "applied_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("applied_month").parquet(folder))
    schema = StructType(list(mart.schema.fields) + [StructField("applied_month", DateType())])
    back = spark.read.schema(schema).parquet(folder)
    return back.groupBy("applied_month").agg(F.count(F.lit(1)).alias("rows"))


def read_hiring_mart_export(spark: SparkSession, folder: str, mart_schema: StructType) -> DataFrame:
    """Read an exported mart folder back, with the mart's declared column types."""
    schema = StructType(list(mart_schema.fields) + [StructField("applied_month", DateType())])
    return spark.read.schema(schema).parquet(folder).select(*mart_schema.names)


def build_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    database = fresh_database(spark, "staging")
    build_staging(read_raw_tables(spark, folder), database)
    return row_counts(spark, database, STAGED_TABLES, "table_name")


def build_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    database = fresh_database(spark, "star")
    build_staging(read_raw_tables(spark, folder), database)
    build_star_schema(spark, database)
    return row_counts(spark, database, STAR_TABLES, "table_name")


def build_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return replace_table(mart_from_folder(spark, folder), f"{fresh_database(spark, 'mart')}.dm_hiring_process")


def build_alert_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_alert_log(read_raw_tables(spark, folder), fresh_database(spark, "alerts"))


def build_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_quarantine(read_raw_tables(spark, folder), fresh_database(spark, "quarantine"))


def refresh_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_warehouse(read_raw_tables(spark, folder), fresh_database(spark, "warehouse"))


def publish_metric_views_job(spark: SparkSession, folder: str) -> DataFrame:
    database = fresh_database(spark, "metrics")
    replace_table(mart_from_folder(spark, folder), f"{database}.dm_hiring_process")
    publish_metric_views(spark, database)
    return row_counts(spark, database, METRIC_VIEWS, "view_name")


def export_hiring_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_hiring_mart(mart_from_folder(spark, folder),
                              fresh_location(spark, "hiring-mart-export"))
