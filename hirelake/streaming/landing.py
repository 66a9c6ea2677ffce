"""Continuous landing of ATS export files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES
from hirelake.sources.raw import conform
from hirelake.streaming.sources import read_raw_stream


def start_landing(spark: SparkSession, export_folder: str, table: str, raw_table_path: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None):
    """Start a query appending new export files of ``table`` to its raw table.

    Values pass through unchanged.  The file sink commits each batch's files
    to its log under ``raw_table_path``; a restart from ``checkpoint`` goes on
    after the last committed batch, so no file lands twice or is skipped.
    """
    stream = conform(read_raw_stream(spark, export_folder, table, max_files_per_trigger), table)
    writer = (stream.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start(raw_table_path)


def read_landed(spark: SparkSession, raw_table_path: str, table: str) -> DataFrame:
    """A raw table written by the landing stream (only committed files)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_table_path)


def stream_ats_exports(spark: SparkSession, export_root: str, raw_root: str,
                       checkpoint_root: str) -> DataFrame:
    """Land whatever has arrived in ``<export_root>/<table>`` for all three tables.

    Runs each table's stream until the files present have landed, then stops;
    calling it again later lands only files that arrived since.  Returns the
    landed row count of each raw table.
    """
    queries = [start_landing(spark, f"{export_root}/{t}", t, f"{raw_root}/{t}",
                             f"{checkpoint_root}/{t}") for t in RAW_TABLES]
    for q in queries:
        q.awaitTermination()
    return landed_row_counts(spark, raw_root)


def landed_row_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """(source_table, rows) of the landed raw tables under ``raw_root``."""
    frames = [read_landed(spark, f"{raw_root}/{t}", t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("source_table"), "rows") for t in RAW_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
