"""Raw tables read as file streams with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES

TABLE_TAG = "_table"


def read_raw_stream(spark: SparkSession, folder: str, table: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet export files of ``table`` as a stream, never inferring a schema.

    Files are found in sub-folders too (exports are often laid out per day),
    and folder names never become columns.
    """
    reader = (spark.readStream.schema(RAW_SCHEMAS[table])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def tagged_raw_streams(spark: SparkSession, folders: dict[str, str],
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw streams of ``folders`` (table -> folder) as one stream.

    Each row carries its table's name in ``_table`` and its values in a struct
    column named after the table; the other tables' columns are NULL.  One
    stream means one checkpoint and one batch id for all tables.
    """
    parts = []
    for table, folder in folders.items():
        stream = read_raw_stream(spark, folder, table, max_files_per_trigger)
        cols = [F.struct(*[F.col(c) for c in RAW_SCHEMAS[t].names]).alias(t) if t == table
                else F.lit(None).cast(RAW_SCHEMAS[t]).alias(t) for t in RAW_TABLES]
        parts.append(stream.select(F.lit(table).alias(TABLE_TAG), *cols))
    return reduce(DataFrame.unionByName, parts)


def rows_of(batch: DataFrame, table: str) -> DataFrame:
    """The rows of one table in a micro-batch of :func:`tagged_raw_streams`."""
    return batch.where(F.col(TABLE_TAG) == table).select(f"{table}.*")
