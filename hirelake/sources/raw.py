"""Raw applicant-tracking tables: reading, landing and export ingestion.

Raw tables hold exports exactly as they arrive, dirt included.  Every read
applies the declared schema, so a file's own schema is never inferred and a
column that drifts in type fails loudly instead of changing the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES

# CSV options that make a round trip exact.  The writer puts NULL as an
# unquoted empty field and an empty string as a quoted one ("").  The reader
# compares every parsed value with ``nullValue`` after the parser has turned
# unquoted empty fields into ``nullValue`` and quoted ones into "", so it names a
# NUL character there: only an unquoted empty field then reads as NULL (a value
# consisting of exactly one NUL character would too).  Surrounding white space
# is kept on both sides.
_CSV_COMMON = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "nullValue": "", "quoteAll": "false"}
CSV_READ_OPTIONS = {**_CSV_COMMON, "nullValue": "\u0000", "multiLine": "true",
                    "mode": "FAILFAST"}
JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}
EXPORT_FORMATS = ("csv", "json", "parquet")
# A CSV file whose values may hold line breaks is read by one task, so files are kept small.
CSV_RECORDS_PER_FILE = 500_000


def raw_path(folder: str, table: str) -> str:
    """Where ``table`` lives inside a folder of raw Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Match columns by name and cast them to ``table``'s declared types."""
    schema = RAW_SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table from a folder of Parquet tables, under its declared schema."""
    return conform(spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table)), table)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All three raw tables of a folder, keyed by table name."""
    return {t: read_raw(spark, folder, t) for t in RAW_TABLES}


def write_raw_tables(raw: dict[str, DataFrame], folder: str) -> None:
    """Write raw tables to a new folder, from which :func:`read_raw_tables` reads them."""
    for table, rows in raw.items():
        conform(rows, table).write.mode("errorifexists").parquet(raw_path(folder, table))


def read_export(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """An export of ``table`` in CSV, JSON lines or Parquet, read with the declared schema."""
    schema = RAW_SCHEMAS[table]
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
    elif fmt == "json":
        reader = spark.read.options(**JSON_OPTIONS)
    elif fmt == "parquet":
        reader = spark.read
    else:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    return conform(reader.schema(schema).format(fmt).load(path), table)


def write_export(df: DataFrame, path: str, fmt: str) -> None:
    """Write rows as a new export at ``path`` that :func:`read_export` reads back unchanged.

    An existing ``path`` is an error: an export is never written over other files.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_RECORDS_PER_FILE)
    elif fmt == "json":
        writer = writer.options(**JSON_OPTIONS)
    elif fmt != "parquet":
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    writer.format(fmt).save(path)


def land(export: DataFrame, table_path: str, table: str) -> DataFrame:
    """Append an export to a raw table stored at ``table_path``; returns the table.

    Values are cast by name to the declared types and otherwise unchanged, so
    landing the same export twice doubles every row, as an append should.
    """
    conform(export, table).write.mode("append").parquet(table_path)
    spark = export.sparkSession
    return conform(spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path), table)
