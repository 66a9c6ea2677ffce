"""Give misspelt sources, role levels and outcomes their intended spelling."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.runtime import fresh_location
from hirelake.schemas import (
    KNOWN_SOURCES,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    VALID_OUTCOMES,
    VALID_ROLES,
    WHITESPACE,
)
from hirelake.sources.raw import read_raw_tables, write_raw_tables

# The column of each raw table that holds one of a few intended values.
CATEGORIES = {
    RAW_CANDIDATES: ("source", KNOWN_SOURCES),
    RAW_APPLICATIONS: ("role_level", VALID_ROLES),
    RAW_INTERVIEWS: ("outcome", VALID_OUTCOMES),
}


def _letters(text: Column) -> Column:
    """``text`` without white space and hyphens, and with A to Z in lower case."""
    return F.translate(text, ascii_uppercase + WHITESPACE + "-", ascii_lowercase)


def intended_spelling(column: str, intended: list[str]) -> Column:
    """The intended value that a text differs from only in case, hyphens or white space, else the text."""
    found = F.col(column)
    for value in intended:
        found = F.when(_letters(F.col(column)) == _letters(F.lit(value)), F.lit(value)).otherwise(found)
    return found


def repair_category_spellings(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write copies of the raw tables with repaired spellings to a new ``folder``.

    Returns each misspelling with its repair and the number of rows that hold it.  Other texts,
    NULL and all other columns stay as they are, and so do the given tables.
    """
    repairs = {table: intended_spelling(*CATEGORIES[table]) for table in raw}
    write_raw_tables({table: rows.withColumn(CATEGORIES[table][0], repairs[table]) for table, rows in raw.items()}, folder)
    return reduce(DataFrame.unionAll, [
        rows.groupBy(F.col(column).alias("stored_value")).agg(F.count("*").alias("rows"))
        .withColumn("repaired_value", intended_spelling("stored_value", intended))
        .where("stored_value <> repaired_value")
        .select(F.lit(table).alias("source_table"), F.lit(column).alias("column_name"), "stored_value", "repaired_value", "rows")
        for table, rows in raw.items() for column, intended in [CATEGORIES[table]]])


def repair_category_spellings_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_category_spellings(read_raw_tables(spark, folder), fresh_location(spark, "repaired"))
