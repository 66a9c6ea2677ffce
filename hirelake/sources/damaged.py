"""Reading CSV exports in which some records are broken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from hirelake.schemas import RAW_SCHEMAS
from hirelake.sources.raw import CSV_READ_OPTIONS

SOUND = "none"


def _reason(schema: StructType) -> Column:
    """What is wrong with the text in ``record``, next to the values that could be read from it."""
    # Commas inside quotes separate nothing; a doubled quote ends one quoted part and starts another.
    bare = F.regexp_replace("record", '"[^"]*"', "")
    fields = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    options = {name: value for name, value in CSV_READ_OPTIONS.items() if name not in ("header", "mode")}
    texts = F.from_csv("record", ", ".join(f"{field.name} string" for field in schema), options)

    def unread(field: StructField) -> Column:
        return texts[field.name].isNotNull() & F.col(field.name).isNull()

    wrong_date = F.lit(False)
    for field in schema:
        if isinstance(field.dataType, (DateType, TimestampType)):
            wrong_date = wrong_date | unread(field)
    return (F.when(F.col("record").isNull(), SOUND).when(fields < len(schema), "missing_field")
            .when(fields > len(schema), "extra_field").when(unread(schema[0]), "invalid_id")
            .when(wrong_date, "invalid_date").otherwise("invalid_value"))


def read_damaged_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """All records of a CSV export of ``table``, with a ``reason`` and, if broken, their whole text.

    ``reason`` is ``none`` for sound records, else ``missing_field``, ``extra_field``,
    ``invalid_id``, ``invalid_date`` or, for any other value of a wrong type, ``invalid_value``.
    """
    schema = RAW_SCHEMAS[table]
    options = CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"}
    rows = spark.read.options(**options).schema(StructType([*schema, StructField("record", StringType())])).csv(path)
    return rows.withColumn("reason", _reason(schema))
