"""Running totals over an ordered series per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one.

    Meant for already aggregated series (one row per key and period), whose
    size is bounded by keys times periods rather than by the raw data.
    """
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w).cast("long"))
