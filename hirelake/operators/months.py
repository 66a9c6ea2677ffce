"""Expansion of open periods into the calendar months they span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.columns import month_series


def explode_active_months(df: DataFrame, start: str, end: Column, keep: list[str],
                          month_col: str = "active_month") -> DataFrame:
    """One row per (row, month) for every month from ``start``'s to ``end``'s, inclusive.

    Only ``keep`` columns travel with the months, so the fan-out copies as few
    bytes as possible.  A NULL start or end, or a start after the end, gives no
    row (``explode`` drops empty and NULL arrays).
    """
    return df.select(*keep, F.explode(month_series(F.col(start), end)).alias(month_col))
