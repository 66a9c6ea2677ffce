"""Column expressions shared by the warehouse jobs (all JVM-side built-ins)."""

from hirelake.functions.columns import (
    current_utc_date,
    days_between,
    is_blank,
    iso_date,
    month_label,
    month_series,
    month_start,
    trim_whitespace,
    utc_date,
    utc_today,
)

__all__ = [
    "current_utc_date",
    "days_between",
    "is_blank",
    "iso_date",
    "month_label",
    "month_series",
    "month_start",
    "trim_whitespace",
    "utc_date",
    "utc_today",
]
