"""Scalar column helpers.

Each helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schemas import WHITESPACE

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Strip Unicode White_Space from both ends; inner spaces, case and form stay."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only White_Space; NULL for NULL."""
    return F.length(trim_whitespace(c)) == 0


def iso_date(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` as bigint; NULL if either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date (never a timestamp)."""
    return F.trunc(_col(c), "month")


def month_label(c: Column | str) -> Column:
    """The month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def month_series(first: Column | str, last: Column | str) -> Column:
    """First days of every month from ``first``'s month to ``last``'s, both included.

    Returns an empty array when the start month lies after the end month and
    NULL when either bound is NULL.  The months are built as integer offsets
    and ``add_months``, so the result does not depend on the session time zone.
    """
    start = month_start(_col(first))
    end = month_start(_col(last))
    n = _month_index(end) - _month_index(start)
    offsets = F.sequence(F.lit(0), n)
    return F.when(
        n >= 0, F.transform(offsets, lambda k: F.add_months(start, k))
    ).otherwise(F.array().cast("array<date>"))


def utc_today() -> _dt.date:
    """The current UTC calendar date."""
    return _dt.datetime.now(_dt.timezone.utc).date()


def current_utc_date() -> Column:
    """Today's UTC date, fixed once per query by the optimizer."""
    return utc_date(F.current_timestamp())
