"""Per-key selection: keep the lowest or latest row of each key, or the rest.

All three are aggregations rather than windows.  A ``row_number`` window sorts
every row of a key in one task, so a key holding a third of the table would
stall a whole stage; an aggregation combines map-side first and ships one
partial row per key and task, whatever the key's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def lowest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the lowest ``order_col``.

    A NULL ``order_col`` counts as lowest.  Rows tied on ``order_col`` must be
    equal in the other columns, so the result is the keys plus ``order_col``,
    in ``df``'s column order.
    """
    extra = [c for c in df.columns if c not in keys and c != order_col]
    if extra:
        raise ValueError(f"lowest_per_key keeps only keys and {order_col}; drop {extra}")
    # Structs compare field by field with NULL lowest.  Their minimum is found by sorting, which
    # takes less memory than a hash table when most keys have one row.
    lowest = df.groupBy(*keys).agg(F.min(F.struct(order_col)).alias("_lowest"))
    return lowest.select([F.col(f"_lowest.{c}").alias(c) if c == order_col else F.col(c) for c in df.columns])


def surplus_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """The rows :func:`lowest_per_key` does not keep, one output row per dropped row.

    A key with k rows gives k - 1 rows: every ``order_col`` value of the key,
    repeated as often as it occurs, less one copy of the lowest (NULL lowest).
    Only keys with several rows are looked at again.  Their copies are counted per
    (key, value) with a map-side combine, then re-expanded.
    """
    repeated = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_or(F.col(order_col).isNull()).alias("_has_null"),
        F.min(order_col).alias("_lowest")).where(F.col("_rows") > 1)
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    lowest = F.when(F.col("_has_null"), F.col(order_col).isNull()).otherwise(F.col(order_col) == F.col("_lowest"))
    counted = (df.select(*keys, order_col).join(repeated, same_key)
               .groupBy(*keys, order_col, lowest.alias("_is_lowest")).agg(F.count(F.lit(1)).alias("_copies")))
    surplus = F.col("_copies") - F.col("_is_lowest").cast("int")
    return repeat_rows(counted.withColumn("_n", surplus), "_n").select(*keys, order_col)


def repeat_rows(df: DataFrame, times: str, at_once: int = 10_000) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    Rows are repeated in portions of ``at_once``, so no count needs an array of its size.
    A count of zero, below zero or NULL gives no row.
    """
    portions = (df.where(F.col(times) > 0)
                .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times).cast("long") - 1, F.lit(at_once).cast("long")))))
    here = F.least(F.lit(at_once), F.col(times) - F.col("_from")).cast("int")
    return (portions.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), here)))
            .drop(times, "_from", "_copy"))


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version_col``.

    Rows tied on the greatest version are settled by the other columns in
    order (NULL lowest), so the pick is the same on every run and merging a
    batch twice changes nothing.  ``max`` over a struct led by the version is
    combined map-side like any other aggregate.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(version_col, *others)).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])
