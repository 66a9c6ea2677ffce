"""Gap-free row numbers across a whole relation without a single-task window.

A global ``row_number()`` moves every row into one partition.  Instead the
relation is sorted by group inside each partition (no shuffle) and checkpointed
to the shared checkpoint folder, which fixes its partitions and their row order.
A row's number is then the count of rows in earlier (group, partition) runs plus
its position in its own run.  Only one count per (group, partition) reaches the
driver, and that small table is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.runtime import reliable_checkpoint

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, out: str, group_col: str | None = None,
                start: int = 0) -> DataFrame:
    """Put ``out`` = ``start`` + 1 .. ``start`` + N in front, with no gaps or repeats.

    When ``group_col`` (an integer) is given, every row of a lower group gets a
    lower number than every row of a higher group, and the column is dropped;
    the order inside a group is the stored order of the checkpoint.
    """
    spark = df.sparkSession
    gcol = group_col or "_group"
    base = df if group_col else df.withColumn(gcol, F.lit(0))
    stored = reliable_checkpoint(base.sortWithinPartitions(gcol))
    positioned = stored.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT))
    runs = (positioned.groupBy(gcol, "_part")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
            .collect())
    runs.sort(key=lambda r: (r[gcol], r["_part"]))
    rows, offset = [], start
    for r in runs:
        rows.append((int(r[gcol]), int(r["_part"]), offset, int(r["_first"])))
        offset += int(r["_n"])
    offsets = spark.createDataFrame(
        rows, "_g_o bigint, _part_o bigint, _offset bigint, _first_o bigint")
    # One row per (group, partition) run: bounded by the partition count.
    numbered = positioned.join(
        F.broadcast(offsets),
        (positioned[gcol].cast("long") == offsets["_g_o"])
        & (positioned["_part"] == offsets["_part_o"]),
        "inner",
    )
    number = (F.col("_offset") + (F.col("_mid") - F.col("_first_o")) + F.lit(1)).cast("long")
    keep = [c for c in df.columns if c != gcol]
    return numbered.select(number.alias(out), *keep)
