"""Shards hold equally many rows, and most rows stay where the ring puts them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hirelake.llm.sharding import STRETCHES, ring_owners, shard_rows


def dealt(rows, shards=8):
    return shard_rows(rows, "key", "id", shards).collect()


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    # A third of all rows have one key.
    rows = spark.range(4001).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).cast("string").alias("key"),
                                    F.lit("x").alias("slot"))
    found = dealt(rows)
    counts = Counter(r.shard for r in found)
    assert sorted(r.id for r in found) == list(range(4001)) and set(counts) == set(range(8))
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(count))
    assert dealt(rows.limit(0)) == [] and len(dealt(rows.limit(3))) == 3


def test_few_rows_leave_their_place_on_the_ring(spark):
    rows = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    owners = ring_owners(8)
    at = {r.id: r.at for r in rows.select("id", F.pmod(F.xxhash64("key"), F.lit(STRETCHES)).alias("at")).collect()}
    assert sum(owners[at[r.id]] == r.shard for r in dealt(rows)) > 0.85 * 20_000
