"""Deal rows out to shards by a consistent-hash ring with bounded loads.

Every key has a place on a ring, and each shard owns the stretches before its many
virtual nodes.  A shard holds only its even share of the rows: once it is full, further
rows of its stretches continue clockwise to the next shard that has room.  So row counts
differ by one at most, while most rows stay where plain consistent hashing puts them.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.runtime import reliable_checkpoint

# Equal stretches of the ring: the unit in which rows are counted and dealt out.
STRETCHES = 4096
VIRTUAL_NODES = 128


def ring_owners(shards: int, stretches: int = STRETCHES, nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each stretch: that of the next virtual node clockwise."""
    at: dict[int, int] = {}
    for node in range(nodes):
        for shard in range(shards):
            at.setdefault(xxhash.xxh64_intdigest(f"{shard}/{node}") % stretches, shard)
    owners, owner = [0] * stretches, at[min(at)]
    for place in reversed(range(stretches)):
        owner = owners[place] = at.get(place, owner)
    return owners


def deal(counts: dict[int, int], owners: Sequence[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows as (stretch, first row, end, shard, place of the first row in the shard).

    Rows are numbered in ring order over all stretches.
    """
    total, wanted = sum(counts.values()), [0] * shards
    for stretch, count in counts.items():
        wanted[owners[stretch]] += count
    # The rows left over by an even division go where most rows already belong.
    room = [total // shards] * shards
    for shard in sorted(range(shards), key=lambda s: (-wanted[s], s))[:total % shards]:
        room[shard] += 1
    placed, first, runs, over = [0] * shards, 0, [], []

    def give(stretch: int, start: int, count: int, shard: int) -> int:
        taken = min(count, room[shard] - placed[shard])
        if taken:
            runs.append((stretch, start, start + taken, shard, placed[shard]))
            placed[shard] += taken
        return taken

    for stretch in sorted(counts):
        taken = give(stretch, first, counts[stretch], owners[stretch])
        if taken < counts[stretch]:
            over.append((stretch, first + taken, counts[stretch] - taken))
        first += counts[stretch]
    for stretch, start, count in over:
        place = stretch
        while count:
            place = (place + 1) % len(owners)
            taken = give(stretch, start, count, owners[place])
            start, count = start + taken, count - taken
    return runs


def shard_rows(rows: DataFrame, key: str, row_id: str, shards: int = 8) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps.

    Rows with equal ``key`` share a place on the ring, so they stay together as far as
    their shard has room; a null key is a key like any other.  ``row_id`` orders them.
    Columns named ``shard`` or ``slot`` are replaced.  Carry few and small columns: the
    rows are sorted and written once.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # Sorting by id last lets Spark part even the rows of a single key.
    ordered = (rows.select(*kept, F.xxhash64(key).alias("_at"))
               .withColumn("_stretch", F.pmod("_at", F.lit(STRETCHES)).cast("int"))
               .repartitionByRange("_stretch", "_at", row_id)
               .sortWithinPartitions("_stretch", "_at", row_id))
    stored = reliable_checkpoint(ordered).withColumn("_local", F.monotonically_increasing_id())
    part = F.shiftright("_local", 33)
    found = stored.groupBy(part.alias("part"), "_stretch").agg(
        F.count("*").alias("n"), F.min("_local").alias("first")).collect()
    counts: dict[int, int] = {}
    starts, before, seen = [], 0, set()
    for run in sorted(found, key=lambda r: r["first"]):
        counts[run["_stretch"]] = counts.get(run["_stretch"], 0) + run["n"]
        if run["part"] not in seen:
            seen.add(run["part"])
            starts.append((run["part"], before - run["first"]))
        before += run["n"]
    runs = deal(counts, ring_owners(shards), shards)
    # One row for each partition, and a few for each stretch, however many rows there are.
    parts = spark.createDataFrame(starts, "_part long, _shift long")
    dealt = spark.createDataFrame(runs, "_of int, _first long, _end long, shard int, _place long")
    number = F.col("_local") + F.col("_shift")
    return (stored.join(F.broadcast(parts), part == F.col("_part"))
            .join(F.broadcast(dealt), (F.col("_stretch") == F.col("_of")) & (number >= F.col("_first")) & (number < F.col("_end")))
            .select(*kept, "shard", (F.col("_place") + number - F.col("_first")).alias("slot")))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Per document: its size and checksum, its shard and its place there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_rows(docs, "text_hash", "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
