"""Derived tables kept current from streams of the three raw tables.

One streaming query reads the raw export folders as a single tagged stream.
Its ``foreachBatch`` handler is one incremental warehouse run, numbered by the
batch id: it lands the batch's raw rows as partitions of that run, brings the kept
tables up to date, writes any metric outputs from the new mart, and records the run.
Spark replays an unfinished batch with the same files, and the run replaces the same
partitions, so stops and restarts neither lose nor double rows.  Late rows of any age are
handled, since every update is keyed by application or slot rather than by arrival.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.plans.incremental import RUN, IncrementalWarehouse
from hirelake.schemas import RAW_TABLES
from hirelake.sources.partitions import overwrite_partition, read_partitions
from hirelake.streaming.sources import rows_of, tagged_raw_streams

# A metric output: a function of the current hiring mart.
MartOutput = Callable[[DataFrame], DataFrame]


class StreamingWarehouse:
    """Kept tables and outputs under ``root``, fed by micro-batches of raw rows."""

    def __init__(self, spark: SparkSession, root: str, parts: Sequence[str],
                 outputs: dict[str, MartOutput] | None = None, period: str = "month"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.outputs = outputs or {}
        needed = set(parts) | ({"mart"} if self.outputs else set())
        self.warehouse = IncrementalWarehouse(spark, self.root, parts=sorted(needed), period=period)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function: one warehouse run per micro-batch."""
        run, folder = batch_id + 1, f"{self.root}/raw"
        # Written in one pass, so the batch is read once and never held in memory.
        overwrite_partition(batch, folder, "run", run)
        landed = read_partitions(self.spark, folder, StructType([*batch.schema, RUN]), "run")
        new = {table: rows_of(landed.where(F.col("run") == run), table) for table in RAW_TABLES}
        old = {table: rows_of(landed.where(F.col("run") < run), table) for table in RAW_TABLES}
        self.warehouse.apply(run, new, old)
        self.warehouse.commit(run, {})
        for name, output in self.outputs.items():
            output(self.warehouse.table("dm_hiring_process")).write.mode("overwrite").parquet(f"{self.root}/outputs/{name}")

    def table(self, name: str) -> DataFrame:
        """A kept table or output as of the last completed batch."""
        if name in self.outputs:
            return self.spark.read.parquet(f"{self.root}/outputs/{name}")
        return self.warehouse.table(name)

    def run(self, folders: dict[str, str], checkpoint: str,
            max_files_per_trigger: int | None = None, available_now: bool = True):
        """Process the files in ``folders`` (table -> folder) from ``checkpoint``.

        With ``available_now`` the query stops once the files present are done,
        as a scheduled job would; otherwise it keeps running every minute and
        the query handle is returned.
        """
        stream = tagged_raw_streams(self.spark, folders, max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", checkpoint))
        if not available_now:
            return writer.trigger(processingTime="1 minute").start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
