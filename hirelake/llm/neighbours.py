"""Find the nearest embeddings by inner product, with an inverted multi-index.

1. The halves of all vectors are quantised separately, so that two short lists of centroids
   part the vectors into very many cells.
2. Each query visits pairs of centroids from the best summed score on, which a heap finds
   without scoring all pairs, until its cells hold a certain share of all vectors.
3. The vectors of these cells are ranked by their true inner products.

The share is measured on a sample: clustered embeddings need few cells, and ones that hardly
differ in density need many.  The index holds every vector; only its centroids and the share
come from the sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.text import quoted
from hirelake.runtime import reliable_checkpoint

NEAREST = 20
# Part of the true neighbours that queries of the sample must find.
RECALL = 0.97
CENTROIDS = 64
# Vectors that centroids and the share are fitted on, and those of them that are queries.
SAMPLE, SAMPLE_QUERIES = 20_000, 300
# Vectors, and queries, that one task compares.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 20_000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def centroids(vectors: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """k-means from evenly spaced vectors of the sample; an empty centroid stays where it was."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].copy()
    for _ in range(turns):
        nearest = _closest(vectors, centres)
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def _closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each pair of them holds."""

    first: np.ndarray
    second: np.ndarray
    share: float = 1.0
    held: np.ndarray | None = None

    def scores(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of each half with its centroids; those of a pair add up."""
        half = self.first.shape[1]
        return vectors[:, :half] @ self.first.T, vectors[:, half:] @ self.second.T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return _closest(vectors[:, :half], self.first) * len(self.second) + _closest(vectors[:, half:], self.second)

    def visit(self, first: np.ndarray, second: np.ndarray, wanted: int) -> tuple[list[int], float]:
        """Cells by falling summed score until they hold ``wanted`` vectors, and the last score."""
        rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
        first, second, held = first[rows].tolist(), second[columns].tolist(), self.held
        heap, found, visited, score = [(-first[0] - second[0], 0, 0)], 0, [], 0.0
        while heap and found < wanted:
            score, row, column = heap[0]
            # The next pair of the same row takes this one's place; a new row opens with its best.
            if column + 1 < len(columns):
                heapq.heapreplace(heap, (-first[row] - second[column + 1], row, column + 1))
            else:
                heapq.heappop(heap)
            if not column and row + 1 < len(rows):
                heapq.heappush(heap, (-first[row + 1] - second[0], row + 1, 0))
            cell = rows[row] * len(columns) + columns[column]
            if held[cell]:
                visited.append(cell)
                found += held[cell]
        return visited, -score


def fit_index(sample: np.ndarray, nearest: int = NEAREST, recall: float = RECALL) -> MultiIndex:
    """Centroids from a sample, and the share of vectors to visit for ``recall`` within it."""
    half = -(-sample.shape[1] // 2)
    count = max(1, min(CENTROIDS, len(sample) // 8))
    index = MultiIndex(centroids(sample[:, :half], count), centroids(sample[:, half:], count))
    asked = np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int)
    true = sample[asked] @ sample.T
    true[np.arange(len(asked)), asked] = -np.inf
    wanted = np.argsort(-true, axis=1, kind="stable")[:, :min(nearest, len(sample) - 1)]
    if wanted.size:
        first, second = index.scores(sample[asked])
        cells = index.cells(sample)
        visited = first[:, cells // len(index.second)] + second[:, cells % len(index.second)]
        # How many vectors lie in cells that are visited no later than a neighbour's.
        order = -np.sort(-visited, axis=1)
        places = [len(sample) - np.searchsorted(row[::-1], score, "left") for row, score in zip(order, np.take_along_axis(visited, wanted, 1))]
        index.share = float(np.quantile(np.concatenate(places), recall)) / len(sample)
    return index


def usable_vectors(vectors: DataFrame, *, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``vector`` of all rows that can be compared.

    Null, empty and zero vectors, ones with null or non-finite entries, and ones of another
    length than most have (of equally frequent ones the longest) are left out.
    """
    entries = F.col(quoted(vector))
    finite = F.forall(entries, lambda entry: F.coalesce(F.abs(entry) < float("inf"), F.lit(False)))
    rows = vectors.where(finite & F.exists(entries, lambda entry: entry != 0)).select(
        F.col(quoted(vec_id)).alias("vec_id"), entries.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows if usual is None else rows.where(F.size("vector") == usual["size"])


def _ranked(left: pa.Table, right: pa.Table, index: MultiIndex, nearest: int) -> pa.Table:
    """The nearest vectors of one block for each query, among the cells that it visits."""
    ids, vectors, cells = left["vec_id"].to_numpy(), _matrix(left["vector"]), left["cell"].to_numpy()
    order = np.argsort(cells, kind="stable")
    ids, vectors, cells = ids[order], vectors[order], cells[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    by_id, found = np.argsort(ids), []
    for upto in range(0, right.num_rows, 256):
        part = right.slice(upto, 256)
        asked, queries, least = part["vec_id"].to_numpy(), _matrix(part["vector"]), part["least"].to_numpy()
        first, second = index.scores(queries)
        scores = np.full((len(asked), len(ids)), -np.inf)
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            row, column = divmod(int(cells[start]), len(index.second))
            visiting = np.flatnonzero(first[:, row] + second[:, column] >= least)
            if len(visiting):
                scores[visiting, start:stop] = queries[visiting] @ vectors[start:stop].T
        own = by_id[np.searchsorted(ids, asked, sorter=by_id).clip(max=len(ids) - 1)]
        same = ids[own] == asked
        scores[np.flatnonzero(same), own[same]] = -np.inf
        limit = np.partition(scores, -nearest, axis=1)[:, -nearest] if len(ids) > nearest else np.full(len(asked), -np.inf)
        query, entry = np.nonzero((scores >= (limit - 1e-9 * np.abs(limit).clip(max=1e300))[:, None]) & (scores > -np.inf))
        # Equal vectors get equal scores: each product is summed up in the same order.
        found.append((asked[query], ids[entry], (queries[query] * vectors[entry]).sum(axis=1)))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, vector: str = "embedding", vec_id: str = "vec_id",
                    nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` for each row of ``queries``, but for the one with its own id.

    Both have integer ids that occur once.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product; equal scores are ranked by ``vec_id``.  See :func:`usable_vectors`
    for rows that take no part.  A query gets fewer rows only if there are fewer vectors.
    """
    spark, names = vectors.sparkSession, {"vector": vector, "vec_id": vec_id}
    # Of equal vectors only the lowest ids can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    every = reliable_checkpoint(usable_vectors(vectors, **names).withColumn("copy", F.row_number().over(copies))
                                .where(F.col("copy") <= nearest + 1).drop("copy"))
    count = every.count()
    id_type = every.schema["vec_id"].dataType.simpleString()
    result = f"query_id {id_type}, vec_id {id_type}, score double"
    if not count:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    by_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = every.where(by_hash <= 1e6 * SAMPLE / count).orderBy("vec_id").toArrow()
    index = fit_index(_matrix(sample["vector"]) if sample.num_rows else _matrix(every.limit(1).toArrow()["vector"]), nearest, recall)
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.cells(_matrix(batch.column(1))))],
                                             names=["vec_id", "vector", "cell"])

    kind = every.schema["vector"].dataType.simpleString()
    placed = reliable_checkpoint(every.mapInArrow(place, f"vec_id {id_type}, vector {kind}, cell long"))
    index.held = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in placed.groupBy("cell").count().collect():
        index.held[row["cell"]] = row["count"]
    # Neighbouring cells share a block, and a large cell has several.
    blocks = (np.cumsum(index.held) - index.held) // BLOCK_VECTORS
    last = np.maximum(blocks, (np.cumsum(index.held) - 1) // BLOCK_VECTORS)
    located = spark.createDataFrame([(cell, int(blocks[cell]), int(last[cell])) for cell in np.flatnonzero(index.held).tolist()],
                                    "cell long, first_block long, last_block long")
    wanted = int(max(index.share * count, 10 * (nearest + 1)))
    filled = spark.sparkContext.broadcast(index)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, reached = [], []
            for first, second in zip(*filled.value.scores(_matrix(batch.column(1)))):
                cells, score = filled.value.visit(first, second, wanted)
                least.append(score - 1e-9 * abs(score))
                reached.append(sorted({block for low, high in set(zip(blocks[cells].tolist(), last[cells].tolist()))
                                       for block in range(low, high + 1)}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.float64()), pa.array(reached, pa.list_(pa.int64()))],
                                             names=["vec_id", "vector", "least", "blocks"])

    asked = usable_vectors(queries, **names).where(F.size("vector") == index.first.shape[1] + index.second.shape[1])
    parts = 1 + asked.count() // BLOCK_QUERIES
    asked = (asked.mapInArrow(visit, f"vec_id {id_type}, vector {kind}, least double, blocks array<long>")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("block", F.explode("blocks")).drop("blocks"))
    spread = F.col("first_block") + F.pmod(F.xxhash64("vec_id"), F.col("last_block") - F.col("first_block") + 1)
    entries = (placed.join(F.broadcast(located), "cell").withColumn("block", spread)
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
               .select("vec_id", "vector", "cell", "block", "part"))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": left["vec_id"][:0], "vec_id": left["vec_id"][:0], "score": pa.array([], pa.float64())})
        return _ranked(left, right, filled.value, nearest)

    found = entries.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(rank, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
