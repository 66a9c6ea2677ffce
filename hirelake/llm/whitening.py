"""Whiten embeddings: project them on their strongest directions, with unit variance in each.

Entries are turned into whole numbers first, so sums over any number of vectors are exact,
and equal vectors count once in what is fitted:

1. Each task keeps the eigenvalues and eigenvectors of the scatter of its vectors, centred on
   their mean.  A block of vectors is condensed to as many rows as there are dimensions, and
   each row changes the spectrum by a rank-one update: its secular equation is solved
   between the old eigenvalues, and directions that the row does not touch are left out.
2. The spectra of tasks are joined in the same way, in groups of bounded size.
3. The covariance is measured once more on that basis, over all vectors, and its small
   eigenproblem turns the basis into the directions to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.text import quoted
from hirelake.runtime import reliable_checkpoint

COMPONENTS = 4
# Entries are multiplied by this and rounded down.
SCALE = 256
# Spectra, or tables of sums, that one task puts together.
FAN_IN = 16


def rank_one_update(values: np.ndarray, basis: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``row`` is added to a scatter matrix."""
    part = row @ basis
    size = np.linalg.norm(part)
    least = 8 * np.finfo(float).eps * max(values[-1], size * size, 1e-300)
    basis = basis.copy()
    # Deflation: of directions with equal eigenvalues only one, turned towards the row, changes.
    last = -1
    for at in np.flatnonzero(np.abs(part) * size > least):
        if last >= 0:
            length = np.hypot(part[last], part[at])
            cosine, sine = part[at] / length, part[last] / length
            if (values[at] - values[last]) * abs(cosine * sine) <= least:
                basis[:, [last, at]] = basis[:, [last, at]] @ np.array([[cosine, sine], [-sine, cosine]])
                part[last], part[at] = 0, length
        last = at
    active = np.flatnonzero(np.abs(part) * size > least)
    if not len(active):
        return values, basis
    poles, weights = values[active], part[active] ** 2
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles[None, :] - poles[:, None]
    # Each root lies between its pole and the next one; it is sought from the nearer of the two.
    middle = 1 + (weights / (apart - gaps[:, None] / 2)).sum(axis=1)
    upper = (middle < 0) & (np.arange(len(active)) < len(active) - 1)
    origin = np.arange(len(active)) + upper
    apart = poles[None, :] - poles[origin][:, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps)
    for _ in range(60):
        shift = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 + (weights / (apart - shift[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, shift), np.where(above, shift, high)
    shift = np.where(upper, low, high)
    distance = apart - shift[:, None]
    distance[distance == 0] = np.finfo(float).tiny
    # Weights that have exactly these roots give orthogonal eigenvectors.
    between = poles[None, :] - poles[:, None]
    np.fill_diagonal(between, 1)
    exact = np.exp((np.log(np.abs(distance)).sum(axis=0) - np.log(np.abs(between)).sum(axis=0)) / 2)
    turned = (np.copysign(exact, part[active]) / distance).T
    basis[:, active] = basis[:, active] @ (turned / np.linalg.norm(turned, axis=0))
    values = values.copy()
    values[active] = poles[origin] + shift
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


@dataclass
class Spectrum:
    """Number, mean, and centred scatter (as eigenvalues and eigenvectors) of vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def join(self, count: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``count`` vectors with this mean, whose centred scatter is that of ``rows``."""
        shift = (mean - self.mean) * np.sqrt(self.count * count / (self.count + count))
        for row in (*rows, shift):
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.mean = self.mean + (mean - self.mean) * (count / (self.count + count))
        self.count += count

    def add(self, vectors: np.ndarray) -> None:
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        self.join(len(vectors), mean, np.linalg.qr(centred, mode="r") if len(vectors) > len(mean) else centred)


def _matrix(column: pa.Array, kind) -> np.ndarray:
    """Equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _put_together(parts: DataFrame, tasks: int, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """Merge one row per task, in groups of ``FAN_IN``, until one row is left."""
    while tasks > 1:
        parts = (parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
                 .groupBy("part").applyInPandas(merge, parts.schema))
        tasks = -(-tasks // FAN_IN)
    return parts.toPandas()


@dataclass
class Whitening:
    """What turns whole-numbered vectors into whitened ones."""

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates; those along a direction without variance are not a number."""
        mean = np.array([total / self.count for total in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (vectors - mean) @ self.directions * scale

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Squared length of each vector's count-fold distance from the sums, exactly."""
        most = self.count * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums))
        # Python's integers take over where 64 bits may not be enough.
        kind = np.int64 if most * most * len(self.sums) < 2 ** 63 else object
        apart = vectors.astype(kind) * self.count - np.array(self.sums, kind)
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct ``x`` of ``vectors``, arrays of equally many longs; None without any."""
    spark = vectors.sparkSession
    fitted = reliable_checkpoint(vectors.select("x").distinct())
    first = fitted.first()
    if first is None:
        return None
    size, tasks = len(first["x"]), fitted.rdd.getNumPartitions()
    placed = fitted.select(F.spark_partition_id().alias("part"), "x")

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part, sums = Spectrum.empty(size), 0, [0] * size
        for batch in batches:
            if batch.num_rows:
                part, rows = batch.column(0)[0].as_py(), _matrix(batch.column(1), np.int64)
                found.add(rows.astype(float))
                # High and low halves apart, so that no sum exceeds 64 bits.
                halves = zip((rows >> 32).sum(axis=0).tolist(), (rows & 0xFFFFFFFF).sum(axis=0).tolist())
                sums = [total + (high << 32) + low for total, (high, low) in zip(sums, halves)]
        if found.count:
            yield pa.RecordBatch.from_pandas(_as_row(part, found, sums), schema=None, preserve_index=False)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        found, sums = Spectrum.empty(size), [0] * size
        for row in rows.sort_values("count", ascending=False).itertuples():
            scaled = np.array(row.basis).reshape(size, size) * np.sqrt(np.maximum(row.values_, 0))
            found.join(row.count, np.array(row.mean), scaled.T[np.array(row.values_) > 0])
            sums = [total + int(more) for total, more in zip(sums, row.sums)]
        return _as_row(int(rows["part"].iloc[0]), found, sums)

    joined = _put_together(placed.mapInArrow(spectrum, (
        "part int, count long, mean array<double>, values_ array<double>, basis array<double>, sums array<string>")),
        tasks, join).iloc[0]
    count, sums, basis = int(joined["count"]), [int(total) for total in joined["sums"]], np.array(joined["basis"]).reshape(size, size)
    mean = np.array([total / count for total in sums])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, products = 0, np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                part = batch.column(0)[0].as_py()
                turned = (_matrix(batch.column(1), np.int64) - mean) @ basis
                products += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "products": [products.ravel()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"].iloc[:1], "products": [np.sum(rows["products"].tolist(), axis=0)]})

    products = _put_together(placed.mapInArrow(measure, "part int, products array<double>"), max(tasks, 2), add)
    covariance = np.array(products["products"].iloc[0]).reshape(size, size) / count
    values, turn = np.linalg.eigh(covariance)
    strongest = slice(None, -components - 1, -1)
    variances, total = values[strongest], values.clip(0).sum()
    # What rounding leaves of a direction in which no vector differs.
    variances = np.where(variances > 1e-12 * total, variances, 0)
    made = Whitening(count, sums, variances, (basis @ turn)[:, strongest], variances / total if total else np.full(len(variances), np.nan))
    shared = spark.sparkContext.broadcast(made)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"w": list(shared.value.apply(_matrix(batch.column(0), np.int64)))})

    whitened = fitted.mapInArrow(whiten, "w array<double>")
    pairs = [(i, j) for i in range(len(variances)) for j in range(i + 1) if variances[i] > 0 and variances[j] > 0]
    if pairs:
        measured = whitened.agg(*[F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) for i, j in pairs]).first()
        made.identity_error = max(abs(found - (i == j)) for found, (i, j) in zip(measured, pairs))
    return made


def _as_row(part: int, found: Spectrum, sums: list[int]) -> pd.DataFrame:
    return pd.DataFrame({"part": np.array([part], np.int32), "count": [found.count], "mean": [found.mean], "values_": [found.values],
                         "basis": [found.basis.ravel()], "sums": [[str(total) for total in sums]]})


def whole_numbered(vectors: DataFrame, *, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole numbers.

    Rows whose vector is null, empty, or holds null or non-finite entries are left out, and so
    are those of another length than most vectors have (of equally frequent ones the longest).
    """
    entries = F.col(quoted(vector))
    usable = F.forall(entries, lambda entry: F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(usable & (F.size(entries) > 0)).select(
        F.col(quoted(vec_id)).alias("vec_id"), F.transform(entries, lambda entry: F.floor(entry.cast("double") * SCALE)).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows if usual is None else rows.where(F.size("x") == usual["size"])


def whiten(vectors: DataFrame, *, vector: str = "embedding", vec_id: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable vector, one row for each component, strongest first.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (see
    :meth:`Whitening.deviations`), ``whitened`` (null along directions without variance),
    ``explained`` (the component's share of all variance, null if there is none) and
    ``identity_error``, how far the covariance of the whitened vectors is from the identity at most.
    Repeated rows each keep theirs; a table without usable vectors gives no row.
    """
    rows = whole_numbered(vectors, vector=vector, vec_id=vec_id)
    made = fit_whitening(rows, components)
    shared = vectors.sparkSession.sparkContext.broadcast(made)
    kind = rows.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _matrix(batch.column(1), np.int64)
            whitened = model.apply(found)
            each = whitened.shape[1]
            number = np.tile(np.arange(each), len(found))
            repeated = np.repeat(np.arange(len(found)), each)
            deviations = pa.array([Decimal(value) for value in model.deviations(found)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(repeated)), pa.array(number + 1, pa.int32()),
                pa.array(np.full(len(number), model.count)), deviations.take(pa.array(repeated)),
                pa.array(whitened.ravel(), from_pandas=True), pa.array(model.explained[number], from_pandas=True),
                pa.array(np.full(len(number), model.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation decimal(38,0), "
                                "whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened coordinates of every embedding."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
