"""Whitens embeddings: centred, turned to their main directions, and scaled to variance 1 along each.

Entries are rounded down to a grid of 1/256, and each distinct vector counts
once in the mean and the covariance, so copies don't tilt the result. Every
task sums its own vectors' products; Spark adds the sums up. Only the
covariance itself, whose size depends on the vectors' length alone, reaches
the driver, and only the mean and a few components go back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.eigen import EPSILON, leading_eigenpairs
from tillroll.llm.texts import carried, column, written

GRID = 256


@dataclass
class Whitening:
    """What the distinct vectors have in common; components are the rows of ``components``."""

    n: int
    sums: np.ndarray  # exact, one for each dimension
    components: np.ndarray
    variances: np.ndarray  # falling, one for each component
    total_variance: float
    identity_error: float = 0.0

    @property
    def scales(self) -> np.ndarray:
        """The deviation along each component; NaN where the vectors don't vary."""
        varies = self.variances > 16 * EPSILON * self.total_variance
        return np.sqrt(np.where(varies, self.variances, np.nan))

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.n, 1)) @ self.components.T / self.scales


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """Rows with a vector of finite numbers, and that vector as whole numbers in ``_x``."""
    v = column(vector)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf")))
    return rows.where(v.isNotNull() & finite).withColumn("_x", F.transform(v, lambda c: F.floor(c.cast("double") * GRID)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as a matrix, one vector a row."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str, size: int) -> np.ndarray:
    """Add up ``measure``, an array of ``size`` numbers, over all batches of ``_x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    parts = vectors.select("_x").mapInArrow(run, f"place long, total {kind}")
    found = parts.groupBy("place").agg(F.sum("total")).collect()  # one row for each entry of the array
    result = np.zeros(size, np.int64 if kind == "long" else float)
    for place, total in found:
        result[place] = total
    return result


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening:
    """Learn the whitening from the distinct vectors of ``rows``, after rounding.

    Vectors of another length than most (the longest of equally common
    lengths) are left out. The driver holds one matrix of length times length.
    """
    distinct = written(on_grid(rows, vector).select("_x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = lengths or (0, 0)
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.empty((0, 0)), np.empty(0), 0.0)
    distinct = distinct.where(F.size("_x") == size)
    sums = summed(distinct, lambda x: x.sum(axis=0), "long", size)
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return (centred.T @ centred)[upper]

    covariance = np.zeros((size, size))
    covariance[upper] = summed(distinct, products, "double", len(upper[0])) / n
    covariance += np.triu(covariance, 1).T
    variances, vectors = leading_eigenpairs(covariance, components)
    model = Whitening(n, sums, vectors, variances, float(np.trace(covariance)))

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = np.nan_to_num(model.whiten(x))
        return (w.T @ w).ravel()

    k = len(variances)
    off = summed(distinct, whitened_products, "double", k * k).reshape(k, k) / n - np.diag((~np.isnan(model.scales)).astype(float))
    model.identity_error = float(np.abs(off).max())
    return model


def deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Each row's sum of (n * x - sum)^2, exact; None if it does not fit a long."""
    rough = ((x * float(model.n) - model.sums) ** 2).sum(axis=1)
    safe = rough < 2.0**62
    moved = np.where(safe[:, None], x, 0) * model.n - model.sums
    exact = (moved * moved).sum(axis=1)
    result = exact.tolist()
    for i in np.nonzero(~safe)[0]:
        total = sum((model.n * int(a) - int(s)) ** 2 for a, s in zip(x[i], model.sums, strict=True))
        result[i] = total if total < 1 << 63 else None
    return result


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding", keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``whitened``, one number for each component, and ``deviation`` from the mean.

    Rows whose vector is null, holds nulls or numbers that aren't finite, or
    has another length than the fitted ones are left out; repeated rows stay.
    Components along which the fitted vectors don't vary give null. An empty
    table gives an empty one; columns named like the new ones are replaced.
    ``deviation`` is the sum over dimensions of (n * x - S)^2, for n distinct
    vectors with sums S; null if it does not fit a long.
    """
    names = carried(rows, keep, ["whitened", "deviation"])
    good = on_grid(rows, vector).where(F.size("_x") == len(model.sums)) if model.n else on_grid(rows, vector).where(F.lit(False))
    made = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    schema = T.StructType([*[T.StructField(c, rows.schema[c].dataType) for c in names], *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0))
                flat = pa.array(model.whiten(x).ravel(), from_pandas=True)  # NaN becomes null
                starts = np.arange(len(x) + 1, dtype=np.int32) * len(model.components)
                new = [pa.ListArray.from_arrays(pa.array(starts), flat), pa.array(deviations(x, model), pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=[*names, "whitened", "deviation"])

    return good.select("_x", *[column(c) for c in names]).mapInArrow(run, schema)
