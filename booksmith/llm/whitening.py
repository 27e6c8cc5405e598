"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Spark finds the distinct vectors, their sums and their covariance; only matrices of the size of one
vector's dimensions reach the driver, which finds the components and sends them back to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booksmith.llm.eigen import leading_eigenpairs
from booksmith.llm.staging import staged


@dataclass(frozen=True)
class Whitening:
    #: How many distinct vectors it was fitted on, and the sums of their entries (exact for whole numbers).
    count: int
    sums: np.ndarray
    #: Variance along each component, falling, and that of all dimensions together.
    variances: np.ndarray
    total_variance: float
    #: One unit vector per column.
    components: np.ndarray
    #: The largest entry of |C - I|, where C is the covariance of the whitened vectors it was fitted on.
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows: one column per component."""
        return (vectors - self.sums / max(self.count, 1)) @ self.components / np.sqrt(self.variances)


def _rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    # Spark orders NaN above infinity.
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], dimensions: int) -> np.ndarray:
    """The sum of `part` (some rows of `width` numbers) over blocks of all vectors.

    Every task adds up its own blocks; the tasks' sums are then added row by row, in as many tasks as there are rows.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch.column(0), dimensions))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "sums": pa.array(list(total), pa.list_(pa.float64()))})

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), _rows(batch.column(1), width), strict=True):
                totals[row] = totals.get(row, 0) + sums
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(totals), pa.int32()), "sums": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    schema = "row int, sums array<double>"
    found = vectors.mapInArrow(of_task, schema).repartition("row").mapInArrow(of_rows, schema).collect()
    return np.array([r["sums"] for r in sorted(found, key=lambda r: r["row"])])


def fit(embeddings: DataFrame, vector: str, components: int) -> Whitening:
    """Fits on each distinct vector of the column `vector` once, however many rows hold it.

    Vectors that are null, or hold a null or an entry that isn't finite, are left out; so are those of
    another length than most (of equally common lengths, the longest counts). Directions without variance
    give no component, so there may be fewer than asked for: none for a single distinct vector or none at all.
    """
    distinct = staged(embeddings.where(usable(F.col(vector)) & (F.size(vector) > 0)).select(F.col(vector).alias("vector")).distinct(), "vectors")
    lengths = distinct.groupBy(F.size("vector").alias("dimensions")).count().orderBy(F.desc("count"), F.desc("dimensions")).first()
    if lengths is None:
        return Whitening(0, np.zeros(0), np.zeros(0), 0.0, np.zeros((0, 0)))
    dimensions, count = lengths
    distinct = distinct.where(F.size("vector") == dimensions)
    sums = distinct.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("total")).orderBy("at").collect()
    sums = np.array([r["total"] for r in sums])
    mean = sums / count

    def products(rows: np.ndarray) -> np.ndarray:
        return (rows - mean).T @ (rows - mean)

    covariance = _summed(distinct, dimensions, products, dimensions) / count
    variances, vectors = leading_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    real = variances > total * dimensions * np.finfo(float).eps
    found = Whitening(count, sums, variances[real], total, vectors[:, real])
    if not real.any():
        return found

    def whitened_products(rows: np.ndarray) -> np.ndarray:
        return found.apply(rows).T @ found.apply(rows)

    error = _summed(distinct, int(real.sum()), whitened_products, dimensions) / count - np.eye(int(real.sum()))
    return Whitening(count, sums, found.variances, total, found.components, float(np.abs(error).max()))


def whiten(vector: Column | str, model: Whitening) -> Column:
    """The whitened vector: an array with one double per component, or null where `fit` would leave the vector out."""
    @F.arrow_udf("array<double>")
    def whitened(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            there = vectors.is_valid()
            known = model.apply(_rows(vectors.drop_null(), len(model.sums))) if len(model.sums) else np.zeros((0, 0))
            ends = np.concatenate(([0], np.cumsum(there.to_numpy(zero_copy_only=False)))) * known.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(known.ravel()), mask=pc.invert(there))

    vector = F.col(vector) if isinstance(vector, str) else vector
    return whitened(F.when(usable(vector) & (F.size(vector) == len(model.sums)) & (F.size(vector) > 0), vector))
