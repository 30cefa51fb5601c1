"""Whitening of embeddings: their leading principal components, each scaled to variance one.

Components are counted in whole steps, so sums over all vectors are exact however they are split into
tasks. Tasks return sums of products only; the eigenvectors of the covariance come from ``eigen``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.eigen import leading
from herdspark.llm.vectors import finite, matrix

COMPONENTS = 8
#: A vector's component c counts as floor(STEPS * c) + OFFSET.
STEPS = 1024
OFFSET = 100_000
#: Greater numbers end here.
LARGEST = 2.0**62
COLUMNS = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole(vectors: pa.Array, steps: int, offset: int) -> np.ndarray:
    return np.clip(np.floor(matrix(vectors) * steps) + offset, -LARGEST, LARGEST)


def summed_products(rows: DataFrame, pair: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The sum over all vectors of left^T right, where ``pair`` makes the matrices left and right of a batch.

    A task sends one number for each cell, so what reaches the driver depends on the vectors' length alone.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                left, right = pair(batch["vector"])
                total = total + left.T @ right
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "total"])

    cells = rows.select("vector").mapInArrow(add, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (cells[c].to_numpy() for c in ("i", "j", "total"))
    out = np.zeros((i.max() + 1, j.max() + 1))
    out[i, j] = total
    return out


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack((rows, np.ones((len(rows), 1))))


def squared_deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row the sum of (n * x - sum) ** 2 over its components, as whole numbers of any size."""
    top = np.abs(rows).max(initial=0)
    kind = np.int64 if top * max(top, np.abs(sums).max(initial=0)) * rows.shape[1] < 2**62 else object
    x, s = (np.vectorize(int, otypes=[object])(a) if kind is object and a.size else a.astype(kind) for a in (rows, sums))
    squares, products, rest = (x * x).sum(axis=1).astype(object), (x * s).sum(axis=1).astype(object), sum(int(v) ** 2 for v in sums)
    return [min(v, 10**38 - 1) for v in n * n * squares - 2 * n * products + rest]


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = COMPONENTS, steps: int = STEPS, offset: int = OFFSET) -> DataFrame:
    """Each vector's ``k`` leading components: a row for each vector and component, with

    * ``component`` from 1, by falling variance, and ``whitened``, the vector's value in it;
    * ``n``, the number of vectors, and ``deviation``, the sum over the axes of (n * x - sum of x) ** 2;
    * ``explained``, the component's share of all variance;
    * ``identity_error``, how far the covariance of all whitened values is from the identity at most.

    All rows count, also repeated ones and those without an id, but not vectors that are null or hold a null
    or non-finite component, nor those that are not of the most frequent length (of two such the greater).
    Vectors with fewer than ``k`` axes have as many components. A component in which nothing varies has no
    whitened value, and takes no part in the error; without any variance ``explained`` is null too. Deviations are
    exact while sums of x stay below 2**53, and end at 10**38 - 1.
    """
    usable = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(finite("vector"))
    common = usable.groupBy(F.size("vector").alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    id_type = vectors.schema[id_column].dataType.simpleString()
    if not common:
        return vectors.sparkSession.createDataFrame([], f"`{id_column}` {id_type}, {COLUMNS}")
    size, n = common
    rows = usable.where(F.size("vector") == size)

    def plain(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = whole(vectors, steps, offset)
        return np.ones((len(x), 1)), x

    centre = np.rint(summed_products(rows, plain)[0] / n)

    def centred(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = with_one(whole(vectors, steps, offset) - centre)
        return x, x

    products = summed_products(rows, centred)
    sums = products[-1, :-1]
    covariance = products[:-1, :-1] / n - np.outer(sums / n, sums / n)
    variances, axes = leading(covariance, k)
    varied = variances > size * np.finfo(float).eps * max(variances.max(initial=0), 0)
    scaled = axes[:, varied] / np.sqrt(variances[varied])

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - sums / n) @ scaled

    def outcome(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        w = with_one(whitened(whole(vectors, steps, offset) - centre))
        return w, w

    error = None
    if varied.any():
        found = summed_products(rows, outcome)
        means = found[-1, :-1] / n
        error = float(np.abs(found[:-1, :-1] / n - np.outer(means, means) - np.eye(len(means))).max())
    total = float(np.trace(covariance))
    explained = [float(v) / total if total > 0 else None for v in variances]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(variances)
        for batch in batches:
            x = whole(batch["vector"], steps, offset) - centre if batch.num_rows else np.zeros((0, size))
            values = np.zeros((len(x), count))
            values[:, varied] = whitened(x)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.record_batch([
                batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                pa.array(squared_deviations(x, n, sums), pa.decimal128(38, 0)).take(pa.array(each)), pa.array(values.ravel(), mask=np.tile(~varied, len(x))),
                pa.array(explained * len(x), pa.float64()), pa.array([error] * len(each), pa.float64())],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(describe, f"`{id_column}` {id_type}, {COLUMNS}")
