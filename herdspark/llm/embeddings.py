"""Near-duplicate embeddings: all pairs of a label with a cosine above a threshold, compared tile by tile.

Vectors are turned to their principal axes, the widest first. Two tiles are compared over the leading
axes at first; what the other axes can add is at most the product of the two vectors' lengths in them.
Rows and columns that can't reach the threshold with any partner are dropped before the next axes are
added, so most tiles end after a small part of the work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm.components import components
from herdspark.llm.store import stored

COSINE = 0.93
TILE_ROWS = 1024
#: Axes added at a time.
AXES = 16
#: The axes are fitted to at most so many vectors; they decide the speed, never the result.
SAMPLE_ROWS = 4000
#: Rounding may not drop a pair at the threshold.
SLACK = 1e-9


def unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # else squares of tiny or huge numbers are lost
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(rows: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, the one with the greatest spread first."""
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def linked(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that may have partners, and which of them have a cosine of at least ``least``."""
    rows, columns = np.arange(len(left)), np.arange(len(right))
    rest = lambda x, done: np.sqrt(np.einsum("ij,ij->i", x[:, done:], x[:, done:]))
    for done in range(AXES, left.shape[1], AXES):
        a, b = left[rows], right[columns]
        possible = a[:, :done] @ b[:, :done].T + np.outer(rest(a, done), rest(b, done)) >= least - SLACK
        rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
        if not len(rows):
            break
    return rows, columns, left[rows] @ right[columns].T >= least


def roots(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """(id, smallest id reached) for everything linked in a tile pair; ``left`` and ``right`` are ids."""
    a, b = left.copy(), right.copy()
    none = np.iinfo(np.int64).max
    while True:
        to_b = np.minimum(b, np.where(links, a[:, None], none).min(axis=0, initial=none))
        to_a = np.minimum(a, np.where(links, to_b[None, :], none).min(axis=1, initial=none))
        if (to_a == a).all() and (to_b == b).all():
            return [(i, r) for i, r in zip(np.concatenate((left, right)).tolist(), np.concatenate((a, b)).tolist()) if i != r]
        a, b = to_a, to_b


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                    cosine: float = COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row for each vector: its id, ``n_links`` (other vectors of its label with at least this
    cosine), ``component_id`` (the smallest id it reaches by links) and ``kept``, whether that is its own.

    Vectors without a label or id, null and zero vectors and vectors with a null or non-finite component
    link with nothing. Vectors of different lengths aren't compared. Equal vectors are compared once and
    counted as often as they occur. The work grows with the square of a label's different vectors: each
    is sent to as many tasks as its label has tiles, and no task holds more than two tiles.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.exists("vector", lambda x: x != 0))
    distinct = stored(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    sizes = distinct.groupBy("label", F.size("vector").alias("axes")).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))

    sample: dict[int, list] = {}
    for row in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toLocalIterator():
        sample.setdefault(len(row[0]), []).append(row[0])
    axes = {n: principal_axes(unit_rows(pa.array(x, pa.list_(pa.float64())))) for n, x in sample.items()}

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        turned = unit_rows(table["vector"].combine_chunks())
        turned = turned @ axes[turned.shape[1]] if turned.shape[1] in axes else turned
        ids, copies, tile = (table[c].to_numpy() for c in ("id", "copies", "tile"))
        left = tile == table["low"][0].as_py()
        right = ~left if table["low"][0] != table["high"][0] else left
        i, j, links = linked(turned[left], turned[right], cosine)
        a, b = ids[left][i], ids[right][j]
        links &= a[:, None] != b
        found = {x: 0 for x in ()}
        for own, counts in ((a, links @ copies[right][j]),) + (((b, copies[left][i] @ links),) if right is not left else ()):
            for x, n in zip(own.tolist(), counts.tolist()):
                if n:
                    found[x] = found.get(x, 0) + n
        root = dict(roots(links, a, b))
        return pa.table({"id": pa.array(list(found), pa.int64()), "links": pa.array(list(found.values()), pa.int64()),
                         "root": pa.array([root.get(x, x) for x in found], pa.int64())})

    tiled = distinct.withColumn("axes", F.size("vector")).join(sizes, ["label", "axes"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    sent = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "axes", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "copies", "vector")
    links = stored(sent.groupBy("label", "axes", "low", "high").applyInArrow(compare, "id long, links long, root long"), "links")

    groups = components(links, "id", "root")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    by_vector = (distinct.join(counted, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                 .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.withColumn("usable", usable).join(by_vector.withColumn("usable", F.lit(True)), ["usable", "label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))
