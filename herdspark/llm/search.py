"""Exact search for the vectors with the greatest inner products, by statistics of segments.

A vector is cut into segments, each described by its mean and by how far its components deviate from it.
Two vectors are at least as far apart as these statistics are; with the lengths known, that bounds their
inner product from above: the sum over segments of length * (mean * mean + deviation * deviation). Bounds
come from one segment at first, then from ever shorter ones, for the vectors that can still be among a
query's best. Only for those left after the shortest segments are inner products computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.llm.vectors import finite, matrix

#: Components are multiplied by this and rounded down before they are compared.
STEPS = 256
BEST = 5
#: Vectors that a task holds at a time; the queries pass by them.
TILE_ROWS = 16384
QUERY_ROWS = 128
#: Bounds may be this much too low by rounding, as a share of the product of the vectors' lengths.
SLACK = 1e-12


def segment_lengths(size: int) -> list[int]:
    """The lengths of segments from coarse to fine: a quarter of the one before, 2 at last."""
    lengths = [max(size, 1)]
    while lengths[-1] > 2:
        lengths.append(max(2, lengths[-1] // 4))
    return lengths


def statistics(rows: np.ndarray, length: int) -> np.ndarray:
    """Each row's segment means and deviations, scaled so that the product of two rows' statistics is at
    least the product of the rows."""
    starts = np.arange(0, rows.shape[1], length)
    sizes = np.diff(np.append(starts, rows.shape[1]))
    means = np.add.reduceat(rows, starts, axis=1) / sizes
    deviations = np.sqrt(np.add.reduceat((rows - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1))
    return np.concatenate((means * np.sqrt(sizes), deviations), axis=1)


class Tile:
    """Vectors that queries are compared with."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.rows = ids[order], rows[order]
        self.levels = [statistics(self.rows, n) for n in segment_lengths(rows.shape[1])] if rows.shape[1] else []
        self.longest = np.sqrt((self.rows**2).sum(axis=1).max(initial=0))

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id and the ids and inner products of its ``k`` best vectors, those with its own id left out."""
        slack = SLACK * self.longest * np.sqrt((queries**2).sum(axis=1))
        least = np.full(len(ids), -np.inf)  # a query's k-th best product so far
        alive = np.arange(len(self.ids))
        possible = np.ones((len(ids), len(alive)), bool)
        for length, level in zip(segment_lengths(queries.shape[1]), self.levels):
            bounds = statistics(queries, length) @ level[alive].T
            bounds[ids[:, None] == self.ids[alive]] = -np.inf
            if len(alive) > k:
                likely = np.argpartition(-bounds, k, axis=1)[:, :k]
                products = np.einsum("qd,qkd->qk", queries, self.rows[alive[likely]])
                products[np.isneginf(np.take_along_axis(bounds, likely, axis=1))] = -np.inf
                least = np.maximum(least, products.min(axis=1))
            possible = bounds >= (least - slack)[:, None]
            some = possible.any(axis=0)
            alive, possible = alive[some], possible[:, some]
        for own, query, rows in zip(ids.tolist(), queries, possible):
            found = alive[rows]
            found = found[self.ids[found] != own]
            products = self.rows[found] @ query
            order = np.argsort(-products, kind="stable")[:k]  # rows are in the order of their ids
            yield own, self.ids[found[order]], products[order]


def top_matches(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = BEST,
                steps: int = STEPS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` best matches of every row of ``vectors`` for which ``is_query`` holds, among all other rows:
    (query_id, rank from 1, the id, score), where the score is the inner product of the vectors' components
    times ``steps``, rounded down. Equal scores are ranked by id.

    Rows with a null id, and vectors that are null or hold a null or non-finite component, take no part; of
    rows that share an id the one with the smallest vector does. Only vectors of one length are compared. A
    query with fewer than ``k`` others gets them all. Scores are exact up to 2**53; beyond that they are
    rounded and end at the greatest long. Every vector is sent to one task and every query to one task for
    each ``tile_rows`` vectors, where queries pass by without being gathered.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("query")).where(F.col("id").isNotNull() & finite("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")).withColumn("size", F.size("vector")))
    tiles = rows.groupBy("size").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    rows = rows.join(tiles, "size")
    asked = rows.where("query").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = (rows.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int")).withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
             .select("size", "tile", "asks", "id", "vector").repartition("size", "tile").sortWithinPartitions("size", "tile", "asks"))

    def whole(vectors: pa.Array) -> np.ndarray:
        return np.floor(np.clip(matrix(vectors) * steps, -1e150, 1e150))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, tile = None, [], None
        for batch in batches:
            places = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("size", "tile", "asks")])
            cuts = [0, *(np.flatnonzero((np.diff(places.astype(np.int64)) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                part, place = batch.slice(start, stop - start), tuple(places[:2, start].tolist())
                ids = part["id"].to_numpy()
                if not places[2, start]:
                    now, held, tile = place, [*(held if place == now else []), (ids, whole(part["vector"]))], None
                elif place == now:
                    tile = tile or Tile(*map(np.concatenate, zip(*held)))
                    queries = whole(part["vector"])
                    for i in range(0, len(ids), QUERY_ROWS):
                        for own, found, products in tile.best(ids[i : i + QUERY_ROWS], queries[i : i + QUERY_ROWS], k):
                            yield pa.record_batch([np.full(len(found), own), found, np.clip(products, -(2.0**63), 2.0**63 - 1024).astype(np.int64)], ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(compare, "query_id long, id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
