"""Which features a forest's score of a row comes from: exact Shapley values along the trees' paths.

A feature that isn't known is averaged over a split's two sides, by the training rows on each. A leaf then
counts with a product of one factor for each feature on its path, so its share for a feature depends only on
which of the path's conditions a row meets. These shares are worked out once for each leaf; rows only look them up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.session import ship_package, work_dir

ROWS_AT_ONCE = 128


class Forest:
    """The leaves of a two-class forest: conditions of their paths, at most ``width`` features each, and shares.

    ``nodes`` has a row for each node: tree, id, left, right (-1 in a leaf), feature, threshold, rows (that trained
    it) and value (the probability of class 1 there).
    """

    def __init__(self, nodes: pd.DataFrame, n_features: int):
        self.n_features, self.n_trees = n_features, nodes["tree"].nunique()
        paths = []
        for _, tree in nodes.groupby("tree"):
            node = {r.id: r for r in tree.itertuples()}
            open_nodes = [(node[0], {})]
            while open_nodes:
                at, path = open_nodes.pop()
                if at.left < 0:
                    paths.append((path, at.value))
                    continue
                low, high, share = path.get(at.feature, (-np.inf, np.inf, 1.0))
                for child, limits in ((node[at.left], (low, min(high, at.threshold))), (node[at.right], (max(low, at.threshold), high))):
                    open_nodes.append((child, path | {at.feature: (*limits, share * child.rows / at.rows)}))
        self.width = max((len(p) for p, _ in paths), default=0)
        size = (len(paths), self.width)
        # a path with fewer features is filled up with conditions that every row meets; their shares are 0
        self.feature, self.low, self.high, known = np.zeros(size, int), np.full(size, -np.inf), np.full(size, np.inf), np.ones(size)
        for i, (path, _) in enumerate(paths):
            for k, (feature, (low, high, share)) in enumerate(path.items()):
                self.feature[i, k], self.low[i, k], self.high[i, k], known[i, k] = feature, low, high, share
        values = np.array([v for _, v in paths])
        self.mean = float(values @ known.prod(axis=1)) / self.n_trees
        self.shares = self._shares(known) * values[:, None, None] / self.n_trees

    def _shares(self, known: np.ndarray) -> np.ndarray:
        """[leaf, met conditions as bits, condition]: Shapley values of a product of factors, 1 or 0 if the
        condition is known to be met or not, and its share of the training rows if unknown."""
        m = self.width
        met = np.arange(2**m)
        out = np.zeros((len(known), 2**m, m))
        for j in range(m):
            others = [k for k in range(m) if k != j]
            for size in range(m):
                weight = factorial(size) * factorial(m - size - 1) / factorial(m)
                for chosen in combinations(others, size):
                    bits = sum(1 << k for k in chosen)
                    rest = known[:, [k for k in others if k not in chosen]].prod(axis=1)
                    all_met = (met & bits) == bits
                    out[:, all_met, j] += weight * rest[:, None] * ((met[all_met] >> j & 1) - known[:, j, None])
        return out

    def explain(self, rows: np.ndarray) -> np.ndarray:
        """[row, feature]: what each feature adds to the row's probability of class 1, beside the mean."""
        out, leaf = np.zeros((len(rows), self.n_features)), np.arange(len(self.feature))
        for start in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[start : start + ROWS_AT_ONCE]
            met = np.zeros((len(part), len(leaf)), int)
            for k in range(self.width):
                x = part[:, self.feature[:, k]]
                met |= ((x > self.low[:, k]) & (x <= self.high[:, k])).astype(int) << k
            for k in range(self.width):
                order = np.argsort(self.feature[:, k], kind="stable")
                features, first = np.unique(self.feature[order, k], return_index=True)
                out[start : start + len(part), features] += np.add.reduceat(self.shares[leaf, met, k][:, order], first, axis=1)
        return out


def read_forest(model, spark) -> Forest:
    """The trees of a fitted random forest classifier, from the form in which Spark stores them."""
    path = f"{work_dir(spark)}/forest-{uuid.uuid4().hex}"
    model.save(path)
    stats = F.col("nodeData.impurityStats")
    nodes = spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        (stats[0] + stats[1]).alias("rows"), (stats[1] / (stats[0] + stats[1])).alias("value")).toPandas()  # as many as the forest has nodes
    return Forest(nodes, model.numFeatures)


def with_contributions(df: DataFrame, model, features: Sequence[str], out: str = "contributions", vector: str = "features") -> DataFrame:
    """Add a struct with the contribution of each feature to the forest's probability of class 1.

    The contributions of a row add up to its probability less the mean over the training rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    forest = spark.sparkContext.broadcast(read_forest(model, spark))  # its size depends on the number of trees and their depth alone

    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.explain(np.stack(rows.to_list()))) if len(rows) else [], dtype=object)

    found = df.withColumn("_found", explain(vector_to_array(vector)))
    return found.withColumn(out, F.struct(*[F.col("_found")[i].alias(f) for i, f in enumerate(features)])).drop("_found")
