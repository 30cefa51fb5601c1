"""Straight-line regression with a random level per group, fitted by restricted maximum likelihood.

Given the ratio of the two variances, every quantity of the fit is a sum over groups that depends on a
group only through its size and its sums of x, y and their products. Spark adds these up by group size,
so a few rows reach the driver whatever the number of groups, and the ratio is found there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Fit(NamedTuple):
    n: int
    n_groups: int
    intercept: float | None = None
    slope: float | None = None
    slope_error: float | None = None
    group_variance: float | None = None
    residual_variance: float | None = None


class Likelihood:
    """The restricted likelihood of a ratio (group variance / residual variance), after scaling x and y.

    ``total`` has the sums of products of (1, x, y) over all rows; ``within[i]`` the sums, over the ``groups[i]``
    groups with ``sizes[i]`` rows, of the products of (size, sum of x, sum of y).
    """

    def __init__(self, total: np.ndarray, sizes: np.ndarray, groups: np.ndarray, within: np.ndarray):
        self.total, self.sizes, self.groups, self.within = total, sizes, groups, within
        self.freedom = total[0, 0] - 2

    def solve(self, ratio: float) -> tuple[np.ndarray, np.ndarray, float]:
        """(normal matrix, coefficients, residual sum of squares) at a ratio."""
        sums = self.total - np.einsum("i,ijk->jk", ratio / (1 + self.sizes * ratio), self.within)
        beta = np.linalg.solve(sums[:2, :2], sums[:2, 2])
        return sums[:2, :2], beta, float(sums[2, 2] - beta @ sums[:2, 2])

    def deviance(self, ratio: float) -> float:
        normal, _, rest = self.solve(ratio)
        return self.freedom * np.log(max(rest, 1e-300)) + self.groups @ np.log1p(self.sizes * ratio) + np.linalg.slogdet(normal)[1]

    def slope(self, ratio: float) -> float:
        """The deviance's derivative; it needs no differences of nearly equal numbers."""
        normal, beta, rest = self.solve(ratio)
        change = -np.einsum("i,ijk->jk", (1 + self.sizes * ratio) ** -2.0, self.within)
        u = np.append(-beta, 1)
        return float(self.freedom * (u @ change @ u) / max(rest, 1e-300) + self.groups @ (self.sizes / (1 + self.sizes * ratio))
                     + np.trace(np.linalg.solve(normal, change[:2, :2])))

    def best_ratio(self) -> float:
        """The ratio of the least deviance, 0 included."""
        grid = np.concatenate(([0.0], np.geomspace(1e-8, 1e8, 321)))
        i = int(np.argmin([self.deviance(r) for r in grid]))
        low, high = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
        if i == 0 and self.slope(0.0) >= 0:
            return 0.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if self.slope(middle) < 0 else (low, middle)
        return (low + high) / 2


def random_level_fit(df: DataFrame, y: str, x: str, group: str) -> Fit:
    """Fit y = intercept + slope * x + level of the group + error over the rows in which nothing is NULL.

    Only the counts are given if no group has two rows, if x doesn't vary, or if two rows or fewer leave nothing
    to estimate the variances from.
    """
    rows = df.select(F.col(group).alias("g"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    means = rows.agg(F.count("*"), F.count_distinct("g"), F.avg("x"), F.avg("y"), F.stddev_pop("x"), F.stddev_pop("y")).first()
    n, n_groups, mean_x, mean_y, sd_x, sd_y = means
    if n < 3 or n == n_groups or not sd_x:
        return Fit(n, n_groups)
    sd_y = sd_y or 1.0
    scaled = rows.select("g", ((F.col("x") - mean_x) / sd_x).alias("x"), ((F.col("y") - mean_y) / sd_y).alias("y"))
    product = lambda a, b: F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}")
    per_group = scaled.groupBy("g").agg(F.count("*").cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), product("x", "x"), product("x", "y"), product("y", "y"))
    of = ["n", "sx", "sy"]
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    by_size = np.array([tuple(r) for r in per_group.groupBy(F.col("n").alias("size")).agg(
        F.count("*").cast("double"), *[F.sum(c) for c in ("n", "sx", "sy", "xx", "xy", "yy")], *[F.sum(F.col(of[i]) * F.col(of[j])) for i, j in pairs]).collect()])
    count, sx, sy, xx, xy, yy = by_size[:, 2:8].sum(axis=0)
    within = np.zeros((len(by_size), 3, 3))
    for k, (i, j) in enumerate(pairs):
        within[:, i, j] = within[:, j, i] = by_size[:, 8 + k]
    fit = Likelihood(np.array([[count, sx, sy], [sx, xx, xy], [sy, xy, yy]]), by_size[:, 0], by_size[:, 1], within)
    ratio = fit.best_ratio()
    normal, beta, rest = fit.solve(ratio)
    variance = max(rest, 0.0) / fit.freedom
    slope = beta[1] * sd_y / sd_x
    return Fit(n, n_groups, float(mean_y + beta[0] * sd_y - slope * mean_x), float(slope), float(np.sqrt(variance * np.linalg.inv(normal)[1, 1]) * sd_y / sd_x),
               float(ratio * variance * sd_y**2), float(variance * sd_y**2))
