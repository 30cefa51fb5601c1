"""Models of rows that belong to animals, against direct calculations with NumPy on all rows."""

from __future__ import annotations

import numpy as np
import pytest

from herdspark import jobs
from herdspark.operators.mixed import random_level_fit
from herdspark.plans import health, studies
from herdspark.sources.readers import FarmTables


def dense_fit(x, y, g):
    """Restricted maximum likelihood with the whole covariance matrix, the ratio found by ever narrower grids."""
    same, design, n = (g[:, None] == g).astype(float), np.column_stack((np.ones(len(x)), x)), len(x)

    def at(ratio):
        v = np.eye(n) + ratio * same
        inverse = np.linalg.inv(v)
        normal = design.T @ inverse @ design
        beta = np.linalg.solve(normal, design.T @ inverse @ y)
        variance = (y - design @ beta) @ inverse @ (y - design @ beta) / (n - 2)
        return (n - 2) * np.log(variance) + np.linalg.slogdet(v)[1] + np.linalg.slogdet(normal)[1], beta, np.sqrt(variance * np.linalg.inv(normal)[1, 1]), ratio * variance, variance

    low, high = -12.0, 6.0
    for _ in range(12):
        grid = np.linspace(low, high, 13)
        best = int(np.argmin([at(np.exp(r))[0] for r in grid]))
        low, high = grid[max(best - 1, 0)], grid[min(best + 1, 12)]
    found = min((at(np.exp((low + high) / 2)), at(0.0)), key=lambda r: r[0])
    return (*found[1], *found[2:])


@pytest.mark.parametrize("level", [0.0, 0.7, 5.0])
def test_random_levels_equal_the_dense_calculation(spark, level):
    draw = np.random.default_rng(int(level * 10))
    g = np.repeat(np.arange(12), draw.integers(1, 6, 12))
    x = draw.normal(400, 30, len(g))
    y = 9000 + 12 * x + level * 300 * draw.normal(size=12)[g] + 300 * draw.normal(size=len(g))
    fit = random_level_fit(spark.createDataFrame([*zip(g.tolist(), x.tolist(), y.tolist()), (1, None, 2.0)], "g int, x double, y double"), "y", "x", "g")
    assert fit[:2] == (len(g), 12)
    assert np.allclose(fit[2:], dense_fit(x, y, g), rtol=1e-4, atol=1e-3 * 300**2 if level == 0 else 0)


@pytest.mark.parametrize("rows", [[], [(1, 1.0, 2.0), (2, 2.0, 3.0), (3, 3.0, 3.0)], [(1, 1.0, 2.0), (1, 1.0, 3.0), (2, 1.0, 3.0)]])
def test_rows_that_determine_nothing(spark, rows):
    fit = random_level_fit(spark.createDataFrame(rows, "g int, x double, y double"), "y", "x", "g")
    assert fit[:2] == (len(rows), len({r[0] for r in rows})) and set(fit[2:]) == {None}


def test_calving_interval_model(spark, sf001):
    row = studies.calving_interval_yield_model(spark, sf001).first()
    intervals = jobs.calving_interval(spark, sf001).where("calving_interval_days IS NOT NULL AND trim(AniLifeNumber) <> ''").toPandas()
    assert row["n"] == len(intervals) and row["n_animals"] == intervals["AniLifeNumber"].str.replace(" ", "").nunique()
    assert row["repeatability"] == pytest.approx(row["animal_variance"] / (row["animal_variance"] + row["residual_variance"]))


def test_errors_of_dependent_rows(spark, sf001):
    """Newton's method and the sandwich formula on all rows of the panel."""
    panel = health.health_by_age_panel(FarmTables(spark, sf001)).toPandas()
    age = panel["age_year"].to_numpy(float)
    x, y, w = np.column_stack([age**k for k in range(4)]), panel["had_problem"].to_numpy(float), panel["weight"].to_numpy()
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (w * p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (w * (y - p)))
    _, cluster = np.unique(panel["AniLifeNumber"], return_inverse=True)
    scores = np.zeros((cluster.max() + 1, 4))
    np.add.at(scores, cluster, x * (w * (y - p))[:, None])
    covariance = np.linalg.inv(information) @ scores.T @ scores @ np.linalg.inv(information) * len(scores) / (len(scores) - 1)
    got = jobs.diagnosis_risk_model(spark, sf001).toPandas()
    assert np.allclose(got["estimate"], beta, rtol=1e-4, atol=1e-6)
    assert np.allclose(got["std_error"], np.sqrt(covariance.diagonal()), rtol=1e-3)
