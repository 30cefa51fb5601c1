"""Separation of outcomes by age, the log-rank test and running sums, against direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from herdspark import jobs
from herdspark.operators.ranks import global_row_number
from herdspark.plans.health import quadratic_separates
from herdspark.plans.survival import kaplan_meier


@pytest.mark.parametrize("ill,well,separated", [
    ({3, 4, 5}, {0, 1, 2}, True),            # a line does it
    ({0, 5}, {1, 2, 3, 4}, True),            # ill only when young and old
    ({0, 2, 4}, {1, 3, 5}, False),
    ({0, 1, 2}, {0, 1, 2}, False),
    ({0, 1}, {0, 1, 2}, True),               # zero at both mixed ages
    (set(), {0, 1, 2, 3}, True),
    ({1}, {1, 2}, True),                     # two ages don't fix a quadratic
    (set(), set(), True),
])
def test_separation_by_a_quadratic(ill, well, separated):
    assert quadratic_separates(ill, well) is separated


def test_log_rank_of_two_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), int(m), bool(e)) for g, m, e in zip(rng.integers(1, 3, 200), rng.integers(0, 30, 200), rng.random(200) < 0.6)]
    got = kaplan_meier(spark.createDataFrame(rows, "grp int, time_months int, event boolean")).first()
    g, m, e = (np.array(x) for x in zip(*rows))
    excess = var = 0.0
    for t in np.unique(m[e]):
        n, n1 = (m >= t).sum(), ((m >= t) & (g == 1)).sum()
        d, d1 = (e & (m == t)).sum(), (e & (m == t) & (g == 1)).sum()
        excess += d1 - n1 * d / n
        if n > 1:
            var += d * (n - d) / (n - 1) * n1 / n * (1 - n1 / n)
    assert got["logrank_chi2"] == pytest.approx(excess ** 2 / var)


def test_row_numbers_with_many_equal_values(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, 7, id % 5) AS v", "id % 2 AS g")
    got = global_row_number(df.repartition(7), ["v", "id"], "pos", by=["g"]).toPandas().sort_values(["g", "v", "id"])
    for _, part in got.groupby("g"):
        assert list(part["pos"]) == list(range(1, len(part) + 1))


def test_early_attempts_are_added_once(spark, odd, sf001):
    for root in (odd, sf001):
        rows = jobs.early_insemination_append(spark, root).where("InsId IS NOT NULL AND source <> 'lactation'")
        listed = jobs.insemination_lactation(spark, root).where("InsId IS NOT NULL").select("InsId")
        assert rows.join(listed, "InsId", "left_semi").isEmpty()


def test_fattening_benefit_and_tree(spark, sf001):
    b = jobs.fattening_benefit(spark, sf001).toPandas()
    normal = b.loc[~b["fattened"], "price_adj"].median()
    assert np.allclose(b["benefit"].dropna(), (b["price_adj"] - normal).dropna())
    assert b.loc[~b["fattened"], "beneficial"].isna().all()
    tree = jobs.sale_decision_tree(spark, sf001).toPandas()
    assert list(tree.columns) == ["node", "depth", "rule"]
    assert tree.empty or tree["depth"].min() == 0
    model = jobs.fattening_threshold_model(spark, sf001).toPandas()
    limit = model["threshold_live_weight"].iloc[0]
    assert np.isnan(limit) or model["live_weight"].min() <= limit <= model["live_weight"].max() + 5
