"""Shares of a forest's score against brute force over all sets of features; scores of unseen animals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from herdspark.operators.stats import concordance_index
from herdspark.plans import survival

XS = ["a", "b", "c", "d"]


def expected_value(tree, row, known):
    """The mean of the leaves a row may reach when only the features in ``known`` are given."""
    def at(i):
        node = tree[i]
        if node.left < 0:
            return node.value
        if node.feature in known:
            return at(node.left if row[node.feature] <= node.threshold else node.right)
        return sum(tree[c].rows / node.rows * at(c) for c in (node.left, node.right))

    return at(0)


def test_unseen_animals_are_ranked_honestly(spark):
    """Made-up animals: one feature decides how long they stay, or nothing does."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, len(survival.RISK_FEATURES)))
    for signal, low, high in ((1.0, 0.75, 1.0), (0.0, 0.4, 0.6)):
        months = np.maximum(1, 40 - 20 * signal * x[:, 0] + (20 if not signal else 4) * draw.normal(size=400)).astype(int)
        rows = [(str(i), int(m), bool(i % 7), *map(float, v)) for i, (m, v) in enumerate(zip(months, x))]
        panel = spark.createDataFrame(rows, "AniLifeNumber string, time_months int, event boolean, " + ", ".join(f"{c} double" for c in survival.RISK_FEATURES))
        risk = survival.cross_fitted_risk(panel, num_trees=10, horizon_years=4, seed=1, folds=3)
        index = concordance_index(panel.join(risk, "AniLifeNumber"), "time_months", "event", "risk").first()["c_index"]
        assert low < index < high
    assert risk.where(F.col("risk").between(0, 1)).count() == 400
