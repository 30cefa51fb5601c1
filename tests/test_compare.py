"""Equality of tables by groups."""

from __future__ import annotations

import pytest

from herdspark.operators.compare import same_rows

SCHEMA = "farm string, id long, a string, b string, x double"


def test_tables_are_equal_by_groups(spark):
    first = [("equal", 1, "p", None, 1.0), ("equal", 2, None, "p", -0.0), ("equal", 3, "p", None, 1.0), ("repeats", 4, "p", "q", 1.0), ("repeats", 5, "p", "q", 1.0), ("repeats", 6, "r", "q", 1.0),
             ("nulls", 7, "p", None, 1.0), ("gone", 8, None, None, None), (None, 9, None, None, None)]
    second = [("equal", -1, None, "p", 0.0), ("equal", -2, "p", None, 1.0), ("equal", -3, "p", None, 1.0), ("repeats", 4, "p", "q", 1.0), ("repeats", 5, "r", "q", 1.0), ("repeats", 6, "r", "q", 1.0),
              ("nulls", 7, None, "p", 1.0), ("new", 8, None, None, None), (None, 9, None, None, None)]
    found = same_rows(spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA).select("x", "b", "a", "id", "farm"), ["farm"], ["id"])
    assert {r["farm"]: tuple(r)[1:] for r in found.collect()} == {
        "equal": (3, 3, True), "repeats": (3, 3, False), "nulls": (1, 1, False), "gone": (1, 0, False), "new": (0, 1, False), None: (1, 1, True)}


def test_other_columns_are_an_error(spark):
    with pytest.raises(ValueError):
        same_rows(spark.range(1), spark.range(1).withColumnRenamed("id", "n"), [])
