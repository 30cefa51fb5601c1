"""Values of the animals' feature row and of the table profile, worked out again with pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from herdspark import jobs
from herdspark.operators.profile import duplicate_keys, missing_profile


def test_missing_and_repeated_values(spark):
    rows = spark.createDataFrame([(1, "", None), (1, "a", 2.0), (2, None, float("nan")), (None, " ", 2.0)], "id long, text string, x double")
    assert {r["Variable"]: tuple(r)[1:] for r in missing_profile(rows).collect()} == {"id": (1, 4, 25.0), "text": (2, 4, 50.0), "x": (1, 4, 25.0)}
    assert [tuple(r) for r in duplicate_keys(rows, [rows["id"]], "t").collect()] == [("t", "1", 2)]
    assert duplicate_keys(rows, [rows["id"], rows["text"]], "t").isEmpty()
