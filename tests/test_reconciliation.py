"""The two-system lactation reconciliation against a brute-force pairing of the same rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from herdspark.operators.persist import materialize
from herdspark.plans import audits
from herdspark.sources.readers import FarmTables
from herdspark.sources.schemas import SCHEMAS


def brute_pairs(left: pd.DataFrame, right: pd.DataFrame) -> int:
    """Closest-first one-to-one pairing per number, ties to the earlier right date."""
    total = 0
    for num, lg in left.groupby("num"):
        rg = right[right["num"] == num]
        cand = []
        for i, l in lg.iterrows():
            for j, r in rg.iterrows():
                d = abs((r["second_start"] - l["rebuilt_start"]).days)
                if d <= 60:
                    cand.append((d, r["second_start"], l["rebuilt_start"], i, j))
        used_l, used_r = set(), set()
        for d, _, _, i, j in sorted(cand):
            if i in used_l or j in used_r:
                continue
            used_l.add(i)
            used_r.add(j)
            total += 1
    return total


def test_second_system_rows_without_a_number_stay(spark, sf001, tmp_path):
    """One made-up row has a blank number."""
    t = FarmTables(spark, sf001)
    second = t.second_system_lactations
    blank = second.where("lactation_start_date > '2016-10-31'").limit(1).withColumn("national_number", F.lit("  "))
    t._cache["second_system_lactations"] = second.unionByName(blank)
    rows = audits.lactation_reconciliation(t).where("trim(national_number) = ''").collect()
    assert [(r["status"], r["rebuilt_start"]) for r in rows] == [("only_second", None)]


def test_pairs_settled_in_several_rounds(spark, sf001):
    """Made-up starts, each a little closer to the next one: one pair is settled in each round."""
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    rebuilt, second, at = [], [], 0
    for k in range(12):
        (rebuilt if k % 2 else second).append(at)
        at += 20 - k
    summary = spark.createDataFrame([(1, "ZQ 1", day(n), i) for i, n in enumerate(rebuilt)],
                                    "AniId long, AniLifeNumber string, milk_production_start_date date, CalculatedLactationCycle long")
    t = FarmTables(spark, sf001)
    t._cache["second_system_lactations"] = spark.createDataFrame(
        [("ZQ1", "F", day(n), i, "closed", 1.0, 300) for i, n in enumerate(second)], SCHEMAS["second_system_lactations"])
    rows = audits.lactation_reconciliation(t, materialize(summary)).collect()
    left, right = set(rebuilt), set(second)
    expected = []
    for _, s, r in sorted((abs(s - r), s, r) for s in second for r in rebuilt if abs(s - r) <= 60):
        if s in right and r in left:
            right.remove(s), left.remove(r)
            expected.append((day(r), day(s)))
    assert len(rows) == len(expected) == 6
    assert {(r["rebuilt_start"], r["second_start"]) for r in rows} == set(expected)
