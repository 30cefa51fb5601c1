"""Statistics without a SQL statement of their own: tail probabilities against textbook
values, and the distributed rank-based jobs against brute-force versions on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from herdspark.operators import stats as S
from herdspark.plans import survival
from herdspark.sources.readers import FarmTables


def brute_concordance(pdf: pd.DataFrame) -> tuple[int, int, int]:
    t, e, s = pdf["t"].to_numpy(), pdf["e"].to_numpy(), pdf["s"].to_numpy()
    comparable = concordant = tied = 0
    for i in range(len(pdf)):
        if not e[i]:
            continue
        later = t > t[i]
        comparable += int(later.sum())
        concordant += int((later & (s < s[i])).sum())
        tied += int((later & (s == s[i])).sum())
    return comparable, concordant, tied


def test_concordance_small_made_up_rows(spark):
    # made-up survival times and scores with repeated scores, repeated times and censoring
    rows = [(1, True, 5.0), (2, False, 5.0), (2, True, 3.0), (3, True, 5.0), (3, True, 1.0), (4, False, 2.0),
            (4, True, 2.0), (5, False, 9.0), (6, True, 0.5), (6, True, 0.5), (7, False, 3.0), (1, True, 3.0)]
    pdf = pd.DataFrame(rows, columns=["t", "e", "s"])
    out = S.concordance_index(spark.createDataFrame(pdf), "t", "e", "s").first()
    comparable, concordant, tied = brute_concordance(pdf)
    assert (out["comparable"], out["concordant"], out["tied"]) == (comparable, concordant, tied)
    assert out["c_index"] == pytest.approx((concordant + tied / 2) / comparable)


def test_concordance_many_buckets(spark, monkeypatch):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"t": rng.integers(0, 40, 3000), "e": rng.random(3000) < 0.6,
                        "s": np.round(rng.normal(30, 5, 3000), 1)})
    monkeypatch.setattr(S, "TUPLES_PER_BUCKET", 100)
    out = S.concordance_index(spark.createDataFrame(pdf), "t", "e", "s").first()
    assert (out["comparable"], out["concordant"], out["tied"]) == brute_concordance(pdf)


def test_concordance_on_cycles(spark, sf001):
    t = FarmTables(spark, sf001)
    rows = survival.concordance_rows(t).select(F.col("time_months").alias("t"), F.col("event").alias("e"),
                                               F.col("score").alias("s"))
    pdf = rows.toPandas()
    out = S.concordance_index(rows, "t", "e", "s").first()
    assert (out["comparable"], out["concordant"], out["tied"]) == brute_concordance(pdf)


def brute_km(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for g, part in pdf.groupby("grp"):
        surv = 1.0
        for tt in sorted(part.loc[part["event"], "time_months"].unique()):
            at_risk = int((part["time_months"] >= tt).sum())
            d = int(((part["time_months"] == tt) & part["event"]).sum())
            surv *= 1 - d / at_risk
            out.append((int(g), int(tt), at_risk, d, surv))
    return pd.DataFrame(out, columns=["grp", "t", "at_risk", "events", "survival"])


def test_kaplan_meier_matches_brute_force(spark, sf001):
    t = FarmTables(spark, sf001)
    rows = survival.yield_quartile_survival(t)
    pdf = rows.toPandas()
    # quartiles are equal-count buckets
    sizes = pdf.groupby("grp").size()
    assert sizes.max() - sizes.min() <= 1
    km = survival.kaplan_meier(rows).toPandas().sort_values(["grp", "t"]).reset_index(drop=True)
    expected = brute_km(pdf).sort_values(["grp", "t"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(km[["grp", "t", "at_risk", "events"]].astype("int64"),
                                  expected[["grp", "t", "at_risk", "events"]].astype("int64"))
    assert np.allclose(km["survival"], expected["survival"])
    assert km["logrank_chi2"].nunique() == 1 and km["logrank_p"].between(0, 1).all()


def average_ranks(x: np.ndarray) -> np.ndarray:
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    xs = x[order]
    i = 0
    while i < len(xs):
        j = i
        while j + 1 < len(xs) and xs[j + 1] == xs[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


@pytest.mark.parametrize("per_bucket", [50, 2_000_000])
def test_exact_quantiles_and_ranks_match_numpy(spark, monkeypatch, per_bucket):
    from herdspark.operators import ranks as R
    monkeypatch.setattr(R, "VALUES_PER_BUCKET", per_bucket)
    rng = np.random.default_rng(11)
    # made-up values with heavy ties, two groups and some nulls
    vals = np.round(rng.gamma(2.0, 10.0, 4000), 0)
    grp = np.where(rng.random(4000) < 0.7, "a", "b")
    pdf = pd.DataFrame({"g": grp, "v": vals})
    pdf.loc[::97, "v"] = None
    # pandas holds the missing values as NaN; make them SQL NULLs as in the Parquet tables
    df = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in R.exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("a", "b"):
        x = pdf.loc[(pdf["g"] == g) & pdf["v"].notna(), "v"].to_numpy()
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.percentile(x, p * 100))
    ranked = R.average_ranks(df.where(F.col("v").isNotNull()), "v", "r").toPandas()
    assert np.allclose(np.sort(ranked["r"].to_numpy()), np.sort(average_ranks(ranked["v"].to_numpy())))


def test_survival_by_yield_keeps_numbers_typed_with_spaces(spark, sf001):
    t = FarmTables(spark, sf001)
    cycles = survival.stored_cycle_summary(t).toPandas().dropna(subset=["AniLifeNumber", "avg_daily_yield"])
    assert cycles["AniLifeNumber"].str.contains(" ").any()
    with_yield = set(cycles["AniLifeNumber"].str.replace(" ", ""))
    alive = {r["AniLifeNumber"] for r in survival.survival_rows(t).collect()}
    assert {r["AniLifeNumber"] for r in survival.yield_quartile_survival(t).collect()} == alive & with_yield
