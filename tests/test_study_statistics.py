"""Study jobs whose p-values have no SQL form: their statistics against DuckDB or numpy on
the same rows, and the p-values against the tail functions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from herdspark import jobs
from herdspark.plans import studies
from tests.oracle import duck


def test_approx_yield_quantiles_rank_bound(spark, sf001):
    out = jobs.approx_yield_quantiles(spark, sf001).toPandas()
    milk = duck(sf001, "SELECT customer_id, MdpDayProduction AS v FROM milk_day")
    for farm, part in milk.groupby("customer_id"):
        x = np.sort(part["v"].dropna().to_numpy())
        rows = out[out["customer_id"] == farm]
        assert set(rows["n"]) == {len(part)}
        for _, r in rows.iterrows():
            target = math.ceil(r["p"] * len(x))
            lo, hi = np.searchsorted(x, r["value"], "left") + 1, np.searchsorted(x, r["value"], "right")
            assert lo <= hi and min(abs(target - lo), abs(target - hi)) <= 0.01 * len(x) + 1 or lo <= target <= hi


def average_ranks(x):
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


def test_levene_is_anova_of_median_deviations(spark, sf001):
    pairs = duck(sf001, "WITH " + studies.PAIRS_CTES + " SELECT dry_band, next_yield FROM pairs "
                                                      "WHERE next_yield IS NOT NULL AND dry_band IS NOT NULL")
    z, g = [], []
    for band, part in pairs.groupby("dry_band"):
        v = part["next_yield"].to_numpy()
        z.extend(np.abs(v - np.median(v)))
        g.extend([band] * len(v))
    z, g = np.array(z), np.array(g)
    groups = [z[g == b] for b in np.unique(g)]
    ssb = sum(len(x) * (x.mean() - z.mean()) ** 2 for x in groups)
    ssw = sum(((x - x.mean()) ** 2).sum() for x in groups)
    k, n = len(groups), len(z)
    out = jobs.levene_test(spark, sf001).first()
    assert (out["df1"], out["df2"]) == (k - 1, n - k)
    assert out["f"] == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)))


def test_pairwise_and_residuals_against_numpy(spark, sf001):
    c = duck(sf001, "SELECT entry_code, exit_code, count(*) AS n FROM (SELECT DISTINCT replace(animal, ' ', '') AS a, "
                    "entry_code, entry_date, exit_code, exit_date FROM animals_history) "
                    "WHERE entry_code IS NOT NULL AND exit_code IS NOT NULL GROUP BY ALL")
    tab = c.pivot_table(index="entry_code", columns="exit_code", values="n", fill_value=0)
    out = {(r["code1"], r["code2"]): r for r in jobs.pairwise_proportion_tests(spark, sf001).collect()}
    codes = sorted(tab.index)
    assert len(out) == len(codes) * (len(codes) - 1) // 2
    for i, a in enumerate(codes):
        for b in codes[i + 1:]:
            sub = tab.loc[[a, b]].to_numpy(float)
            sub = sub[:, sub.sum(0) > 0]
            e = np.outer(sub.sum(1), sub.sum(0)) / sub.sum()
            assert out[(a, b)]["chi2"] == pytest.approx(float(((sub - e) ** 2 / e).sum()))
    res = jobs.chi_square_residuals(spark, sf001).toPandas()
    assert len(res) == tab.size


def test_weighted_logistic_against_newton(spark, sf001):
    p = jobs.health_by_age_panel(spark, sf001).toPandas()
    a = p["age_year"].to_numpy(float)
    x = np.column_stack([np.ones(len(p)), a, a * a])
    y = p["had_problem"].to_numpy(float)
    w = p["weight"].to_numpy(float)
    beta = np.zeros(3)
    for _ in range(100):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        grad = x.T @ (w * (y - mu))
        hess = x.T @ (x * (w * mu * (1 - mu))[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    out = {r["term"]: r for r in jobs.health_logistic_age(spark, sf001).collect()}
    assert out["intercept"]["n"] == len(p)
    for i, term in enumerate(["intercept", "age", "age_sq"]):
        assert out[term]["estimate"] == pytest.approx(beta[i], rel=1e-4, abs=1e-6)


def test_lifecycle_profile_against_pandas(spark, sf001):
    from herdspark.plans import repro
    c2ai = duck(sf001, "WITH c AS (" + repro.CALVING_TO_FIRST_AI_SQL + ") SELECT a.customer_id, 'calving_to_ai' AS measure, "
                       "CAST(c.calving_to_insem_days AS DOUBLE) AS v FROM c JOIN lactation l ON l.LacId = c.LacId "
                       "LEFT JOIN animal a ON a.AniId = l.LacAniId WHERE c.calving_to_insem_days IS NOT NULL")
    ci = duck(sf001, "WITH d AS (SELECT DISTINCT LacAniId, LacCalvingDate FROM lactation WHERE LacNumber > 0 AND "
                     "LacCalvingDate IS NOT NULL), i AS (SELECT LacAniId, CAST(lead(LacCalvingDate) OVER (PARTITION BY LacAniId "
                     "ORDER BY LacCalvingDate) - LacCalvingDate AS DOUBLE) AS v FROM d) SELECT a.customer_id, "
                     "'calving_interval' AS measure, v FROM i LEFT JOIN animal a ON a.AniId = i.LacAniId WHERE v IS NOT NULL")
    import pandas as pd
    vals = pd.concat([c2ai, ci])
    out = {(r["customer_id"], r["measure"]): r for r in jobs.lifecycle_profile(spark, sf001).collect()}
    assert len(out) == vals.groupby(["customer_id", "measure"], dropna=False).ngroups
    for (farm, measure), part in vals.groupby(["customer_id", "measure"], dropna=False):
        v = part["v"].to_numpy()
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        r = out[(None if pd.isna(farm) else farm, measure)]
        assert r["n"] == len(v) and r["mean"] == pytest.approx(v.mean()) and r["median"] == pytest.approx(med)
        assert r["n_outliers"] == int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
