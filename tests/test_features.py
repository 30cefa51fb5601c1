"""The per-animal feature row and the exit-risk jobs built on it: keys, band rules and ranges."""

from __future__ import annotations

import pandas as pd

from herdspark import jobs


def cohort(year):
    if year is None or year != year:
        return None
    return "to 2009" if year < 2010 else "2010-2014" if year < 2015 else "2015-2019" if year < 2020 else "from 2020"


def test_cow_features_rows(spark, odd):
    f = jobs.cow_features(spark, odd).toPandas()
    assert f["AniLifeNumber"].notna().all() and f["AniLifeNumber"].is_unique
    assert f["farm"].notna().all()
    assert (f["cohort"].fillna("-") == f["birth_year"].map(cohort).fillna("-")).all()
    ratio = f["insem_success_ratio"].dropna()
    assert ((ratio >= 0) & (ratio <= 1)).all()
    assert (f["n_health_problems"] >= 0).all() and (f["recovery_duration"] >= 0).all()
    assert f.loc[f["exit_date"].isna(), "age_at_exit"].isna().all()


def test_exit_risk_scores(spark, odd):
    r = jobs.exit_risk_forest(spark, odd).toPandas()
    assert r["AniLifeNumber"].is_unique and r["risk"].between(0, 1).all()
    q = jobs.risk_quartile_profiles(spark, odd).toPandas()
    assert sorted(q["risk_quartile"]) == [1, 2, 3, 4] and q["n"].sum() == len(r)
    assert q["n"].max() - q["n"].min() <= 1
    d = jobs.exit_driver_attribution(spark, odd).toPandas()
    assert set(d["AniLifeNumber"]) == set(r["AniLifeNumber"]) and d["reason"].notna().all()
