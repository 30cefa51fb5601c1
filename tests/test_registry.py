"""Farm-scoped registry jobs against SQL statements of their results."""

from __future__ import annotations

import pandas as pd

from herdspark import jobs
from herdspark.plans import registry
from tests.oracle import assert_same, duck

FARM = registry.LARGEST_FARM_SQL


def test_herd_history_latest_keys(spark, sf001):
    out = jobs.herd_history_latest(spark, sf001).select("national_number", "date")
    assert_same(out, sf001, registry.HERD_HISTORY_LATEST_KEYS_SQL.format(farm=FARM))


def test_herd_history_latest_row_is_a_source_row(spark, odd):
    out = jobs.herd_history_latest(spark, odd).toPandas()
    assert out["national_number"].is_unique
    src = duck(odd, "SELECT DISTINCT replace(animal, ' ', '') AS national_number, trim(category) AS category, customer_id, date, "
                    "entry_code, entry_date, exit_code, exit_date FROM animals_history")
    for df in (out, src):
        for c in df.columns:
            df[c] = df[c].map(lambda v: "<null>" if pd.isna(v) else str(v)[:10])
    merged = out.merge(src, how="left", indicator=True,
                       on=["national_number", "category", "customer_id", "date", "entry_code", "entry_date", "exit_code", "exit_date"])
    assert (merged["_merge"] == "both").all()


def test_slaughter_clean_for_farm(spark, odd):
    farm = registry.largest_farm(spark.read.parquet(f"{odd}/animal.parquet"))
    out = registry.slaughter_clean(spark.read.parquet(f"{odd}/animals_slaughter.parquet"), farm)
    sql = registry.SLAUGHTER_CLEAN_ALL_SQL.replace("FROM animals_slaughter)", f"FROM animals_slaughter WHERE customer_id = '{farm}')")
    assert_same(out, odd, sql)


def test_slaughter_clean_all_farms(spark, sf001):
    assert_same(registry.slaughter_clean(spark.read.parquet(f"{sf001}/animals_slaughter.parquet")), sf001,
                registry.SLAUGHTER_CLEAN_ALL_SQL)


def test_animal_meta(spark, odd):
    assert_same(jobs.animal_meta(spark, odd), odd, registry.ANIMAL_META_SQL.format(farm=FARM))


def test_animal_meta_sf001(spark, sf001):
    assert_same(jobs.animal_meta(spark, sf001), sf001, registry.ANIMAL_META_SQL.format(farm=FARM))


def test_herd_history_latest_rows(spark, odd):
    assert_same(jobs.herd_history_latest(spark, odd), odd, registry.HERD_HISTORY_LATEST_SQL.format(farm=FARM))
