"""Jobs that replace stored tables: rerunning leaves the same tables."""

from __future__ import annotations

import pytest

from herdspark import jobs
from herdspark.sources.versions import current_version, publish, read_current


def test_cycle_tables_are_replaced(spark, odd, tmp_path):
    out = str(tmp_path / "cycles")
    first = jobs.lactation_cycle_summary(spark, odd, out_dir=out).count()
    second = jobs.lactation_cycle_summary(spark, odd, out_dir=out).count()
    assert first == second == jobs.lactation_cycle_summary(spark, odd).count()
    assert read_current(spark, out, "lactation_cycle_summary").count() == first


def test_insemination_outputs_written(spark, odd, tmp_path):
    out = str(tmp_path / "ins")
    attempts = jobs.insemination_outcomes(spark, odd, out_dir=out).count()
    checks = spark.read.parquet(f"{out}/insemination_check_rows")
    assert spark.read.parquet(f"{out}/insemination_outcomes").count() == attempts
    # every attempt appears among the check rows, attempts with several checks more than once
    assert checks.select("LacId", "InsId").distinct().count() == attempts
    assert checks.count() >= attempts


def test_reconciliation_outputs_written(spark, odd, tmp_path):
    out = str(tmp_path / "rec")
    rec = jobs.lactation_reconciliation(spark, odd, out_dir=out).toPandas()
    mism = spark.read.parquet(f"{out}/lactation_mismatches").count()
    assert mism == int(((rec["status"] != "both") | rec["shifted"]).sum())
    assert spark.read.parquet(f"{out}/lactation_counts").count() > 0


def test_a_failed_replacement_leaves_the_old_tables(spark, tmp_path):
    store = str(tmp_path / "store")
    old = publish(spark, store, {"a": spark.range(3), "b": spark.range(4)})
    version = current_version(spark, store)
    broken = spark.range(5).selectExpr("raise_error('made up for the test') AS id")
    with pytest.raises(Exception, match="made up for the test"):
        publish(spark, store, {"a": spark.range(9), "b": broken})
    assert current_version(spark, store) == version
    assert [read_current(spark, store, t).count() for t in "ab"] == [3, 4]
    publish(spark, store, {"a": read_current(spark, store, "a").union(spark.range(1)), "b": spark.range(0)})  # a table may be made from its old self
    assert [read_current(spark, store, t).count() for t in "ab"] == [4, 0]
    assert [old[t].count() for t in "ab"] == [3, 4]  # readers that began before go on with what they saw


def test_a_store_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path / "nothing"), "a")
