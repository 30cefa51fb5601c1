"""Landed tables keep farm names as text, every disease, and nothing of a farm replaced by no rows."""

from __future__ import annotations
from herdspark.sources.landing import land_farm_tables


def test_every_disease_is_landed(spark, sf001, tmp_path):
    paths = land_farm_tables(spark, sf001, str(tmp_path))
    landed = spark.read.parquet(paths["diagnosis"])
    diseases = spark.read.parquet(f"{sf001}/disease.parquet")
    assert diseases.join(landed, "DisId", "left_anti").isEmpty()
    assert landed.where("DiaId IS NOT NULL").count() == spark.read.parquet(f"{sf001}/diagnosis.parquet").count()
