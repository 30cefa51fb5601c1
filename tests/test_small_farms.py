"""Statistics and classes on made-up rows of the smallest farms: equal values, one group, missing p-values."""

import pytest

from herdspark.functions.expr import classify_text
from herdspark.operators import stats
from herdspark.plans.health import DIAGNOSIS_CLASSES
from pyspark.sql import functions as F


@pytest.mark.parametrize("equal_var", [True, False])
def test_t_test_of_equal_values_has_no_statistic(spark, equal_var):
    df = spark.createDataFrame([(1.0, True)] * 3 + [(1.0, False)] * 3, "v double, g boolean")
    row = stats.two_sample_t(df, "v", F.col("g"), equal_var).first()
    assert row["n_a"] == 3 and row["t"] is None and row["p_value"] is None


def test_anova_with_one_group_has_no_statistic(spark):
    row = stats.one_way_anova(spark.createDataFrame([(1.0, "a"), (2.0, "a")], "v double, g string"), "v", "g").first()
    assert row["k"] == 1 and row["f"] is None and row["p_value"] is None


def test_missing_p_values_leave_the_others_as_they_are(spark):
    df = spark.createDataFrame([(0.01,), (0.04,), (None,), (0.03,)], "p double")
    got = {r["p"]: r["q"] for r in stats.bh_adjust(df, "p", "q").collect()}
    assert got[None] is None
    assert got[0.01] == pytest.approx(0.03) and got[0.03] == pytest.approx(0.04) and got[0.04] == pytest.approx(0.04)


def test_each_disease_name_has_its_class(spark):
    expected = {"mastitis clinical": "udder", "Sole ulcer": "hoof", "Digital dermatitis": "hoof", "Milk fever": "metabolic", "Ketosis": "metabolic",
                "Displaced abomasum": "digestive", "Retained placenta": "reproductive", "Endometritis": "reproductive", "Cystic ovaries": "reproductive",
                "Difficult calving": "reproductive", "Pneumonia": "respiratory", "Eye infection": "eye", "Injury": "other"}
    df = spark.createDataFrame([(n,) for n in expected], "name string")
    assert {r[0]: r[1] for r in df.select("name", classify_text("name", DIAGNOSIS_CLASSES, "other")).collect()} == expected


def test_schema_report_shows_an_added_column(spark, tmp_path):
    from herdspark import jobs
    spark.createDataFrame([(1, "x")], "MdpId long, extra string").write.parquet(str(tmp_path / "milk_day.parquet"))
    assert [r["Variable"] for r in jobs.schema_report(spark, str(tmp_path)).orderBy("position").collect()] == ["MdpId", "extra"]
