"""The stored visit log joins without a shuffle; months are measured only where the log covers them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from herdspark.plans import visits
from herdspark.sources.readers import FarmTables


def test_the_visit_log_is_not_shuffled(spark, sf001, tmp_path):
    log, milk = visits.store_visits(FarmTables(spark, sf001), str(tmp_path / "visits"), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the log is small only here
    try:
        plan = visits.milkings(log, milk)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert log.count() == spark.read.parquet(f"{sf001}/device_visit.parquet").count()


def test_only_whole_months_are_measured(spark, sf001):
    months = {(r["customer_id"], r["month_end"]): r for r in visits.monthly_milk_splice(spark, sf001).collect()}
    robots = {c for (c, _), r in months.items() if r["source"] == "measured"}
    assert robots
    for (farm, month), row in months.items():  # the log begins on 2020-10-14 and ends on 2024-09-19
        if farm in robots:
            assert (row["source"] == "measured") == (dt.date(2020, 11, 1) <= month < dt.date(2024, 9, 1))
    farm, month = min(robots), dt.date(2021, 5, 31)
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    rows = read("milk_visit").join(read("device_visit"), F.col("MviDviId") == F.col("DviId")).where((F.col("customer_id") == farm) & (F.col("MviMilkDestination") == 1)).toPandas()
    when = rows["MviStartTime"].fillna(rows["DviVisitIdStamp"])
    litres = rows["MviMilkYield"][(when >= "2021-05-01") & (when < "2021-06-01")].sum() / 1.03
    assert abs(months[farm, month]["spliced_l"] - litres) < 1e-6 * litres
