"""The rebuilt lactations stay within the memory of a task and are computed once where they are read often."""

from __future__ import annotations

import datetime as dt
from herdspark.plans import registry

MILK = "MdpAniId long, MdpProductionDate date, MdpDayProduction double, MdpDayProductionMAvg double, MdpFatPercentage double, MdpProteinPercentage double"
CALVINGS = "LacId long, LacAniId long, LacNumber int, LacCalvingDate date, LacColostrumDate date, LacRemarks string"


def day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_registry_summary_rebuilds_the_lactations_once(spark, odd):
    plan = registry.lactation_registry_summary(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [MdpAniId") == 1
