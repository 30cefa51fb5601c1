"""Tables exchanged with other programs as CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdspark.plans.audits import monthly_milk_per_animal
from herdspark.sources.extracts import MONTH, NUMBER, WHOLE, Field, load_extract, write_extract
from herdspark.sources.readers import FarmTables

MONTHLY_MILK = [Field("MdpAniId", "AniId", WHOLE), Field("month_end", "Month", MONTH),
                Field("milk_l", "MonthlyMilkYield_Liters", NUMBER), Field("n_days", "Days", WHOLE)]


def write_monthly_milk(spark: SparkSession, root: str, path: str) -> None:
    """Write the milk of each animal and month as a new extract at ``path``."""
    write_extract(monthly_milk_per_animal(FarmTables(spark, root).milk_day), path, MONTHLY_MILK)


def load_monthly_milk(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load such an extract into ``out_dir``: the readable rows, which are returned, and the quarantine."""
    return load_extract(spark, path, MONTHLY_MILK, out_dir)
