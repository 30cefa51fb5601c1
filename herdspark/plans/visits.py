"""Milk measured at the robots: the visit log and the monthly milk built on it.

The log is the most detailed table of a farm, and its two halves are joined by every job that reads it. So they are
stored bucketed by the visit's id: a join then reads matching buckets and shuffles neither half.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.functions.expr import DELIVERED_SHARE, KG_PER_LITRE
from herdspark.plans.audits import farm_monthly_milk, milk_invoice_lines
from herdspark.session import work_dir
from herdspark.sources.readers import FarmTables

#: Milk that goes to the tank.
TANK = 1
BUCKETS = 64


def store_visits(t: FarmTables, out_dir: str | None = None, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Store the robots' visits and milkings bucketed by visit, and return them as (visits, milkings).

    Choose ``buckets`` so that one of them, sorted, is a task's work: about a bucket for every 200 MB. Milkings without a
    visit can't be placed on any farm and are left out.
    """
    run = uuid.uuid4().hex
    base = (out_dir or f"{work_dir(t.spark)}/visits-{run}").rstrip("/")
    stored = []
    for name, df, key in (("device_visit", t.device_visit, "DviId"), ("milk_visit", t.milk_visit.where("MviDviId IS NOT NULL"), "MviDviId")):
        table = f"{name}_{run}"
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", f"{base}/{name}").saveAsTable(table))
        stored.append(t.spark.table(table))
    return stored[0], stored[1]


def milkings(visits: DataFrame, milk: DataFrame) -> DataFrame:
    """(customer_id, AniId, date, kg, kept_kg) of each milking; one without a start time has the time of the visit."""
    when = F.coalesce("MviStartTime", "DviVisitIdStamp")
    return milk.join(visits, F.col("MviDviId") == F.col("DviId")).select(
        "customer_id", F.col("DviAniId").alias("AniId"), F.to_date(when).alias("date"), F.col("MviMilkYield").alias("kg"),
        F.when(F.col("MviMilkDestination") == TANK, F.col("MviMilkYield")).otherwise(0.0).alias("kept_kg"))


def monthly_milk_splice(spark: SparkSession, root: str) -> DataFrame:
    """Monthly milk delivered by each farm: measured where its robots' log covers the whole month, else
    estimated from the daily totals, beside what the ledger has as sold.

    ``measured_l`` is the milk that went to the tank, ``estimated_l`` the share of the daily totals that usually does.
    """
    t = FarmTables(spark, root)
    rows = milkings(*store_visits(t))
    days = rows.groupBy("customer_id", "date").agg(F.sum("kept_kg").alias("kept_kg"))
    covered = days.groupBy("customer_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    measured = days.groupBy("customer_id", F.last_day("date").alias("month_end")).agg((F.sum("kept_kg") / KG_PER_LITRE).alias("measured_l"))
    estimated = farm_monthly_milk(t.milk_day).select("customer_id", "month_end", (F.col("milk_l") * DELIVERED_SHARE).alias("estimated_l"))
    sold = milk_invoice_lines(t.gl_entries).groupBy("customer_id", F.last_day("date").alias("month_end")).agg(F.sum("quantity").alias("invoiced_l"))
    whole = F.coalesce((F.trunc("month_end", "month") >= F.col("first_day")) & (F.col("month_end") <= F.col("last_day")) & F.col("measured_l").isNotNull(), F.lit(False))
    months = estimated.join(measured, ["customer_id", "month_end"], "full").join(covered, "customer_id", "left").select(
        "customer_id", "month_end", F.when(whole, F.col("measured_l")).alias("measured_l"), "estimated_l", F.when(whole, F.lit("measured")).otherwise(F.lit("estimated")).alias("source"))
    months = months.withColumn("spliced_l", F.coalesce("measured_l", "estimated_l")).join(sold, ["customer_id", "month_end"], "left")
    return months.select("customer_id", "month_end", "measured_l", "estimated_l", "spliced_l", "source", "invoiced_l", (F.col("spliced_l") - F.col("invoiced_l")).alias("difference_l"),
                         F.try_divide("invoiced_l", F.nullif("spliced_l", F.lit(0.0))).alias("delivered_ratio"))


MONTHLY_MILK_SPLICE_SQL = """
WITH m AS (SELECT d.customer_id, CAST(coalesce(MviStartTime, DviVisitIdStamp) AS DATE) AS day, CASE WHEN MviMilkDestination = 1 THEN MviMilkYield ELSE 0 END AS kg
           FROM milk_visit JOIN device_visit d ON DviId = MviDviId),
c AS (SELECT customer_id, min(day) AS first_day, max(day) AS last_day FROM m GROUP BY 1),
v AS (SELECT customer_id, last_day(day) AS month_end, sum(kg) / 1.03 AS measured_l FROM m GROUP BY 1, 2),
w AS (SELECT v.* FROM v JOIN c USING (customer_id) WHERE first_day <= date_trunc('month', month_end) AND last_day >= month_end),
e AS (SELECT customer_id, last_day(MdpProductionDate) AS month_end, sum(MdpDayProduction) / 1.03 * 0.959 AS estimated_l FROM milk_day GROUP BY 1, 2),
k AS (SELECT customer_id, month_end FROM e UNION SELECT customer_id, month_end FROM v),
s AS (SELECT customer_id, last_day(date) AS month_end, sum(quantity) AS invoiced_l FROM (SELECT DISTINCT * FROM gl_entries WHERE gl_account_number = '706100') GROUP BY 1, 2)
SELECT customer_id, month_end, measured_l, estimated_l, coalesce(measured_l, estimated_l) AS spliced_l,
       CASE WHEN measured_l IS NULL THEN 'estimated' ELSE 'measured' END AS source, invoiced_l,
       coalesce(measured_l, estimated_l) - invoiced_l AS difference_l, invoiced_l / nullif(coalesce(measured_l, estimated_l), 0) AS delivered_ratio
FROM k LEFT JOIN w USING (customer_id, month_end) LEFT JOIN e USING (customer_id, month_end) LEFT JOIN s USING (customer_id, month_end)
"""
