"""Herd reports: who is treated, bred again, milked and sold, and at which age.

Every report is a function of the session and the folder with the farm tables. The large tables are
reduced to one row per animal, day or month before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import clean_id, first_match, whole_months
from herdspark.operators.joins import attach_row
from herdspark.operators.ranks import exact_quantiles, join_null_safe
from herdspark.operators.stats import one_way_anova
from herdspark.plans.audits import KG_PER_LITRE
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES
from herdspark.plans.health import HEALTH_CTE, diagnoses, health_problem_summary, is_health_problem
from herdspark.plans.registry import slaughter_clean
from herdspark.plans.repro import INSEMINATION_LACTATION_CTE, insemination_outcomes
from herdspark.plans.studies import cycles_with_age
from herdspark.sources.readers import FarmTables


def diagnosis_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Health problems by the animal's age in years at the diagnosis."""
    events = diagnoses(FarmTables(spark, root)).where(is_health_problem())
    months = whole_months("AniBirthday", "DiaDate")
    years = F.floor(months / 12).cast("string")
    band = F.when(months < 24, "<2").when(months >= 84, "7+").when(months.isNotNull(), years)
    per_band = events.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("DiaAniId").alias("n_animals"),
        F.coalesce(F.sum("DisCurePeriod"), F.lit(0)).alias("cure_days"))
    return per_band.withColumn("share", F.col("n_events") / F.sum("n_events").over(Window.partitionBy()))


DIAGNOSIS_AGE_PROFILE_SQL = """
WITH hp AS (
  SELECT d.DiaAniId, s.DisCurePeriod, a.AniBirthday AS b, d.DiaDate AS e,
         (year(d.DiaDate) - year(a.AniBirthday)) * 12 + month(d.DiaDate) - month(a.AniBirthday) AS m
  FROM diagnosis d JOIN disease s ON s.DisId = d.DiaDisId LEFT JOIN animal a ON a.AniId = d.DiaAniId
  WHERE s.DisName <> 'Drying-off' AND lower(s.DisName) NOT LIKE '%vaccin%'),
g AS (SELECT *, CASE WHEN m > 0 AND day(e) < day(b) THEN m - 1 ELSE m END AS age FROM hp)
SELECT CASE WHEN age < 24 THEN '<2' WHEN age >= 84 THEN '7+' ELSE CAST(age // 12 AS VARCHAR) END AS age_band,
       count(*) AS n_events, count(DISTINCT DiaAniId) AS n_animals,
       CAST(coalesce(sum(DisCurePeriod), 0) AS BIGINT) AS cure_days, count(*) / sum(count(*)) OVER () AS share
FROM g GROUP BY 1
"""


def last_diagnosis_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses by the number of animals whose last health problem they were."""
    last = health_problem_summary(FarmTables(spark, root)).where(F.col("AniLifeNumber") != "")
    counts = last.groupBy(F.lower(F.trim("last_diagnosis")).alias("diagnosis")).agg(F.count(F.lit(1)).alias("n_animals"))
    # one row per disease of the catalogue from here on
    return counts.select("diagnosis", "n_animals", (F.col("n_animals") / F.sum("n_animals").over(Window.partitionBy())).alias("share"),
                         F.row_number().over(Window.orderBy(F.desc("n_animals"), "diagnosis")).alias("rank"))


LAST_DIAGNOSIS_RANKING_SQL = "WITH " + HEALTH_CTE + """,
l AS (SELECT AniLifeNumber, lower(trim(arg_max(DisName, (DiaDate, -DiaId)))) AS diagnosis FROM hp
      WHERE AniLifeNumber <> '' GROUP BY 1)
SELECT diagnosis, count(*) AS n_animals, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, diagnosis) AS INTEGER) AS rank
FROM l GROUP BY 1
"""


def withdrawal_milk(spark: SparkSession, root: str) -> DataFrame:
    """Milk per farm and month, and how much of it came from animals under milk withdrawal."""
    t = FarmTables(spark, root)
    until = F.to_date("DiaWithMilk")
    withheld = (t.diagnosis.where(F.col("DiaAniId").isNotNull() & (until >= F.col("DiaDate")))
                .select(F.col("DiaAniId").alias("_animal"), F.explode(F.sequence("DiaDate", until)).alias("_day")).distinct())
    days = (t.milk_day.where(F.col("MdpProductionDate").isNotNull()).groupBy("customer_id", "MdpAniId", "MdpProductionDate")
            .agg(F.sum(F.col("MdpDayProduction") / KG_PER_LITRE).alias("litres")))
    days = days.join(withheld, (F.col("MdpAniId") == F.col("_animal")) & (F.col("MdpProductionDate") == F.col("_day")), "left")
    held = F.col("_animal").isNotNull()
    months = days.groupBy("customer_id", F.last_day("MdpProductionDate").alias("month_end")).agg(
        F.sum("litres").alias("milk_l"), F.coalesce(F.sum(F.when(held, F.col("litres"))), F.lit(0.0)).alias("withheld_l"),
        F.count_distinct("_animal").alias("n_animals"))
    return months.select("customer_id", "month_end", "milk_l", "withheld_l",
                         F.try_divide("withheld_l", "milk_l").alias("withheld_share"), "n_animals")


WITHDRAWAL_MILK_SQL = """
WITH m AS (
  SELECT customer_id, last_day(MdpProductionDate) AS month_end, MdpAniId, MdpDayProduction / 1.03 AS litres,
         EXISTS (SELECT 1 FROM diagnosis d WHERE d.DiaAniId = MdpAniId AND MdpProductionDate >= d.DiaDate
                                             AND MdpProductionDate <= CAST(d.DiaWithMilk AS DATE)) AS held
  FROM milk_day WHERE MdpProductionDate IS NOT NULL)
SELECT customer_id, month_end, sum(litres) AS milk_l, coalesce(sum(litres) FILTER (held), 0) AS withheld_l,
       coalesce(sum(litres) FILTER (held), 0) / nullif(sum(litres), 0) AS withheld_share,
       count(DISTINCT MdpAniId) FILTER (held) AS n_animals
FROM m GROUP BY 1, 2
"""


def top_repeat_breeders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The animals of each farm that need the most AI attempts per conception."""
    t = FarmTables(spark, root)
    per = (insemination_outcomes(t).where(F.col("InsId").isNotNull()).groupBy("LacAniId")
           .agg(F.count(F.lit(1)).alias("n_ai"), F.count_if("successful_insem").alias("n_conceptions")))
    per = per.join(t.animal.select("AniId", "customer_id", clean_id("AniLifeNumber").alias("AniLifeNumber")),
                   F.col("LacAniId") == F.col("AniId"))
    per = per.withColumn("services", F.col("n_ai") / F.greatest("n_conceptions", F.lit(1)))
    order = Window.partitionBy("customer_id").orderBy(F.desc("services"), F.desc("n_ai"), "AniId")
    return per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "customer_id", "rank", "AniId", "AniLifeNumber", "n_ai", "n_conceptions", "services")


TOP_REPEAT_BREEDERS_SQL = "WITH " + INSEMINATION_LACTATION_CTE + """,
p AS (SELECT LacAniId, count(*) AS n_ai, count(*) FILTER (successful_insem) AS n_conceptions
      FROM io WHERE InsId IS NOT NULL GROUP BY 1),
s AS (SELECT a.customer_id, a.AniId, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber, n_ai, n_conceptions,
             n_ai / greatest(n_conceptions, 1) AS services FROM p JOIN animal a ON a.AniId = p.LacAniId)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY services DESC, n_ai DESC, AniId) AS INTEGER) AS rank,
       AniId, AniLifeNumber, n_ai, n_conceptions, services
FROM s QUALIFY rank <= 10
"""


def sire_conception_rates(spark: SparkSession, root: str) -> DataFrame:
    """Conception rate of each bull, over all attempts and over first attempts."""
    t = FarmTables(spark, root)
    ai = t.insemination.where(F.col("InsSirId").isNotNull())
    conceived = t.pregnancy.where(F.col("PreInsId").isNotNull()).select("PreInsId").distinct()
    ok, first = F.col("PreInsId").isNotNull(), F.col("InsNumber") == 1
    rates = ai.join(conceived, F.col("InsId") == F.col("PreInsId"), "left").groupBy("InsSirId").agg(
        F.count(F.lit(1)).alias("n_ai"), F.count_if(ok).alias("n_conceived"),
        F.try_divide(F.count_if(ok), F.count(F.lit(1))).alias("conception_rate"),
        F.try_divide(F.count_if(ok & first), F.count_if(first)).alias("first_ai_rate"))
    farms = (ai.join(t.lactation, F.col("InsLacId") == F.col("LacId")).join(t.animal, F.col("LacAniId") == F.col("AniId"))
             .groupBy("InsSirId").agg(F.count_distinct("customer_id").alias("n_farms")))
    return rates.join(farms, "InsSirId", "left").fillna(0, ["n_farms"])


SIRE_CONCEPTION_RATES_SQL = """
WITH c AS (SELECT i.*, i.InsId IN (SELECT PreInsId FROM pregnancy WHERE PreInsId IS NOT NULL) AS ok
           FROM insemination i WHERE InsSirId IS NOT NULL),
f AS (SELECT c.InsSirId, count(DISTINCT a.customer_id) AS n_farms
      FROM c JOIN lactation l ON l.LacId = c.InsLacId JOIN animal a ON a.AniId = l.LacAniId GROUP BY 1)
SELECT c.InsSirId, count(*) AS n_ai, count(*) FILTER (ok) AS n_conceived, count(*) FILTER (ok) / count(*) AS conception_rate,
       count(*) FILTER (ok AND InsNumber = 1) / nullif(count(*) FILTER (InsNumber = 1), 0) AS first_ai_rate,
       coalesce(any_value(f.n_farms), 0) AS n_farms
FROM c LEFT JOIN f ON f.InsSirId = c.InsSirId GROUP BY 1
"""


def dry_days_gaps(spark: SparkSession, root: str, after: str = "2016-10-30", before: str = "2023-11-19") -> DataFrame:
    """Lactations that must have ended in a dry period, and how many lack its length. An animal's
    last lactation is left out, as its dry period has not ended."""
    t = FarmTables(spark, root)
    animal = Window.partitionBy("LacAniId")
    later = animal.orderBy(F.unix_date("LacCalvingDate")).rangeBetween(1, Window.unboundedFollowing)
    lac = t.lactation.where(F.col("LacAniId").isNotNull()).select(
        "LacAniId", "LacNumber", "LacCalvingDate", F.max("LacNumber").over(animal).alias("_last"),
        F.datediff(F.min("LacCalvingDate").over(later), "LacDryOffDate").alias("dry_days"))
    lac = lac.where((F.col("LacNumber") > 0) & (F.col("LacNumber") < F.col("_last"))
                    & (F.col("LacCalvingDate") > F.lit(after).cast("date")) & (F.col("LacCalvingDate") < F.lit(before).cast("date")))
    return (lac.join(t.animal.select("AniId", "AniActive"), F.col("LacAniId") == F.col("AniId"), "left").groupBy("AniActive")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("dry_days").isNull()).alias("n_missing"),
                 F.avg("dry_days").alias("mean_dry_days")))


DRY_DAYS_GAPS_SQL = """
WITH d AS (
  SELECT l.LacAniId, (SELECT min(n.LacCalvingDate) FROM lactation n
                      WHERE n.LacAniId = l.LacAniId AND n.LacCalvingDate > l.LacCalvingDate) - l.LacDryOffDate AS dry_days
  FROM lactation l
  WHERE l.LacNumber > 0 AND l.LacNumber < (SELECT max(m.LacNumber) FROM lactation m WHERE m.LacAniId = l.LacAniId)
    AND l.LacCalvingDate > DATE '2016-10-30' AND l.LacCalvingDate < DATE '2023-11-19')
SELECT a.AniActive, count(*) AS n, count(*) FILTER (dry_days IS NULL) AS n_missing, avg(dry_days) AS mean_dry_days
FROM d LEFT JOIN animal a ON a.AniId = d.LacAniId GROUP BY 1
"""


def yield_by_calving_age(spark: SparkSession, root: str) -> DataFrame:
    """Milk per lactation by age at calving. The ratio of the largest to the smallest deviation tells
    whether a test that takes equal variances may be used."""
    cycles = cycles_with_age(FarmTables(spark, root)).where(F.col("age_months").between(24, 131))
    ages = cycles.groupBy(F.floor(F.col("age_months") / 12).cast("int").alias("age_years")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("total_milk_production").alias("mean_milk"),
        F.stddev_samp("total_milk_production").alias("sd_milk"))
    everything = Window.partitionBy()   # at most nine ages
    ratio = F.try_divide(F.max("sd_milk").over(everything), F.min("sd_milk").over(everything))
    return ages.withColumn("sd_ratio", ratio).withColumn("equal_variance", F.col("sd_ratio") < 2)


YIELD_BY_CALVING_AGE_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
b AS (SELECT total_milk_production AS milk, a.AniBirthday AS b, LacCalvingDate AS c,
             (year(LacCalvingDate) - year(a.AniBirthday)) * 12 + month(LacCalvingDate) - month(a.AniBirthday) AS m
      FROM lcsn JOIN animal a ON a.AniId = lcsn.AniId),
g AS (SELECT milk, CASE WHEN m > 0 AND day(c) < day(b) THEN m - 1 ELSE m END AS age FROM b),
y AS (SELECT CAST(age // 12 AS INTEGER) AS age_years, count(*) AS n, avg(milk) AS mean_milk, stddev_samp(milk) AS sd_milk
      FROM g WHERE age BETWEEN 24 AND 131 GROUP BY 1)
SELECT *, max(sd_milk) OVER () / nullif(min(sd_milk) OVER (), 0) AS sd_ratio, sd_ratio < 2 AS equal_variance FROM y
"""


def visit_day_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The milking robots' visits per animal and day beside the daily milk totals."""
    t = FarmTables(spark, root)
    visits = (t.milk_visit.where(F.col("MviStartTime").isNotNull())
              .join(t.device_visit.where(F.col("DviAniId").isNotNull()), F.col("MviDviId") == F.col("DviId")))
    kg = F.coalesce("MviMilkYield", F.lit(0.0))
    per_day = visits.groupBy(F.col("DviAniId").alias("AniId"), F.to_date("MviStartTime").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("n_milkings"), F.sum(kg).alias("visit_kg"),
        F.sum(F.when(F.col("MviMilkDestination") == 1, kg).otherwise(0.0)).alias("kept_kg"))
    totals = (t.milk_day.groupBy(F.col("MdpAniId").alias("AniId"), F.col("MdpProductionDate").alias("visit_date"))
              .agg(F.max("MdpDayProduction").alias("day_kg"), F.max("MdpMilkings").alias("day_milkings")))
    animals = t.animal.select("AniId", clean_id("AniLifeNumber").alias("AniLifeNumber"))
    return per_day.join(totals, ["AniId", "visit_date"], "left").join(animals, "AniId", "left").select(
        "AniId", "visit_date", "AniLifeNumber", "n_milkings", "visit_kg", "kept_kg", "day_kg", "day_milkings",
        (F.col("visit_kg") - F.col("day_kg")).alias("diff_kg"))


VISIT_DAY_RECONCILIATION_SQL = """
WITH v AS (SELECT d.DviAniId AS AniId, CAST(m.MviStartTime AS DATE) AS visit_date, count(*) AS n_milkings,
                  coalesce(sum(MviMilkYield), 0) AS visit_kg,
                  coalesce(sum(MviMilkYield) FILTER (MviMilkDestination = 1), 0) AS kept_kg
           FROM milk_visit m JOIN device_visit d ON d.DviId = m.MviDviId
           WHERE m.MviStartTime IS NOT NULL AND d.DviAniId IS NOT NULL GROUP BY 1, 2),
t AS (SELECT MdpAniId, MdpProductionDate, max(MdpDayProduction) AS day_kg, max(MdpMilkings) AS day_milkings FROM milk_day GROUP BY 1, 2)
SELECT v.AniId, visit_date, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber, n_milkings, visit_kg, kept_kg, day_kg, day_milkings,
       visit_kg - day_kg AS diff_kg
FROM v LEFT JOIN t ON t.MdpAniId = v.AniId AND t.MdpProductionDate = v.visit_date LEFT JOIN animal a ON a.AniId = v.AniId
"""


def first_birthdays(t: FarmTables) -> DataFrame:
    """(_num, birthday): the earliest birthday recorded for each space-free animal number."""
    return (t.animal.where(F.col("AniBirthday").isNotNull()).groupBy(clean_id("AniLifeNumber").alias("_num"))
            .agg(F.min("AniBirthday").alias("birthday")))


def sale_price_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Sale price by the cow's age at sale, with an analysis of variance between the age bands."""
    t = FarmTables(spark, root)
    sales = slaughter_clean(t.animals_slaughter).where(F.col("selling_price").isNotNull())
    age = whole_months("birthday", "slaughter_date")
    band = first_match([(age < 53, "< 53m"), (age < 67, "53-66m"), (age < 84, "67-83m"), (age >= 84, "84m+")])
    sales = (sales.join(first_birthdays(t), F.col("AniLifeNumber") == F.col("_num"))
             .select(band.alias("age_band"), "selling_price").where(F.col("age_band").isNotNull()))
    median = exact_quantiles(sales, "selling_price", [0.5], ["age_band"]).select("age_band", F.col("q").alias("median_price"))
    bands = sales.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"), F.avg("selling_price").alias("mean_price"),
                                          F.stddev_samp("selling_price").alias("sd_price"))
    out = attach_row(join_null_safe(bands, median, ["age_band"]), one_way_anova(sales, "selling_price", "age_band").select("f", "p_value"))
    return out.select("age_band", "n", "mean_price", "median_price", "sd_price", "f", "p_value")
