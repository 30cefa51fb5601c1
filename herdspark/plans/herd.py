"""The herd as a business: how many animals there are and why, what they earn, what illness costs, whose
daughters milk well, and which animals have a wrong number.

Days are matched to days by equal keys: by blocks of days where a range is asked for, and by a calendar of each
farm where the next invoice is. Animals of one farm never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import DELIVERED_SHARE, KG_PER_LITRE, clean_id, clean_id_or_null
from herdspark.operators.windows import asof_forward
from herdspark.plans.audits import milk_invoice_lines
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES, stored_cycle_summary
from herdspark.plans.health import diagnoses, is_health_problem
from herdspark.plans.registry import slaughter_clean
from herdspark.sources.readers import FarmTables

DAYS_BEFORE, DAYS_AFTER = 14, 30
#: Days from a successful insemination to the birth.
GESTATION = (260, 300)


def herd_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Cows and heifers of each farm at every month end, and the month's arrivals and departures by kind."""
    rows = (FarmTables(spark, root).animals_history.where(F.trim("category") != "MA")
            .select("customer_id", "date", clean_id("animal").alias("num"), F.trim("category").alias("category"), "entry_code", "entry_date", "exit_code", "exit_date"))
    there = F.col("exit_date").isNull() | (F.col("exit_date") > F.col("date"))
    herd = rows.groupBy("customer_id", "date").agg(*[
        F.count_distinct(F.when(there & (F.col("category") == kind), F.col("num"))).alias(name) for name, kind in (("n_cows", "COW"), ("n_heifers", "HEIFER"))])

    def moves(day: str, code: str, kinds: dict[str, str | None]) -> DataFrame:
        """Distinct animals and days by month; a move has each kind that any of its rows has."""
        each = rows.where(F.col(day).isNotNull()).groupBy("customer_id", "num", day).agg(
            *[(F.max(F.coalesce(F.col(code) == kind, F.lit(False))) if kind else F.lit(True)).alias(name) for name, kind in kinds.items()])
        return each.groupBy("customer_id", F.last_day(day).alias("month_end")).agg(*[F.count_if(name).alias(name) for name in kinds])

    out = herd.withColumn("month_end", F.last_day("date"))
    for found in (moves("entry_date", "entry_code", {"n_born": "N", "n_bought": "A"}), moves("exit_date", "exit_code", {"n_slaughtered": "B", "n_died": "M", "n_left": None})):
        out = out.join(found, ["customer_id", "month_end"], "left")
    return out.drop("month_end").fillna(0)


def milk_around_diagnosis(spark: SparkSession, root: str, before: int = DAYS_BEFORE, after: int = DAYS_AFTER) -> DataFrame:
    """Mean daily milk by days since a health problem, for each disease category, and its change against the
    event's own days before."""
    t = FarmTables(spark, root)
    width = before + after + 1  # a period of so many days touches two blocks at most
    block = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01")) / width)
    events = diagnoses(t).where(is_health_problem()).select("DiaId", "DisDcaId", "DiaDate", F.col("DiaAniId").alias("MdpAniId"), F.explode(
        F.sequence(block(F.date_sub("DiaDate", before)), block(F.date_add("DiaDate", after)))).alias("block"))
    milk = (t.milk_day.where(F.col("MdpAniId").isNotNull()).groupBy("MdpAniId", "MdpProductionDate").agg(F.max("MdpDayProduction").alias("kg"))
            .withColumn("block", block("MdpProductionDate")))
    day = F.datediff("MdpProductionDate", "DiaDate")
    days = events.join(milk, ["MdpAniId", "block"]).withColumn("day", day).where(F.col("day").between(-before, after))
    usual = F.avg(F.when(F.col("day") < 0, F.col("kg"))).over(Window.partitionBy("DiaId"))
    return days.withColumn("change", F.col("kg") - usual).groupBy("DisDcaId", "day").agg(
        F.count("*").alias("n_events"), F.avg("kg").alias("mean_kg"), F.avg("change").alias("mean_change_kg"))


def life_number_repair(spark: SparkSession, root: str) -> DataFrame:
    """Proposed numbers for animals whose own is missing or unknown to the registry: that of the only free one
    registered on the farm with the same birthday, by the same mother if that narrows it down."""
    t = FarmTables(spark, root)
    herd = t.animal.withColumns({"num": clean_id_or_null("AniLifeNumber"), "own_mother": clean_id_or_null("AniMotherLifeNumber")})
    registry = t.animals.select("customer_id", F.col("birth_date").alias("AniBirthday"), clean_id_or_null("national_number").alias("num"), clean_id_or_null("mother").alias("mother")).where("num IS NOT NULL")
    known = registry.select("num").distinct()
    lost = herd.where("num IS NULL").unionByName(herd.where("num IS NOT NULL").join(known, "num", "left_anti")).select("AniId", "customer_id", "AniLifeNumber", "AniBirthday", "own_mother")
    free = registry.join(herd.select("customer_id", "num").dropna(), ["customer_id", "num"], "left_anti").withColumnRenamed("num", "candidate")
    same = F.when(F.col("mother") == F.col("own_mother"), F.col("candidate"))
    found = lost.join(free, ["customer_id", "AniBirthday"], "left").groupBy("AniId", "customer_id", "AniLifeNumber").agg(
        F.count_distinct("candidate").alias("n_all"), F.max("candidate").alias("any"), F.count_distinct(same).alias("n_same"), F.max(same).alias("same"))
    n = F.when(F.col("n_same") > 0, F.col("n_same")).otherwise(F.col("n_all"))
    return found.select("AniId", "customer_id", "AniLifeNumber", n.alias("n_candidates"), F.when(n == 1, F.coalesce("same", "any")).alias("proposed_number"))


def sire_daughter_yield(spark: SparkSession, root: str) -> DataFrame:
    """First-lactation milk of each bull's daughters, and how far it is from the other first lactations of their farms."""
    t = FarmTables(spark, root)
    animals = t.animal.select("AniId", "customer_id", "AniBirthday", clean_id_or_null("AniLifeNumber").alias("num"), clean_id_or_null("AniMotherLifeNumber").alias("mother"))
    first = (stored_cycle_summary(t).where((F.col("RemLactation_LacNumber") == 1) & F.col("avg_daily_yield").isNotNull())
             .select("AniId", "LacCalvingDate", "avg_daily_yield").join(animals.drop("num"), "AniId"))
    usual = first.groupBy("customer_id").agg(F.avg("avg_daily_yield").alias("usual"))
    attempts = (t.insemination.join(t.lactation, F.col("InsLacId") == F.col("LacId")).join(animals.select(F.col("AniId").alias("LacAniId"), F.col("num").alias("mother")), "LacAniId")
                .where("mother IS NOT NULL").select("mother", "InsSirId", "InsDate", "InsId"))
    sired = (first.where("mother IS NOT NULL").join(attempts, "mother").where(F.datediff("AniBirthday", "InsDate").between(*GESTATION))
             .groupBy("AniId", "LacCalvingDate", "customer_id", "avg_daily_yield").agg(F.max_by("InsSirId", F.struct("InsDate", "InsId")).alias("InsSirId")))
    return sired.where("InsSirId IS NOT NULL").join(usual, "customer_id").groupBy("InsSirId").agg(
        F.count_distinct("AniId").alias("n_daughters"), F.count_distinct("customer_id").alias("n_farms"), F.avg("avg_daily_yield").alias("mean_yield"),
        F.avg(F.col("avg_daily_yield") - F.col("usual")).alias("farm_difference"))


def milk_prices(t: FarmTables) -> DataFrame:
    """(customer_id, date, price) for each day with milk: the price of the farm's next invoice, else of its last one."""
    invoices = milk_invoice_lines(t.gl_entries).groupBy("customer_id", F.col("date").alias("invoiced")).agg(
        F.try_divide(F.sum(F.col("credit") - F.col("debit")), F.nullif(F.sum("quantity"), F.lit(0.0))).alias("price")).where("price IS NOT NULL")
    days = t.milk_day.select("customer_id", F.col("MdpProductionDate").alias("date")).distinct()
    last = invoices.groupBy("customer_id").agg(F.max_by("price", "invoiced").alias("last_price"))
    return asof_forward(days, invoices, "customer_id", "date", "invoiced", ["price"]).join(last, "customer_id", "left").select(
        "customer_id", "date", F.coalesce("m_price", "last_price").alias("price"))


def animal_lifetime_income(spark: SparkSession, root: str) -> DataFrame:
    """What each animal earned: its delivered milk at its farm's price of the time, and its sale for slaughter."""
    t = FarmTables(spark, root)
    milk = t.milk_day.groupBy("customer_id", F.col("MdpProductionDate").alias("date"), F.col("MdpAniId").alias("AniId")).agg((F.sum("MdpDayProduction") / KG_PER_LITRE * DELIVERED_SHARE).alias("litres"))
    milk = milk.join(milk_prices(t), ["customer_id", "date"], "left").groupBy("AniId").agg(
        F.sum("litres").alias("milk_l"), F.sum(F.when(F.col("price").isNull(), F.col("litres"))).alias("unpriced_l"), F.sum(F.col("litres") * F.col("price")).alias("milk_income"))
    numbers = t.animal.select("AniId", clean_id_or_null("AniLifeNumber").alias("AniLifeNumber"))
    sales = slaughter_clean(t.animals_slaughter).select(F.nullif("AniLifeNumber", F.lit("")).alias("AniLifeNumber"), F.col("selling_price").alias("sale_income"))
    columns = ["milk_l", "unpriced_l", "milk_income", "sale_income"]
    both = milk.join(numbers, "AniId", "left").drop("AniId").unionByName(sales, allowMissingColumns=True)
    return both.groupBy("AniLifeNumber").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in columns]).withColumn("income", F.col("milk_income") + F.col("sale_income"))


# Reference SQL (DuckDB).
HERD_INVENTORY_SQL = """
WITH h AS (SELECT *, replace(animal, ' ', '') AS n, trim(category) AS c FROM animals_history WHERE trim(category) <> 'MA'),
k AS (SELECT DISTINCT customer_id, date FROM h)
SELECT customer_id, date,
  (SELECT count(DISTINCT n) FROM h WHERE h.customer_id = k.customer_id AND h.date = k.date AND c = 'COW' AND (exit_date IS NULL OR exit_date > h.date)) AS n_cows,
  (SELECT count(DISTINCT n) FROM h WHERE h.customer_id = k.customer_id AND h.date = k.date AND c = 'HEIFER' AND (exit_date IS NULL OR exit_date > h.date)) AS n_heifers,
  (SELECT count(DISTINCT (n, entry_date)) FROM h WHERE h.customer_id = k.customer_id AND last_day(entry_date) = last_day(k.date) AND entry_code = 'N') AS n_born,
  (SELECT count(DISTINCT (n, entry_date)) FROM h WHERE h.customer_id = k.customer_id AND last_day(entry_date) = last_day(k.date) AND entry_code = 'A') AS n_bought,
  (SELECT count(DISTINCT (n, exit_date)) FROM h WHERE h.customer_id = k.customer_id AND last_day(exit_date) = last_day(k.date) AND exit_code = 'B') AS n_slaughtered,
  (SELECT count(DISTINCT (n, exit_date)) FROM h WHERE h.customer_id = k.customer_id AND last_day(exit_date) = last_day(k.date) AND exit_code = 'M') AS n_died,
  (SELECT count(DISTINCT (n, exit_date)) FROM h WHERE h.customer_id = k.customer_id AND last_day(exit_date) = last_day(k.date)) AS n_left
FROM k
"""

MILK_AROUND_DIAGNOSIS_SQL = """
WITH e AS (SELECT d.DiaId, d.DiaAniId, d.DiaDate, s.DisDcaId FROM diagnosis d JOIN disease s ON s.DisId = d.DiaDisId
           WHERE s.DisName <> 'Drying-off' AND lower(s.DisName) NOT LIKE '%vaccin%'),
m AS (SELECT MdpAniId, MdpProductionDate AS p, max(MdpDayProduction) AS kg FROM milk_day GROUP BY 1, 2),
x AS (SELECT e.*, CAST(p - DiaDate AS INTEGER) AS day, kg, avg(kg) FILTER (p < DiaDate) OVER (PARTITION BY DiaId) AS usual
      FROM e JOIN m ON MdpAniId = DiaAniId AND p BETWEEN DiaDate - 14 AND DiaDate + 30)
SELECT DisDcaId, day, count(*) AS n_events, avg(kg) AS mean_kg, avg(kg - usual) AS mean_change_kg FROM x GROUP BY 1, 2
"""

LIFE_NUMBER_REPAIR_SQL = """
WITH a AS (SELECT *, nullif(regexp_replace(AniLifeNumber, '\\s', '', 'g'), '') AS n, nullif(regexp_replace(AniMotherLifeNumber, '\\s', '', 'g'), '') AS m FROM animal),
r AS (SELECT customer_id, birth_date, nullif(regexp_replace(national_number, '\\s', '', 'g'), '') AS n, regexp_replace(mother, '\\s', '', 'g') AS m FROM animals),
x AS (SELECT a.AniId, a.customer_id, a.AniLifeNumber, r.n, coalesce(r.m = a.m, false) AS same
      FROM a LEFT JOIN r ON r.customer_id = a.customer_id AND r.birth_date = a.AniBirthday AND r.n IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM a b WHERE b.customer_id = r.customer_id AND b.n = r.n)
      WHERE a.n IS NULL OR NOT EXISTS (SELECT 1 FROM r q WHERE q.n = a.n)),
y AS (SELECT *, bool_or(same) OVER (PARTITION BY AniId) AS narrowed FROM x)
SELECT AniId, customer_id, AniLifeNumber, count(DISTINCT n) FILTER (same OR NOT narrowed) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN max(n) FILTER (same OR NOT narrowed) END AS proposed_number
FROM y GROUP BY 1, 2, 3
"""

SIRE_DAUGHTER_YIELD_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
a AS (SELECT AniId, customer_id, AniBirthday, nullif(replace(AniLifeNumber, ' ', ''), '') AS n, nullif(replace(AniMotherLifeNumber, ' ', ''), '') AS mother FROM animal),
f AS (SELECT c.AniId, c.LacCalvingDate, avg_daily_yield AS y, a.* EXCLUDE (AniId), avg(avg_daily_yield) OVER (PARTITION BY customer_id) AS usual
      FROM lcs c JOIN a ON a.AniId = c.AniId WHERE RemLactation_LacNumber = 1 AND avg_daily_yield IS NOT NULL),
s AS (SELECT f.*, (SELECT struct_pack(d := InsDate, i := InsId, s := InsSirId) FROM insemination JOIN lactation ON LacId = InsLacId JOIN a m ON m.AniId = LacAniId
                   WHERE m.n = f.mother AND f.AniBirthday - InsDate BETWEEN 260 AND 300 ORDER BY InsDate DESC, InsId DESC LIMIT 1).s AS InsSirId FROM f)
SELECT InsSirId, count(DISTINCT AniId) AS n_daughters, count(DISTINCT customer_id) AS n_farms, avg(y) AS mean_yield, avg(y - usual) AS farm_difference
FROM s WHERE InsSirId IS NOT NULL GROUP BY 1
"""

ANIMAL_LIFETIME_INCOME_SQL = """
WITH i AS (SELECT customer_id, date, sum(credit - debit) / nullif(sum(quantity), 0) AS price
           FROM (SELECT DISTINCT * FROM gl_entries WHERE gl_account_number = '706100') GROUP BY 1, 2 HAVING coalesce(sum(quantity), 0) <> 0),
m AS (SELECT nullif(replace(a.AniLifeNumber, ' ', ''), '') AS n, d.MdpDayProduction / 1.03 * 0.959 AS l, coalesce(
        (SELECT arg_min(price, date) FROM i WHERE i.customer_id = d.customer_id AND date >= MdpProductionDate),
        (SELECT arg_max(price, date) FROM i WHERE i.customer_id = d.customer_id AND date < MdpProductionDate)) AS price
      FROM milk_day d LEFT JOIN animal a ON a.AniId = d.MdpAniId),
u AS (SELECT n, l, CASE WHEN price IS NULL THEN l END AS unpriced, l * price AS milk, NULL AS sale FROM m
      UNION ALL SELECT nullif(replace(national_number, ' ', ''), ''), NULL, NULL, NULL, selling_price
      FROM (SELECT DISTINCT national_number, date, weight, selling_price, classification, category FROM animals_slaughter))
SELECT n AS AniLifeNumber, coalesce(sum(l), 0) AS milk_l, coalesce(sum(unpriced), 0) AS unpriced_l, coalesce(sum(milk), 0) AS milk_income,
       coalesce(sum(sale), 0) AS sale_income, coalesce(sum(milk), 0) + coalesce(sum(sale), 0) AS income FROM u GROUP BY 1
"""
