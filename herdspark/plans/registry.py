"""Registry and herd-register jobs: key cleaning, latest registry record, slaughter
returns, entry/exit metadata, birthday backfill and the register audits.

Animals are matched across systems by their national (life) number with every space
removed; blank numbers cannot serve as keys.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import clean_id, clean_id_or_null
from herdspark.operators.joins import backfill, flag_exists
from herdspark.operators.profile import duplicate_keys
from herdspark.operators.windows import latest_per_key, spread_nulls
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES, lactation_cycle_summary
from herdspark.sources.readers import FarmTables

# Carcass grades entered in an older notation, mapped to the current one.
GRADE_RECODES = {"O=3": "O-3", "P+2": "P-2", "P+3": "P-3", "P+4": "P-4", "P=2": "P-2", "P=3": "P-3"}
META_CUTOFF = _dt.date(2025, 3, 12)   # registry snapshot date used for the entry/exit metadata


def largest_farm(animal: DataFrame) -> str:
    """The farm with the most herd-register rows (lowest id on ties): a default tenant."""
    row = (animal.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
           .orderBy(F.col("count").desc(), F.col("customer_id")).first())
    return row["customer_id"] if row else ""


LARGEST_FARM_SQL = "(SELECT customer_id FROM animal WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, customer_id LIMIT 1)"


def animal_id_clean(animal: DataFrame) -> DataFrame:
    """Cleaned life and mother numbers per register row and why a number cannot be a key."""
    a = animal.select("AniId", "AniLifeNumber",
                      clean_id("AniLifeNumber").alias("AniLifeNumber_clean"),
                      clean_id("AniMotherLifeNumber").alias("AniMotherLifeNumber_clean"))
    counts = (a.where(F.col("AniLifeNumber_clean") != "").groupBy(F.col("AniLifeNumber_clean").alias("_k"))
              .agg(F.count(F.lit(1)).alias("_n")))
    j = a.join(counts, F.col("AniLifeNumber_clean") == F.col("_k"), "left")
    problem = (F.when(F.col("AniLifeNumber").isNull(), F.lit("null"))
                .when(F.col("AniLifeNumber_clean") == "", F.lit("blank"))
                .when(F.col("_n") > 1, F.lit("duplicate")))
    return j.select("AniId", "AniLifeNumber_clean", "AniMotherLifeNumber_clean", problem.alias("key_problem"))


def of_farm(df: DataFrame, customer_id: str | None) -> DataFrame:
    """The rows of one farm, or all rows."""
    return df if customer_id is None else df.where(F.col("customer_id") == customer_id)


def herd_history_latest(animals_history: DataFrame, customer_id: str | None, cutoff=META_CUTOFF) -> DataFrame:
    """One latest registry record per animal of a farm, or of each farm (males dropped), before ``cutoff``."""
    h = (of_farm(animals_history, customer_id).where(F.col("date") < F.lit(cutoff))
         .distinct()
         .select(clean_id("animal").alias("national_number"), F.trim("category").alias("category"),
                 "customer_id", "date", "entry_code", "entry_date", "exit_code", "exit_date")
         .where(F.col("category").isNull() | (F.col("category") != "MA")))
    order = [("date", "desc"), ("exit_date", "desc"), ("entry_date", "desc"),
             ("exit_code", "asc"), ("entry_code", "asc"), ("category", "asc")]
    return latest_per_key(h, ["customer_id", "national_number"], order)


def slaughter_clean(animals_slaughter: DataFrame, customer_id: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct slaughter returns (of one farm, or all farms) with the cleaned number and
    harmonised carcass grades, and the columns ``keep`` as they are."""
    s = of_farm(animals_slaughter, customer_id)
    s = s.select("national_number", "date", "weight", "selling_price", "classification", "category", *keep).distinct()
    from herdspark.functions.expr import recode
    return s.select(clean_id("national_number").alias("AniLifeNumber"), "national_number",
                    F.col("date").alias("slaughter_date"), "weight", "selling_price",
                    recode("classification", GRADE_RECODES).alias("classification"), "category", *keep)


def farm_key(customer_id: str, number: Column) -> Column:
    """A number within its farm, for joins that must not cross farms; NULL without a number."""
    return F.concat(F.col(customer_id), F.lit("\u0000"), number)


def animal_meta(t: FarmTables, customer_id: str | None, cutoff=META_CUTOFF) -> DataFrame:
    """Entry and exit metadata per animal of a farm from the registry history, the herd
    register (born on farm when the mother is in the herd) and slaughter returns.

    Without a farm, the rows of every farm, each from that farm's own tables, with their ``customer_id``."""
    hist = herd_history_latest(t.animals_history, customer_id, cutoff)
    herd = of_farm(t.animal, customer_id)
    ani = herd.select(farm_key("customer_id", clean_id("AniLifeNumber")).alias("_num"), "AniId", "AniBirthday", "AniMotherLifeNumber")
    m = hist.join(ani, farm_key("customer_id", F.col("national_number")) == ani["_num"], "left").drop("_num")
    herd_numbers = herd.select(farm_key("customer_id", clean_id_or_null("AniLifeNumber")).alias("num"))
    m = flag_exists(m, farm_key("customer_id", clean_id_or_null("AniMotherLifeNumber")), herd_numbers, "num", "_mother_in_herd")
    m = m.withColumn("entry_code", F.when(F.col("entry_code").isNull() & F.col("_mother_in_herd"), F.lit("N"))
                     .otherwise(F.col("entry_code")))
    m = m.withColumn("entry_date", F.when(F.col("entry_date").isNull() & (F.col("entry_code") == "N"), F.col("AniBirthday"))
                     .otherwise(F.col("entry_date")))
    sl = slaughter_clean(t.animals_slaughter, customer_id, keep=["customer_id"]).select(
        farm_key("customer_id", F.col("AniLifeNumber")).alias("_snum"), "slaughter_date", "weight", "selling_price", "classification")
    m = m.join(sl, farm_key("customer_id", F.col("national_number")) == sl["_snum"], "left").drop("_snum")
    m = m.withColumn("exit_code", F.when(F.col("exit_code").isNull() & F.col("slaughter_date").isNotNull(), F.lit("B"))
                     .otherwise(F.col("exit_code")))
    m = m.withColumn("exit_date", F.coalesce(F.col("exit_date"), F.col("slaughter_date")))
    return m.select(*(["customer_id"] if customer_id is None else []), "national_number", "AniId", "AniBirthday", "AniMotherLifeNumber",
                    "entry_code", "entry_date", "exit_code", "exit_date", "slaughter_date", "weight", "selling_price", "classification")


def animal_exit_metadata(t: FarmTables, cutoff=META_CUTOFF) -> DataFrame:
    """``animal_meta`` for every farm at once, one row per animal number: the latest
    registry record (males dropped) with the born-on-farm entry rule and the slaughter
    return filling a missing exit. Columns: num, customer_id, entry/exit code and date,
    slaughter_date, weight, selling_price, classification."""
    hist = (t.animals_history.where(F.col("date") < F.lit(cutoff))
            .where(F.trim("category").isNull() | (F.trim("category") != "MA"))
            .select(clean_id_or_null("animal").alias("num"), "customer_id", "date", "entry_code", "entry_date",
                    "exit_code", "exit_date")
            .where(F.col("num").isNotNull()))
    order = [("date", "desc"), ("exit_date", "desc"), ("entry_date", "desc"),
             ("exit_code", "asc"), ("entry_code", "asc"), ("customer_id", "asc")]
    latest = latest_per_key(hist, "num", order)
    reg = (t.animal.select(clean_id_or_null("AniLifeNumber").alias("_rnum"), F.col("customer_id").alias("_rc"),
                           clean_id_or_null("AniMotherLifeNumber").alias("_mnum"), "AniBirthday")
           .where(F.col("_rnum").isNotNull())
           .groupBy("_rnum", "_rc").agg(F.min("_mnum").alias("_mnum"), F.min("AniBirthday").alias("_bd")))
    herd = reg.select(F.col("_rnum").alias("_hnum"), F.col("_rc").alias("_hc")).distinct()
    m = latest.join(reg, (latest["num"] == reg["_rnum"]) & (latest["customer_id"] == reg["_rc"]), "left")
    m = m.join(herd, (F.col("_mnum") == F.col("_hnum")) & (F.col("customer_id") == F.col("_hc")), "left")
    m = m.withColumn("entry_code", F.when(F.col("entry_code").isNull() & F.col("_hnum").isNotNull(), F.lit("N"))
                     .otherwise(F.col("entry_code")))
    m = m.withColumn("entry_date", F.when(F.col("entry_date").isNull() & (F.col("entry_code") == "N"), F.col("_bd"))
                     .otherwise(F.col("entry_date")))
    sl = latest_per_key(slaughter_clean(t.animals_slaughter).where(F.col("AniLifeNumber") != ""), "AniLifeNumber",
                        [("slaughter_date", "desc"), ("weight", "desc"),
                         ("selling_price", "desc")])
    sl = sl.select(F.col("AniLifeNumber").alias("_snum"), "slaughter_date", "weight", "selling_price", "classification")
    m = m.join(sl, m["num"] == sl["_snum"], "left")
    m = m.withColumn("exit_code", F.when(F.col("exit_code").isNull() & F.col("slaughter_date").isNotNull(), F.lit("B"))
                     .otherwise(F.col("exit_code")))
    m = m.withColumn("exit_date", F.coalesce(F.col("exit_date"), F.col("slaughter_date")))
    return m.select("num", "customer_id", "entry_code", "entry_date", "exit_code", "exit_date", "slaughter_date",
                    "weight", "selling_price", "classification")


def animal_exits(t: FarmTables) -> DataFrame:
    """(num, exit_date): the latest entry/exit-metadata exit per animal number over all farms,
    computed farm-independently: registry exit, else slaughter date."""
    hist = (t.animals_history.where(F.col("date") < F.lit(META_CUTOFF))
            .where(F.trim("category").isNull() | (F.trim("category") != "MA"))
            .select(clean_id("animal").alias("num"), "customer_id", "date", "exit_date"))
    latest = latest_per_key(hist, ["num", "customer_id"],
                            [("date", "desc"), ("exit_date", "desc")])
    sl = (t.animals_slaughter.select(clean_id("national_number").alias("_snum"), F.col("customer_id").alias("_sc"),
                                     F.col("date").alias("slaughter_date")).distinct())
    j = latest.join(sl, (latest["num"] == sl["_snum"]) & (latest["customer_id"] == sl["_sc"]), "left")
    j = j.withColumn("exit_date", F.coalesce("exit_date", "slaughter_date"))
    return j.groupBy("num").agg(F.max("exit_date").alias("exit_date"))


def lactation_registry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each lactation with its animal's registry entry and exit on the animal's own farm.

    Of several registry rows of an animal one with a known mother goes first, then the lowest animal id. A
    lactation without any stays, with NULLs."""
    t = FarmTables(spark, root)
    farms = t.animal.select("AniId", "customer_id")
    cycles = (lactation_cycle_summary(t).join(farms, "AniId", "left").withColumn("AniLifeNumber", clean_id("AniLifeNumber"))
              .withColumn("_key", farm_key("customer_id", F.col("AniLifeNumber")))
              .select("_key", "AniId", "LacCalvingDate", "LacId", "AniLifeNumber", "milk_production_start_date", "milk_production_end_date", "total_milk_production"))
    meta = animal_meta(t, None).select(
        farm_key("customer_id", F.col("national_number")).alias("_key"), F.col("AniId").alias("_ani"), "AniBirthday", clean_id("AniMotherLifeNumber").alias("AniMotherLifeNumber"),
        "entry_code", "entry_date", "exit_code", "exit_date").where(F.col("_key").isNotNull())
    meta = meta.withColumn("_no_mother", (F.coalesce("AniMotherLifeNumber", F.lit("")) == "").cast("int"))
    meta = latest_per_key(meta, "_key", [("_no_mother", "asc"), ("_ani", "asc")]).drop("_ani", "_no_mother")
    # lactations without a key would all meet in one task of the join, so they are spread; taken out of it and
    # added again, they would have all lactations rebuilt twice
    cycles = cycles.withColumn("_spread", spread_nulls("_key"))
    meta = meta.withColumnRenamed("_key", "_meta_key")
    same = (F.col("_spread") == F.col("_meta_key")) & F.col("_key").isNotNull()
    return cycles.join(meta, same, "left").drop("_key", "_spread", "_meta_key")


def birthday_backfill(t: FarmTables) -> DataFrame:
    """Birthday per lactation row: own register value, else the earliest birthday of the
    same cleaned number in the register, else the earliest registry birth date."""
    lac = t.lactation.where(F.col("LacNumber") > 0).select("LacId", "LacAniId")
    ani = t.animal.select("AniId", clean_id("AniLifeNumber").alias("AniLifeNumber"), F.col("AniBirthday").alias("birthday"))
    base = lac.join(ani, lac["LacAniId"] == ani["AniId"], "left").drop("AniId")
    register = (t.animal.where(F.col("AniBirthday").isNotNull())
                .groupBy(clean_id_or_null("AniLifeNumber").alias("num")).agg(F.min("AniBirthday").alias("bd")))
    registry = (t.animals.where(F.col("birth_date").isNotNull())
                .groupBy(clean_id_or_null("national_number").alias("num")).agg(F.min("birth_date").alias("bd")))
    key = F.nullif(F.col("AniLifeNumber"), F.lit(""))
    out = backfill(base, "birthday", [("register", register, key, "num", "bd"),
                                      ("registry", registry, key, "num", "bd")])
    return out.select("LacId", "LacAniId", "AniLifeNumber", "birthday", "source")


def duplicate_key_audit(t: FarmTables) -> DataFrame:
    """Key values occurring more than once in each landed table (expected: none)."""
    parts = [
        duplicate_keys(t.animal, [clean_id("AniLifeNumber")], "animal"),
        duplicate_keys(t.lactation, [F.col("LacAniId"), F.col("LacCalvingDate")], "lactation"),
        duplicate_keys(t.insemination, [F.col("InsId")], "insemination"),
        duplicate_keys(t.milk_day, [F.col("MdpAniId"), F.col("MdpProductionDate")], "milk_day"),
        duplicate_keys(t.animals, [F.col("national_number")], "animals"),
        duplicate_keys(t.animals_history, [clean_id("animal"), F.col("date")], "animals_history"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_stays(animals_history: DataFrame, drop_males: bool) -> DataFrame:
    h = animals_history
    if drop_males:
        h = h.where(F.trim("category").isNull() | (F.trim("category") != "MA"))
    return h.select(clean_id("animal").alias("national_number"), "entry_code", "entry_date",
                    "exit_code", "exit_date").distinct()


def multiple_entries_exits_audit(animals_history: DataFrame) -> DataFrame:
    """Stays of animals with more than one registry stay, and whether they arrived twice."""
    stays = registry_stays(animals_history, drop_males=True)
    per = stays.groupBy("national_number").agg(
        F.count(F.lit(1)).alias("n_stays"),
        (F.count_if(F.col("entry_code") == "A") >= 2).alias("double_arrival"))
    multi = per.where(F.col("n_stays") > 1)
    return stays.join(multi, "national_number").select(
        "national_number", "entry_code", "entry_date", "exit_code", "exit_date", "n_stays", "double_arrival")


def code_crosstab(animals_history: DataFrame) -> DataFrame:
    """Registry stays counted by (entry code, exit code); NULL codes are their own level."""
    stays = registry_stays(animals_history, drop_males=False)
    return stays.groupBy("entry_code", "exit_code").agg(F.count(F.lit(1)).alias("n"))


def born_on_farm_check(t: FarmTables) -> DataFrame:
    """For each calf with a birthday and a mother number: is the mother in the register, and
    did some mother record calve 0..2 days before the birthday?

    The window is matched by exploding the birthday into its three candidate calving dates
    and equi-joining on (mother number, date), so no range join is planned.
    """
    calves = t.animal.where(F.col("AniBirthday").isNotNull() & F.col("AniMotherLifeNumber").isNotNull()).select(
        "AniId", "AniBirthday", clean_id_or_null("AniMotherLifeNumber").alias("mnum"))
    mothers = t.animal.select(F.col("AniId").alias("mid"), clean_id_or_null("AniLifeNumber").alias("num"))
    mother_numbers = mothers.where(F.col("num").isNotNull())
    calving = (t.lactation.where(F.col("LacCalvingDate").isNotNull())
               .join(mother_numbers, F.col("LacAniId") == F.col("mid"))
               .select(F.col("num").alias("cnum"), F.col("LacCalvingDate").alias("cdate")).distinct())
    cand = calves.select("AniId", "mnum", F.explode(F.array(*[F.date_sub("AniBirthday", k) for k in (0, 1, 2)])).alias("cdate"))
    hits = (cand.join(calving, (cand["mnum"] == calving["cnum"]) & (cand["cdate"] == calving["cdate"]), "left_semi")
            .select(F.col("AniId").alias("_hit")).distinct())
    out = flag_exists(calves, F.col("mnum"), mother_numbers, "num", "mother_in_herd")
    out = out.join(hits, out["AniId"] == hits["_hit"], "left").withColumn("matched", F.col("_hit").isNotNull())
    return out.select("AniId", "AniBirthday", "mother_in_herd", "matched")


# Reference SQL (DuckDB) for the registry jobs.
ANIMAL_ID_CLEAN_SQL = """
WITH a AS (SELECT AniId, AniLifeNumber, replace(AniLifeNumber, ' ', '') AS c, replace(AniMotherLifeNumber, ' ', '') AS m FROM animal),
n AS (SELECT c, count(*) AS k FROM a WHERE c <> '' GROUP BY c)
SELECT a.AniId, a.c AS AniLifeNumber_clean, a.m AS AniMotherLifeNumber_clean,
       CASE WHEN a.AniLifeNumber IS NULL THEN 'null' WHEN a.c = '' THEN 'blank' WHEN n.k > 1 THEN 'duplicate' END AS key_problem
FROM a LEFT JOIN n ON a.c = n.c
"""

SLAUGHTER_CLEAN_ALL_SQL = """
SELECT replace(national_number, ' ', '') AS AniLifeNumber, national_number, date AS slaughter_date, weight, selling_price,
       CASE classification WHEN 'O=3' THEN 'O-3' WHEN 'P+2' THEN 'P-2' WHEN 'P+3' THEN 'P-3' WHEN 'P+4' THEN 'P-4'
            WHEN 'P=2' THEN 'P-2' WHEN 'P=3' THEN 'P-3' ELSE classification END AS classification, category
FROM (SELECT DISTINCT national_number, date, weight, selling_price, classification, category FROM animals_slaughter)
"""

BIRTHDAY_BACKFILL_SQL = """
WITH base AS (SELECT l.LacId, l.LacAniId, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber, a.AniBirthday
              FROM lactation l LEFT JOIN animal a ON a.AniId = l.LacAniId WHERE l.LacNumber > 0),
reg AS (SELECT replace(AniLifeNumber, ' ', '') AS num, min(AniBirthday) AS bd FROM animal
        WHERE AniBirthday IS NOT NULL GROUP BY 1),
rgy AS (SELECT replace(national_number, ' ', '') AS num, min(birth_date) AS bd FROM animals
        WHERE birth_date IS NOT NULL GROUP BY 1)
SELECT base.LacId, base.LacAniId, base.AniLifeNumber, coalesce(base.AniBirthday, reg.bd, rgy.bd) AS birthday,
       CASE WHEN base.AniBirthday IS NOT NULL THEN 'own' WHEN reg.bd IS NOT NULL THEN 'register'
            WHEN rgy.bd IS NOT NULL THEN 'registry' END AS source
FROM base LEFT JOIN reg ON reg.num = nullif(base.AniLifeNumber, '') LEFT JOIN rgy ON rgy.num = nullif(base.AniLifeNumber, '')
"""

DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'animal' AS table_name, k AS key_value, count(*) AS n FROM (SELECT replace(AniLifeNumber, ' ', '') AS k FROM animal)
  WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'lactation', CAST(LacAniId AS VARCHAR) || '|' || strftime(LacCalvingDate, '%Y-%m-%d'), count(*) FROM lactation
  WHERE LacAniId IS NOT NULL AND LacCalvingDate IS NOT NULL GROUP BY LacAniId, LacCalvingDate HAVING count(*) > 1
UNION ALL
SELECT 'insemination', CAST(InsId AS VARCHAR), count(*) FROM insemination WHERE InsId IS NOT NULL GROUP BY InsId HAVING count(*) > 1
UNION ALL
SELECT 'milk_day', CAST(MdpAniId AS VARCHAR) || '|' || strftime(MdpProductionDate, '%Y-%m-%d'), count(*) FROM milk_day
  WHERE MdpAniId IS NOT NULL AND MdpProductionDate IS NOT NULL GROUP BY MdpAniId, MdpProductionDate HAVING count(*) > 1
UNION ALL
SELECT 'animals', national_number, count(*) FROM animals WHERE national_number IS NOT NULL AND national_number <> ''
  GROUP BY national_number HAVING count(*) > 1
UNION ALL
SELECT 'animals_history', k || '|' || strftime(date, '%Y-%m-%d'), count(*) FROM (SELECT replace(animal, ' ', '') AS k, date FROM animals_history)
  WHERE k IS NOT NULL AND k <> '' AND date IS NOT NULL GROUP BY k, date HAVING count(*) > 1
"""

MULTIPLE_ENTRIES_EXITS_AUDIT_SQL = """
WITH s AS (SELECT DISTINCT replace(animal, ' ', '') AS national_number, entry_code, entry_date, exit_code, exit_date
           FROM animals_history WHERE trim(category) IS NULL OR trim(category) <> 'MA'),
p AS (SELECT national_number, count(*) AS n_stays, count(*) FILTER (WHERE entry_code = 'A') >= 2 AS double_arrival
      FROM s GROUP BY 1 HAVING count(*) > 1)
SELECT s.national_number, s.entry_code, s.entry_date, s.exit_code, s.exit_date, p.n_stays, p.double_arrival
FROM s JOIN p ON s.national_number = p.national_number
"""

CODE_CROSSTAB_SQL = """
SELECT entry_code, exit_code, count(*) AS n FROM (
  SELECT DISTINCT replace(animal, ' ', '') AS a, entry_code, entry_date, exit_code, exit_date FROM animals_history)
GROUP BY ALL
"""

BORN_ON_FARM_CHECK_SQL = """
WITH calves AS (SELECT AniId, AniBirthday, nullif(replace(AniMotherLifeNumber, ' ', ''), '') AS mnum FROM animal
                WHERE AniBirthday IS NOT NULL AND AniMotherLifeNumber IS NOT NULL),
mothers AS (SELECT AniId AS mid, nullif(replace(AniLifeNumber, ' ', ''), '') AS num FROM animal),
cal AS (SELECT DISTINCT m.num, l.LacCalvingDate AS cdate FROM lactation l JOIN mothers m ON m.mid = l.LacAniId
        WHERE m.num IS NOT NULL AND l.LacCalvingDate IS NOT NULL)
SELECT c.AniId, c.AniBirthday,
       EXISTS (SELECT 1 FROM mothers m WHERE m.num = c.mnum) AS mother_in_herd,
       EXISTS (SELECT 1 FROM cal WHERE cal.num = c.mnum AND c.AniBirthday - cal.cdate BETWEEN 0 AND 2) AS matched
FROM calves c
"""

HERD_HISTORY_LATEST_KEYS_SQL = """
SELECT national_number, max(date) AS date FROM (
  SELECT replace(animal, ' ', '') AS national_number, trim(category) AS category, date FROM animals_history
  WHERE customer_id = {farm} AND date < DATE '2025-03-12')
WHERE category IS NULL OR category <> 'MA' GROUP BY 1
"""


def coded_stay_counts(animals_history: DataFrame) -> DataFrame:
    """code_crosstab counts of stays whose entry and exit codes are both known."""
    return code_crosstab(animals_history).where(F.col("entry_code").isNotNull() & F.col("exit_code").isNotNull())


def chi_square_residuals(animals_history: DataFrame) -> DataFrame:
    """Standardized residual of every (entry code, exit code) cell of the full grid."""
    from herdspark.operators.stats import chi_square_table
    cells = chi_square_table(coded_stay_counts(animals_history), "entry_code", "exit_code")
    return cells.select("entry_code", "exit_code", "observed", "expected", "stdres")


def pairwise_proportion_tests(animals_history: DataFrame) -> DataFrame:
    """Chi-square test of each pair of entry codes over the exit codes seen in that pair's
    two rows, with Benjamini-Hochberg adjusted p-values over all pairs.

    The pairs are pairs of code levels (a handful), each joined to its two table rows, so
    the work is proportional to the table, not to the stays."""
    from herdspark.operators.stats import bh_adjust, chi2_sf_col
    from herdspark.session import ship_package
    counts = coded_stay_counts(animals_history)
    ship_package(counts.sparkSession)
    codes = counts.select("entry_code").distinct()
    pairs = (codes.select(F.col("entry_code").alias("code1"))
             .join(codes.select(F.col("entry_code").alias("code2")), F.col("code1") < F.col("code2")))
    r1 = counts.select(F.col("entry_code").alias("code1"), "exit_code", F.col("n").alias("n1"))
    r2 = counts.select(F.col("entry_code").alias("code2"), "exit_code", F.col("n").alias("n2"))
    a = pairs.join(r1, "code1").select("code1", "code2", "exit_code", "n1", F.lit(0).cast("long").alias("n2"))
    b = pairs.join(r2, "code2").select("code1", "code2", "exit_code", F.lit(0).cast("long").alias("n1"), "n2")
    cells = a.unionByName(b).groupBy("code1", "code2", "exit_code").agg(F.sum("n1").alias("n1"), F.sum("n2").alias("n2"))
    cells = cells.where(F.col("n1") + F.col("n2") > 0)
    w = Window.partitionBy("code1", "code2")
    r1t, r2t = F.sum("n1").over(w), F.sum("n2").over(w)
    cells = cells.withColumns({"_r1": r1t, "_r2": r2t, "_k": F.count(F.lit(1)).over(w)})
    nn = F.col("_r1") + F.col("_r2")
    ct = F.col("n1") + F.col("n2")
    e1, e2 = F.col("_r1") * ct / nn, F.col("_r2") * ct / nn
    term = F.pow(F.col("n1") - e1, 2) / e1 + F.pow(F.col("n2") - e2, 2) / e2
    per = cells.groupBy("code1", "code2").agg(F.sum(term).alias("chi2"), F.first("_k").alias("_k"))
    per = per.withColumn("p", F.when(F.col("_k") > 1, chi2_sf_col("chi2", (F.col("_k") - 1).cast("double"))))
    return bh_adjust(per, "p", "p_bh").select("code1", "code2", "chi2", "p", "p_bh")


CHI_SQUARE_RESIDUALS_SQL = """
WITH s AS (SELECT DISTINCT replace(animal, ' ', '') AS num, entry_code, entry_date, exit_code, exit_date FROM animals_history),
c AS (SELECT entry_code, exit_code, count(*) AS n FROM s WHERE entry_code IS NOT NULL AND exit_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT entry_code, sum(n) AS rt FROM c GROUP BY 1),
k AS (SELECT exit_code, sum(n) AS ct FROM c GROUP BY 1),
tot AS (SELECT sum(n) AS nn FROM c)
SELECT r.entry_code, k.exit_code, CAST(coalesce(c.n, 0) AS BIGINT) AS observed, r.rt * k.ct / tot.nn AS expected,
       (coalesce(c.n, 0) - r.rt * k.ct / tot.nn) / sqrt(r.rt * k.ct / tot.nn * (1 - r.rt / tot.nn) * (1 - k.ct / tot.nn)) AS stdres
FROM r CROSS JOIN k CROSS JOIN tot LEFT JOIN c ON c.entry_code = r.entry_code AND c.exit_code = k.exit_code
"""

ANIMAL_META_SQL = """
WITH h AS (SELECT DISTINCT replace(animal, ' ', '') AS national_number, trim(category) AS category, customer_id, date,
                  entry_code, entry_date, exit_code, exit_date
           FROM animals_history WHERE customer_id = {farm} AND date < DATE '2025-03-12'),
hl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY national_number ORDER BY date DESC NULLS LAST,
                             exit_date DESC NULLS LAST, entry_date DESC NULLS LAST, exit_code ASC NULLS LAST,
                             entry_code ASC NULLS LAST, category ASC NULLS LAST) AS rn
                      FROM h WHERE category IS NULL OR category <> 'MA') WHERE rn = 1),
herd AS (SELECT * FROM animal WHERE customer_id = {farm}),
nums AS (SELECT DISTINCT nullif(regexp_replace(AniLifeNumber, '\\s', '', 'g'), '') AS num FROM herd),
m AS (SELECT hl.*, a.AniId, a.AniBirthday, a.AniMotherLifeNumber,
             nullif(regexp_replace(a.AniMotherLifeNumber, '\\s', '', 'g'), '') IN (SELECT num FROM nums WHERE num IS NOT NULL)
               AS mother_in_herd
      FROM hl LEFT JOIN herd a ON regexp_replace(a.AniLifeNumber, '\\s', '', 'g') = hl.national_number),
e AS (SELECT *, CASE WHEN entry_code IS NULL AND coalesce(mother_in_herd, false) THEN 'N' ELSE entry_code END AS ec FROM m),
sl AS (SELECT regexp_replace(national_number, '\\s', '', 'g') AS snum, date AS slaughter_date, weight, selling_price,
              CASE classification WHEN 'O=3' THEN 'O-3' WHEN 'P+2' THEN 'P-2' WHEN 'P+3' THEN 'P-3' WHEN 'P+4' THEN 'P-4'
                   WHEN 'P=2' THEN 'P-2' WHEN 'P=3' THEN 'P-3' ELSE classification END AS classification
       FROM (SELECT DISTINCT national_number, date, weight, selling_price, classification, category
             FROM animals_slaughter WHERE customer_id = {farm}))
SELECT e.national_number, e.AniId, e.AniBirthday, e.AniMotherLifeNumber, e.ec AS entry_code,
       CASE WHEN e.entry_date IS NULL AND e.ec = 'N' THEN e.AniBirthday ELSE e.entry_date END AS entry_date,
       CASE WHEN e.exit_code IS NULL AND sl.slaughter_date IS NOT NULL THEN 'B' ELSE e.exit_code END AS exit_code,
       coalesce(e.exit_date, sl.slaughter_date) AS exit_date, sl.slaughter_date, sl.weight, sl.selling_price, sl.classification
FROM e LEFT JOIN sl ON sl.snum = e.national_number
"""

HERD_HISTORY_LATEST_SQL = ANIMAL_META_SQL[:ANIMAL_META_SQL.index("herd AS (")].rstrip().rstrip(",") + """
SELECT national_number, category, customer_id, date, entry_code, entry_date, exit_code, exit_date FROM hl
"""

LACTATION_REGISTRY_SUMMARY_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
num AS (SELECT *, regexp_replace(AniLifeNumber, '\\s', '', 'g') AS n, regexp_replace(AniMotherLifeNumber, '\\s', '', 'g') AS mn FROM animal),
h AS (SELECT * FROM (SELECT DISTINCT regexp_replace(animal, '\\s', '', 'g') AS n, trim(category) AS category, customer_id, date, entry_code, entry_date, exit_code, exit_date
                     FROM animals_history WHERE date < DATE '2025-03-12')
      WHERE category IS NULL OR category <> 'MA'
      QUALIFY row_number() OVER (PARTITION BY customer_id, n ORDER BY date DESC NULLS LAST, exit_date DESC NULLS LAST, entry_date DESC NULLS LAST,
                                 exit_code NULLS LAST, entry_code NULLS LAST, category NULLS LAST) = 1),
e AS (SELECT h.*, a.AniId, a.AniBirthday, a.mn,
             CASE WHEN h.entry_code IS NULL AND EXISTS (SELECT 1 FROM num m WHERE m.customer_id = h.customer_id AND m.n = nullif(a.mn, '')) THEN 'N' ELSE h.entry_code END AS code
      FROM h LEFT JOIN num a ON a.customer_id = h.customer_id AND a.n = h.n),
x AS (SELECT e.customer_id, e.n, AniId, AniBirthday, mn, code AS entry_code, CASE WHEN code = 'N' THEN coalesce(entry_date, AniBirthday) ELSE entry_date END AS entry_date,
             coalesce(exit_code, CASE WHEN s.date IS NOT NULL THEN 'B' END) AS exit_code, coalesce(exit_date, s.date) AS exit_date
      FROM e LEFT JOIN (SELECT DISTINCT customer_id, regexp_replace(national_number, '\\s', '', 'g') AS n, date FROM animals_slaughter) s
        ON s.customer_id = e.customer_id AND s.n = e.n
      QUALIFY row_number() OVER (PARTITION BY e.customer_id, e.n ORDER BY coalesce(mn, '') = '', AniId NULLS LAST, coalesce(exit_date, s.date) NULLS FIRST) = 1)
SELECT c.AniId, c.LacCalvingDate, c.LacId, regexp_replace(c.AniLifeNumber, '\\s', '', 'g') AS AniLifeNumber, milk_production_start_date, milk_production_end_date,
       total_milk_production, x.AniBirthday, x.mn AS AniMotherLifeNumber, entry_code, entry_date, exit_code, exit_date
FROM lcsn c LEFT JOIN animal a ON a.AniId = c.AniId LEFT JOIN x ON x.customer_id = a.customer_id AND x.n = regexp_replace(c.AniLifeNumber, '\\s', '', 'g')
"""
