"""Reproduction jobs: AI attempts attached to lactations, pregnancy outcomes, failed
pregnancies, calving intervals, AI success rates and services per conception.

Every many-side table (AI attempts, pregnancy checks) is reduced to one row per join key
before it is joined, so no join fans out beyond the rows the output keeps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import DAYS_PER_MONTH, clean_id
from herdspark.operators.joins import attach_row
from herdspark.operators.ranks import quantile_columns
from herdspark.operators.windows import spread_nulls
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES, delivered_milk_estimates
from herdspark.sources.readers import FarmTables

EARLY_AI_BEFORE = _dt.date(2013, 3, 1)


def insemination_lactation(t: FarmTables) -> DataFrame:
    """One row per lactation (parity > 0) and AI attempt; lactations without AI keep one row."""
    lac = t.lactation.where(F.col("LacNumber") > 0).select("LacId", "LacAniId", "LacNumber", "LacCalvingDate")
    ani = t.animal.select(F.col("AniId").alias("_aid"), clean_id("AniLifeNumber").alias("AniLifeNumber"))
    ins = t.insemination.where(F.col("InsLacId").isNotNull()).select("InsId", "InsNumber", "InsDate", "InsSirId", "InsLacId")
    out = (lac.join(ani, lac["LacAniId"] == ani["_aid"], "left").drop("_aid")
              .join(ins, F.col("LacId") == F.col("InsLacId"), "left"))
    return out.select("LacId", "LacAniId", "LacNumber", "LacCalvingDate", "AniLifeNumber",
                      "InsId", "InsNumber", "InsDate", "InsSirId")


def pregnancy_checks_per_ai(pregnancy: DataFrame) -> DataFrame:
    """(PreInsId, PreDate = latest check, n_checks) -- one row per AI attempt with checks."""
    return (pregnancy.where(F.col("PreInsId").isNotNull()).groupBy("PreInsId")
            .agg(F.max("PreDate").alias("PreDate"), F.count(F.lit(1)).alias("n_checks")))


def insemination_outcomes(t: FarmTables, il: DataFrame | None = None) -> DataFrame:
    """AI attempts with their latest pregnancy check and success flags (one row per attempt)."""
    il = il if il is not None else insemination_lactation(t)
    pc = pregnancy_checks_per_ai(t.pregnancy)
    tried = il.where(F.col("InsId").isNotNull()).join(pc, F.col("InsId") == F.col("PreInsId"), "left").drop("PreInsId")
    untried = il.where(F.col("InsId").isNull())  # lactations without AI would all meet in one task of the join
    out = tried.unionByName(untried, allowMissingColumns=True)
    return out.withColumns({
        "n_checks": F.coalesce(F.col("n_checks"), F.lit(0)).cast("long"),
        "successful_insem": F.col("PreDate").isNotNull(),
        "successful_pregnancy": F.col("PreDate").isNotNull() & F.col("LacCalvingDate").isNotNull(),
    })


def insemination_check_rows(t: FarmTables) -> DataFrame:
    """The undeduplicated attempt-by-check rows: one row per AI attempt and pregnancy check
    (attempts without a check keep one row), with the success flags of each check."""
    il = insemination_lactation(t)
    pre = t.pregnancy.where(F.col("PreInsId").isNotNull()).select("PreInsId", "PreDate", "PreLacId", "PreRemark")
    out = il.join(pre, il["InsId"] == pre["PreInsId"], "left").drop("PreInsId")
    return out.withColumns({"successful_insem": F.col("PreDate").isNotNull(),
                            "successful_pregnancy": F.col("PreDate").isNotNull() & F.col("LacCalvingDate").isNotNull()})


def early_insemination_append(t: FarmTables, before=EARLY_AI_BEFORE) -> DataFrame:
    """insemination_lactation rows plus the AI attempts dated before ``before`` that it leaves out
    because their lactation has no number. Those go to the animal's highest lactation; ``source``
    tells the two apart, and no attempt appears twice."""
    il = insemination_lactation(t).withColumn("source", F.lit("lactation"))
    numbered = F.coalesce(F.col("LacNumber") > 0, F.lit(False))
    highest = (t.lactation.where(numbered & F.col("LacAniId").isNotNull()).groupBy("LacAniId")
               .agg(F.max(F.struct("LacNumber", "LacId", "LacCalvingDate")).alias("_top")))
    early = (t.insemination.where(F.col("InsDate") < F.lit(before))
             .join(t.lactation.where(~numbered).select("LacId", "LacAniId"), F.col("InsLacId") == F.col("LacId")).drop("LacId"))
    ani = t.animal.select("AniId", clean_id("AniLifeNumber").alias("AniLifeNumber"))
    rows = (early.join(highest, "LacAniId").join(ani, F.col("LacAniId") == F.col("AniId"), "left")
            .select("_top.LacId", "LacAniId", "_top.LacNumber", "_top.LacCalvingDate", "AniLifeNumber",
                    "InsId", "InsNumber", "InsDate", "InsSirId", F.lit("before first lactation").alias("source")))
    return il.unionByName(rows)


def repro_base(t: FarmTables) -> DataFrame:
    """delivered_milk_estimates with the cycle columns the reproduction jobs use."""
    return delivered_milk_estimates(t)


def lactation_repro_metrics(t: FarmTables, cycles: DataFrame | None = None) -> DataFrame:
    """AI attempts and failed attempts per cycle, with the reason when the count is unknown."""
    c = cycles if cycles is not None else repro_base(t)
    ai = (t.insemination.where(F.col("InsLacId").isNotNull()).groupBy(F.col("InsLacId").alias("_lid"))
          .agg(F.max("InsNumber").alias("_mx"), F.count_if(F.col("InsNumber").isNull()).alias("_nulls")))
    j = c.join(ai, c["LacId"] == ai["_lid"], "left")
    n_insem = F.when(F.col("_nulls") == 0, F.col("_mx")).cast("int")
    j = j.withColumn("n_insem", n_insem).withColumn("first_pregnancy", F.col("RemLactation_LacNumber") == 1)
    flag = (F.when(F.col("n_insem").isNotNull(), F.lit("recorded"))
             .when(F.coalesce(F.col("first_pregnancy"), F.lit(False)), F.lit("first pregnancy"))
             .when(F.col("still_milking"), F.lit("still milking")).otherwise(F.lit("unknown")))
    return j.select("AniId", "LacCalvingDate", "LacId", "n_insem", (F.col("n_insem") - 1).alias("n_failed_insem"),
                    "first_pregnancy", flag.alias("n_insem_flag"))


def calving_to_first_ai(t: FarmTables, il: DataFrame | None = None) -> DataFrame:
    """Days from calving to the first AI (attempt number one) per lactation."""
    il = il if il is not None else insemination_lactation(t)
    per = il.groupBy("LacId").agg(
        F.any_value("AniLifeNumber").alias("AniLifeNumber"), F.any_value("LacCalvingDate").alias("calving_date"),
        F.min(F.when(F.col("InsNumber") == 1, F.col("InsDate"))).alias("first_insem_date"))
    return per.withColumn("calving_to_insem_days", F.datediff("first_insem_date", "calving_date"))


def failed_pregnancies(t: FarmTables, outcomes: DataFrame | None = None) -> DataFrame:
    """AI attempts per lactation and those without a confirmed pregnancy with a calving."""
    o = outcomes if outcomes is not None else insemination_outcomes(t)
    has_ai = F.col("InsId").isNotNull()
    return o.groupBy("LacId").agg(F.count_if(has_ai).alias("n_attempts"),
                                  F.count_if(has_ai & ~F.col("successful_pregnancy")).alias("n_failed_pregnancies"))


def calving_interval(t: FarmTables, cycles: DataFrame | None = None) -> DataFrame:
    """Days to the animal's next calving per cycle row, or the reason there is none."""
    c = cycles if cycles is not None else repro_base(t)
    c = c.withColumn("_pk", spread_nulls("AniLifeNumber"))
    w = Window.partitionBy("_pk").orderBy("LacCalvingDate", "AniId")
    nxt = F.when(F.col("AniLifeNumber").isNotNull(), F.lead("LacCalvingDate").over(w))
    c = c.withColumn("calving_interval_days", F.datediff(nxt, F.col("LacCalvingDate")))
    reason = (F.when(F.col("calving_interval_days").isNotNull(), F.lit("recorded"))
               .when(F.col("still_milking"), F.lit("still milking")).otherwise(F.lit("no subsequent calving")))
    return c.select("AniLifeNumber", "LacCalvingDate", "AniId", "calving_interval_days",
                    reason.alias("calving_interval_reason"))


def last_lactation_flag(t: FarmTables, cycles: DataFrame | None = None) -> DataFrame:
    """For animals that left the herd, flag the cycle with the highest lactation number."""
    c = cycles if cycles is not None else repro_base(t)
    w = Window.partitionBy(spread_nulls("AniLifeNumber"))
    max_lac = F.max(F.when(F.col("exit_date").isNotNull(), F.col("RemLactation_LacNumber"))).over(w)
    flag = F.coalesce(F.col("AniLifeNumber").isNotNull() & (max_lac == F.col("RemLactation_LacNumber")), F.lit(False))
    return c.select("AniId", "LacCalvingDate", flag.alias("last_lactation"))


def ai_success_rate(t: FarmTables) -> DataFrame:
    """Per animal: AI success rate, first-AI conception rate and mean calving interval."""
    o = insemination_outcomes(t).where(F.col("InsId").isNotNull())
    per_lac = o.groupBy("AniLifeNumber", "LacId").agg(
        F.max(F.when(F.col("InsNumber") == 1, F.lit(1))).alias("_has_first"),
        F.max(F.when((F.col("InsNumber") == 1) & F.col("successful_pregnancy"), F.lit(1))).alias("_first_ok"),
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("successful_pregnancy")).alias("_s"))
    per = per_lac.groupBy("AniLifeNumber").agg(
        F.sum("_n").alias("n_ai"), F.sum("_s").alias("n_success"),
        F.sum("_has_first").alias("_lf"), F.sum("_first_ok").alias("_fc"))
    ci = (calving_interval(t).groupBy(clean_id("AniLifeNumber").alias("_num"))
          .agg(F.avg("calving_interval_days").alias("mean_calving_interval_days")))
    out = per.join(ci, per["AniLifeNumber"] == ci["_num"], "left")
    return out.select("AniLifeNumber", F.col("n_ai").cast("long").alias("n_ai"), F.col("n_success").cast("long").alias("n_success"),
                      (F.col("n_success") / F.col("n_ai")).alias("success_rate"),
                      F.try_divide(F.coalesce(F.col("_fc"), F.lit(0)).cast("double"), F.col("_lf")).alias("first_ai_rate"),
                      "mean_calving_interval_days",
                      (F.col("mean_calving_interval_days") / DAYS_PER_MONTH).alias("mean_calving_interval_months"))


def next_cycle_after_success(t: FarmTables) -> DataFrame:
    """First successful AI of lactation N linked to the calving and dry-off of lactation N+1."""
    o = insemination_outcomes(t)
    succ = (o.where(F.col("successful_insem")).groupBy("AniLifeNumber", "LacNumber")
            .agg(F.min("InsDate").alias("success_date")))
    cyc = repro_base(t).select(clean_id("AniLifeNumber").alias("_num"), F.col("RemLactation_LacNumber").alias("_n"),
                               "LacCalvingDate", "milk_production_end_date")
    nxt = (cyc.where(F.col("_num").isNotNull() & F.col("_n").isNotNull()).groupBy("_num", "_n")
           .agg(F.min(F.struct("LacCalvingDate", "milk_production_end_date")).alias("_c")))
    j = succ.join(nxt, (succ["AniLifeNumber"] == nxt["_num"]) & ((succ["LacNumber"] + 1) == nxt["_n"]), "left")
    return j.select("AniLifeNumber", "LacNumber", "success_date",
                    F.col("_c.LacCalvingDate").alias("next_calving"), F.col("_c.milk_production_end_date").alias("next_dry_off"),
                    F.datediff(F.col("_c.LacCalvingDate"), F.col("success_date")).alias("days_ai_to_calving"))


def services_per_conception(t: FarmTables, tail: float = 0.9) -> DataFrame:
    """AI attempts per conception: lactations above the ``tail`` quantile, with the median
    and quartiles over all conceiving lactations."""
    o = insemination_outcomes(t)
    per = o.groupBy("LacId").agg(F.any_value("AniLifeNumber").alias("AniLifeNumber"),
                                 F.count_if(F.col("InsId").isNotNull()).alias("services"),
                                 F.max(F.col("successful_pregnancy").cast("int")).alias("_ok"))
    conc = per.where(F.col("_ok") == 1).drop("_ok")
    q = quantile_columns(conc, "services", {"median": 0.5, "q1": 0.25, "q3": 0.75, "_tail": tail})
    j = attach_row(conc, q)
    return j.where(F.col("services") > F.col("_tail")).select("LacId", "AniLifeNumber", "services", "median", "q1", "q3")


# Reference SQL (DuckDB).
INSEMINATION_LACTATION_CTE = """
il AS (SELECT l.LacId, l.LacAniId, l.LacNumber, l.LacCalvingDate, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber,
              i.InsId, i.InsNumber, i.InsDate, i.InsSirId
       FROM lactation l LEFT JOIN animal a ON a.AniId = l.LacAniId LEFT JOIN insemination i ON i.InsLacId = l.LacId
       WHERE l.LacNumber > 0),
pc AS (SELECT PreInsId, max(PreDate) AS PreDate, count(*) AS n_checks FROM pregnancy WHERE PreInsId IS NOT NULL GROUP BY 1),
io AS (SELECT il.*, pc.PreDate, coalesce(pc.n_checks, 0) AS n_checks, pc.PreDate IS NOT NULL AS successful_insem,
              pc.PreDate IS NOT NULL AND il.LacCalvingDate IS NOT NULL AS successful_pregnancy
       FROM il LEFT JOIN pc ON pc.PreInsId = il.InsId)
"""

INSEMINATION_LACTATION_SQL = "WITH " + INSEMINATION_LACTATION_CTE + "SELECT * FROM il"

INSEMINATION_OUTCOMES_SQL = "WITH " + INSEMINATION_LACTATION_CTE + """
SELECT LacId, InsId, InsDate, PreDate, n_checks, successful_insem, successful_pregnancy FROM io"""

CALVING_TO_FIRST_AI_SQL = "WITH " + INSEMINATION_LACTATION_CTE + """
SELECT LacId, any_value(AniLifeNumber) AS AniLifeNumber, any_value(LacCalvingDate) AS calving_date,
       min(InsDate) FILTER (WHERE InsNumber = 1) AS first_insem_date,
       CAST(min(InsDate) FILTER (WHERE InsNumber = 1) - any_value(LacCalvingDate) AS INTEGER) AS calving_to_insem_days
FROM il GROUP BY LacId"""

FAILED_PREGNANCIES_SQL = "WITH " + INSEMINATION_LACTATION_CTE + """
SELECT LacId, count(*) FILTER (WHERE InsId IS NOT NULL) AS n_attempts,
       count(*) FILTER (WHERE InsId IS NOT NULL AND NOT successful_pregnancy) AS n_failed_pregnancies
FROM io GROUP BY LacId"""

SERVICES_PER_CONCEPTION_SQL = "WITH " + INSEMINATION_LACTATION_CTE + """,
per AS (SELECT LacId, any_value(AniLifeNumber) AS AniLifeNumber, count(InsId) AS services FROM io GROUP BY LacId
        HAVING bool_or(successful_pregnancy)),
q AS (SELECT quantile_cont(services, 0.5) AS median, quantile_cont(services, 0.25) AS q1,
             quantile_cont(services, 0.75) AS q3, quantile_cont(services, 0.9) AS tail FROM per)
SELECT per.LacId, per.AniLifeNumber, per.services, q.median, q.q1, q.q3 FROM per, q WHERE per.services > q.tail"""


DME_CTES = CYCLE_SUMMARY_CTES + """,
ex AS (SELECT replace(animal, ' ', '') AS num, max(exit_date) AS exit_date FROM animals_history
       WHERE exit_date IS NOT NULL GROUP BY 1),
dme AS (SELECT lcsn.*, ex.exit_date,
               (ex.exit_date IS NULL AND coalesce(milk_production_end_date IN (DATE '2024-09-18', DATE '2024-09-19'), false))
                 AS still_milking
        FROM lcsn LEFT JOIN ex ON ex.num = regexp_replace(lcsn.AniLifeNumber, '\\s', '', 'g')),
ci AS (SELECT AniLifeNumber, LacCalvingDate, AniId, still_milking,
              CASE WHEN AniLifeNumber IS NOT NULL THEN CAST(lead(LacCalvingDate) OVER
                   (PARTITION BY AniLifeNumber ORDER BY LacCalvingDate, AniId) - LacCalvingDate AS INTEGER) END
                AS calving_interval_days
       FROM dme)
"""

LACTATION_REPRO_METRICS_SQL = "WITH " + DME_CTES + """,
ai AS (SELECT InsLacId, CASE WHEN count(*) FILTER (WHERE InsNumber IS NULL) = 0 THEN max(InsNumber) END AS n_insem
       FROM insemination WHERE InsLacId IS NOT NULL GROUP BY 1)
SELECT dme.AniId, dme.LacCalvingDate, dme.LacId, ai.n_insem, ai.n_insem - 1 AS n_failed_insem,
       dme.RemLactation_LacNumber = 1 AS first_pregnancy,
       CASE WHEN ai.n_insem IS NOT NULL THEN 'recorded' WHEN coalesce(dme.RemLactation_LacNumber = 1, false) THEN 'first pregnancy'
            WHEN dme.still_milking THEN 'still milking' ELSE 'unknown' END AS n_insem_flag
FROM dme LEFT JOIN ai ON ai.InsLacId = dme.LacId"""

CALVING_INTERVAL_SQL = "WITH " + DME_CTES + """
SELECT AniLifeNumber, LacCalvingDate, AniId, calving_interval_days,
       CASE WHEN calving_interval_days IS NOT NULL THEN 'recorded' WHEN still_milking THEN 'still milking'
            ELSE 'no subsequent calving' END AS calving_interval_reason
FROM ci"""

LAST_LACTATION_FLAG_SQL = "WITH " + DME_CTES + """
SELECT AniId, LacCalvingDate,
       coalesce(AniLifeNumber IS NOT NULL AND max(CASE WHEN exit_date IS NOT NULL THEN RemLactation_LacNumber END)
                OVER (PARTITION BY AniLifeNumber) = RemLactation_LacNumber, false) AS last_lactation
FROM dme"""

AI_SUCCESS_RATE_SQL = "WITH " + DME_CTES + ", " + INSEMINATION_LACTATION_CTE + """,
pl AS (SELECT AniLifeNumber, LacId, max(CASE WHEN InsNumber = 1 THEN 1 END) AS hf,
              max(CASE WHEN InsNumber = 1 AND successful_pregnancy THEN 1 END) AS fo, count(*) AS n,
              count(*) FILTER (WHERE successful_pregnancy) AS s
       FROM io WHERE InsId IS NOT NULL GROUP BY 1, 2),
per AS (SELECT AniLifeNumber, sum(n) AS n_ai, sum(s) AS n_success, sum(hf) AS lf, sum(fo) AS fc FROM pl GROUP BY 1),
cm AS (SELECT regexp_replace(AniLifeNumber, '\\s', '', 'g') AS num, avg(calving_interval_days) AS m FROM ci GROUP BY 1)
SELECT per.AniLifeNumber, CAST(n_ai AS BIGINT) AS n_ai, CAST(n_success AS BIGINT) AS n_success,
       n_success / n_ai AS success_rate, coalesce(fc, 0) / lf AS first_ai_rate,
       cm.m AS mean_calving_interval_days, cm.m / 30.44 AS mean_calving_interval_months
FROM per LEFT JOIN cm ON cm.num = per.AniLifeNumber"""

NEXT_CYCLE_AFTER_SUCCESS_SQL = "WITH " + DME_CTES + ", " + INSEMINATION_LACTATION_CTE + """,
succ AS (SELECT AniLifeNumber, LacNumber, min(InsDate) AS success_date FROM io WHERE successful_insem GROUP BY 1, 2),
nx AS (SELECT regexp_replace(AniLifeNumber, '\\s', '', 'g') AS num, RemLactation_LacNumber AS n, min(LacCalvingDate) AS c,
              arg_min(milk_production_end_date, (LacCalvingDate, milk_production_end_date)) AS e
       FROM dme WHERE AniLifeNumber IS NOT NULL AND RemLactation_LacNumber IS NOT NULL GROUP BY 1, 2)
SELECT succ.AniLifeNumber, succ.LacNumber, succ.success_date, nx.c AS next_calving, nx.e AS next_dry_off,
       CAST(nx.c - succ.success_date AS INTEGER) AS days_ai_to_calving
FROM succ LEFT JOIN nx ON nx.num = succ.AniLifeNumber AND nx.n = succ.LacNumber + 1"""
