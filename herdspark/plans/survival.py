"""Survival of cows in the herd: time from first calving to exit (or censoring at the data
horizon), Kaplan-Meier curves with a log-rank test, the concordance of a risk score, and
an exit-risk model with risk quartiles and per-animal drivers.

Curves and tests reduce the animals to counts per (group, month) -- at most a few
thousand rows whatever the herd size -- before any running product or matrix step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.functions import distributions as D
from herdspark.functions.expr import DATA_HORIZON, clean_id, whole_months
from herdspark.operators import stats as S
from herdspark.operators.joins import attach_row
from herdspark.operators.models import assemble
from herdspark.operators.ranks import running_sums
from herdspark.operators.windows import ntile_nonnull
from herdspark.plans.cycles import stored_cycle_summary
from herdspark.plans.registry import animal_exits
from herdspark.sources.readers import FarmTables

RISK_FEATURES = ["avg_daily_yield", "avg_total_milk", "avg_lactation_duration", "avg_dry_interval", "avg_insem",
                 "avg_failed_pregnancies", "avg_calving_to_insem", "age_at_first_calving", "n_health_problems",
                 "recovery_duration", "number_lactations"]

#: Forests that score the animals; each is fitted without those it scores.
RISK_FOLDS = 5

# Readable reasons for the feature that drives an animal's exit risk most.
RISK_REASONS = {
    "avg_daily_yield": "low milk yield", "avg_total_milk": "low lactation output",
    "avg_lactation_duration": "short lactations", "avg_dry_interval": "long dry periods",
    "avg_insem": "many inseminations", "avg_failed_pregnancies": "failed pregnancies",
    "avg_calving_to_insem": "late first insemination", "age_at_first_calving": "late first calving",
    "n_health_problems": "health problems", "recovery_duration": "long recoveries",
    "number_lactations": "age (lactation number)",
}


def survival_rows(t: FarmTables, horizon=DATA_HORIZON) -> DataFrame:
    """Per animal number with a first-parity calving: start (earliest such calving), end
    (exit, else the data horizon), whole months between them and the event flag."""
    lac = t.lactation.where((F.col("LacNumber") == 1) & F.col("LacCalvingDate").isNotNull())
    ani = t.animal.select(F.col("AniId").alias("_aid"), clean_id("AniLifeNumber").alias("num"))
    first = (lac.join(ani, lac["LacAniId"] == ani["_aid"]).where(F.col("num").isNotNull())
             .groupBy("num").agg(F.min("LacCalvingDate").alias("start")))
    ex = animal_exits(t).withColumnRenamed("num", "_xnum")
    j = first.join(ex, first["num"] == ex["_xnum"], "left")
    end = F.coalesce(F.col("exit_date"), F.lit(horizon))
    j = j.select(F.col("num").alias("AniLifeNumber"), "start", end.alias("end"), F.col("exit_date").isNotNull().alias("event"))
    return j.where(F.col("end") >= F.col("start")).select(
        "AniLifeNumber", "start", "end", whole_months("start", "end").alias("time_months"), "event")


def yield_quartile_survival(t: FarmTables) -> DataFrame:
    """Survival rows with the yield quartile (1..4, equal-count, ties by number) of each
    animal's mean daily yield over its lactations, however its number is typed there; animals without a yield are
    left out."""
    yields = (stored_cycle_summary(t).groupBy(clean_id("AniLifeNumber").alias("AniLifeNumber")).agg(F.avg("avg_daily_yield").alias("avg_daily_yield"))
              .where(F.col("avg_daily_yield").isNotNull()))
    return ntile_nonnull(survival_rows(t).join(yields, "AniLifeNumber"), "avg_daily_yield", 4, "grp", tie_break=["AniLifeNumber"])


def logrank(counts: DataFrame, group: str) -> tuple[float | None, float | None]:
    """Log-rank chi-square and p-value over the groups of a (group, t, _n, events) table.

    Observed minus expected events and their covariances are summed over the times in Spark; only
    those sums, one per pair of groups, are fetched. NULL with fewer than two groups."""
    groups = sorted(r[0] for r in counts.select(group).distinct().collect())
    k = len(groups)
    if k < 2:
        return None, None
    at = [F.col(group) == g for g in groups]
    per_time = counts.groupBy("t").agg(
        *[F.sum(F.when(at[i], F.col("_n")).otherwise(0)).alias(f"n{i}") for i in range(k)],
        *[F.sum(F.when(at[i], F.col("events")).otherwise(0)).alias(f"d{i}") for i in range(k)])
    per_time = running_sums(per_time.withColumn("_back", -F.col("t")), {f"r{i}": f"n{i}" for i in range(k)}, ["_back"])
    per_time = per_time.withColumns({"n": sum(F.col(f"r{i}") for i in range(k)), "d": sum(F.col(f"d{i}") for i in range(k))})
    share = [F.col(f"r{i}") / F.col("n") for i in range(k)]
    spread = F.coalesce(F.try_divide(F.col("d") * (F.col("n") - F.col("d")), F.col("n") - 1), F.lit(0.0))
    sums = per_time.where(F.col("d") > 0).agg(
        *[F.sum(F.col(f"d{i}") - share[i] * F.col("d")) for i in range(1, k)],
        *[F.sum(spread * share[i] * ((1 if i == j else 0) - share[j])) for i in range(1, k) for j in range(1, k)]).first()
    if sums[0] is None:
        return None, None
    excess, cov = np.array(sums[:k - 1]), np.array(sums[k - 1:]).reshape(k - 1, k - 1)
    chi2 = float(excess @ np.linalg.pinv(cov) @ excess)
    return chi2, D.chi2_sf(chi2, k - 1)


def kaplan_meier(rows: DataFrame, time: str = "time_months", event: str = "event", group: str = "grp") -> DataFrame:
    """Kaplan-Meier estimate per group at each distinct event time, with the log-rank test
    across groups repeated on every row.

    Rows are first counted per (group, time); the running at-risk sums and the product-limit
    run over that small table, so no step sees individual animals twice.
    """
    from herdspark.operators.persist import materialize
    rows = materialize(rows.select(group, time, event))
    c = (rows.groupBy(group, F.col(time).alias("t"))
         .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(event)).alias("events")))
    w_risk = Window.partitionBy(group).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("at_risk", F.sum("_n").over(w_risk))
    ev = c.where(F.col("events") > 0)
    w_km = Window.partitionBy(group).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("survival", F.product(1 - F.col("events") / F.col("at_risk")).over(w_km))
    chi2, p = logrank(c.select(group, "t", "_n", "events"), group)
    out = ev.select(F.col(group).cast("int").alias("grp"), F.col("t").cast("int").alias("t"),
                    F.col("at_risk").cast("long").alias("at_risk"), F.col("events").cast("long").alias("events"),
                    "survival")
    return out.withColumns({"logrank_chi2": F.lit(chi2).cast("double"), "logrank_p": F.lit(p).cast("double")})


def yield_quartile_curves(t: FarmTables) -> DataFrame:
    return kaplan_meier(yield_quartile_survival(t))


def concordance_rows(t: FarmTables) -> DataFrame:
    """Survival rows scored by the animal's mean daily yield (animals without one dropped)."""
    from herdspark.plans.animals import cow_outcomes
    s = survival_rows(t)
    o = cow_outcomes(t).select(F.col("AniLifeNumber").alias("_onum"), F.col("avg_daily_yield").alias("score"))
    return s.join(o, s["AniLifeNumber"] == o["_onum"]).where(F.col("score").isNotNull()).drop("_onum")


def yield_concordance(t: FarmTables) -> DataFrame:
    from herdspark.operators.persist import materialize
    return S.concordance_index(materialize(concordance_rows(t)), "time_months", "event", "score")


# --- exit-risk model --------------------------------------------------------------------

def risk_panel(t: FarmTables, customer_id: str | None = None) -> DataFrame:
    """Animals with survival time, event and median-imputed features (one row per animal)."""
    from herdspark.plans.animals import cow_features, impute_median
    from herdspark.operators.persist import materialize

    def build():
        f = cow_features(t, customer_id).select("AniLifeNumber", "farm", *RISK_FEATURES)
        s = survival_rows(t).select(F.col("AniLifeNumber").alias("_snum"), "time_months", "event")
        j = f.join(s, f["AniLifeNumber"] == s["_snum"]).drop("_snum")
        j = materialize(j.withColumns({c: F.col(c).cast("double") for c in RISK_FEATURES}))
        return materialize(impute_median(j, RISK_FEATURES))

    return t.memo(f"risk_panel:{customer_id}", build)


def person_years(panel: DataFrame) -> DataFrame:
    """Discrete-time survival rows: one per animal and year at risk since first calving,
    ``exit`` = 1 in the year the animal left. Censored animals contribute their years at
    risk without an event, so the classifier below estimates the yearly exit hazard."""
    years = F.floor(F.col("time_months") / 12).cast("int")
    return (panel.withColumn("_years", years)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("_years"))).alias("year_at_risk"))
            .withColumn("exit", (F.col("event") & (F.col("year_at_risk") == F.col("_years"))).cast("double"))
            .drop("_years"))


HAZARD_FEATURES = [*RISK_FEATURES, "year_at_risk"]


def hazard_forest(panel: DataFrame, num_trees: int, seed: int):
    """Random forest of the chance to leave in a year at risk."""
    from pyspark.ml.classification import RandomForestClassifier
    train = assemble(person_years(panel), HAZARD_FEATURES)
    return RandomForestClassifier(featuresCol="features", labelCol="exit", numTrees=num_trees, maxDepth=6,
                                  seed=seed, subsamplingRate=0.8).fit(train)


def years_to_score(panel: DataFrame, horizon_years: int) -> DataFrame:
    """One row per animal and year since first calving, with the features as a vector."""
    return assemble(panel.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon_years - 1))).alias("year_at_risk")), HAZARD_FEATURES)


def cross_fitted_risk(panel: DataFrame, num_trees: int, horizon_years: int, seed: int, folds: int = RISK_FOLDS) -> DataFrame:
    """(AniLifeNumber, risk): each animal's chance of leaving within ``horizon_years`` of first calving, 1 - product of
    (1 - hazard), by a forest fitted to the other folds' animals only, so it says how well unseen animals are ranked."""
    from pyspark.ml.functions import vector_to_array
    own = F.pmod(F.xxhash64(F.lit(seed), "AniLifeNumber"), F.lit(folds))
    scored = None
    for fold in range(folds):
        model = hazard_forest(panel.where(own != fold), num_trees, seed)
        years = model.transform(years_to_score(panel.where(own == fold), horizon_years))
        years = years.select("AniLifeNumber", vector_to_array("probability")[1].alias("hazard"))
        scored = years if scored is None else scored.union(years)
    return scored.groupBy("AniLifeNumber").agg((1 - F.exp(F.sum(F.log1p(-F.least(F.col("hazard"), F.lit(1 - 1e-12)))))).alias("risk"))


def exit_risk_forest(t: FarmTables, num_trees: int = 60, horizon_years: int = 5, seed: int = 42,
                     customer_id: str | None = None) -> DataFrame:
    """Random forests of the yearly exit hazard on the animal features (discrete-time
    survival over animal-years), scored per animal as the chance of leaving within
    ``horizon_years`` of first calving. No animal is scored by a forest that has seen it."""
    panel = risk_panel(t, customer_id)
    risk = cross_fitted_risk(panel, num_trees, horizon_years, seed)
    return panel.join(risk, "AniLifeNumber").select("AniLifeNumber", "farm", "time_months", "event", "risk", *RISK_FEATURES)


def exit_risk_concordance(spark: SparkSession, root: str) -> DataFrame:
    """How well the exit-risk forests rank the survival of animals they haven't seen."""
    from herdspark.operators.persist import materialize
    return S.concordance_index(materialize(exit_risk_forest(FarmTables(spark, root))), "time_months", "event", "risk")


def risk_quartile_profiles(t: FarmTables) -> DataFrame:
    """Exit-risk quartiles (equal-count buckets of the model score) with the mean of every
    feature, the exit share and the mean survival time per quartile."""
    scored = exit_risk_forest(t)
    q = ntile_nonnull(scored, "risk", 4, "risk_quartile", tie_break=["AniLifeNumber"])
    return q.groupBy("risk_quartile").agg(
        F.count(F.lit(1)).alias("n"), F.avg("risk").alias("mean_risk"), F.avg(F.col("event").cast("double")).alias("exit_share"),
        F.avg("time_months").alias("mean_time_months"), *[F.avg(c).alias(f"mean_{c}") for c in RISK_FEATURES])


def exit_driver_attribution(t: FarmTables, num_trees: int = 60, horizon_years: int = 5, seed: int = 42) -> DataFrame:
    """Per animal, the feature that raises its exit risk most, mapped to a readable reason.

    The risk is the sum of the forest's yearly hazards over ``horizon_years``; ``contribution`` is the feature's exact
    Shapley value of it. Contributions add up to the animal's risk less the mean one."""
    from herdspark.operators.attribution import with_contributions
    panel = risk_panel(t)
    years = with_contributions(years_to_score(panel, horizon_years), hazard_forest(panel, num_trees, seed), HAZARD_FEATURES)
    sums = years.groupBy("AniLifeNumber", "farm", "event").agg(*[F.sum(f"contributions.{c}").alias(c) for c in RISK_FEATURES])
    top = F.array_max(F.array(*[F.struct(F.col(c).alias("v"), F.lit(c).alias("feature")) for c in RISK_FEATURES]))
    reasons = F.create_map(*[F.lit(x) for kv in RISK_REASONS.items() for x in kv])
    return sums.select("AniLifeNumber", "farm", "event", top.alias("_top")).select(
        "AniLifeNumber", "farm", "event", F.col("_top.feature").alias("top_feature"), F.col("_top.v").alias("contribution"),
        F.when(F.col("_top.v") > 0, F.element_at(reasons, F.col("_top.feature"))).otherwise(F.lit("no risk-raising feature")).alias("reason"))


# Reference SQL (DuckDB).
SURVIVAL_ROWS_SQL = """
WITH f AS (SELECT replace(a.AniLifeNumber, ' ', '') AS num, min(l.LacCalvingDate) AS start
           FROM lactation l JOIN animal a ON a.AniId = l.LacAniId
           WHERE l.LacNumber = 1 AND l.LacCalvingDate IS NOT NULL AND a.AniLifeNumber IS NOT NULL
           GROUP BY 1),
h AS (SELECT replace(animal, ' ', '') AS num, customer_id, date, exit_date,
             row_number() OVER (PARTITION BY replace(animal, ' ', ''), customer_id ORDER BY date DESC NULLS LAST, exit_date DESC NULLS LAST) AS rn
      FROM animals_history WHERE date < DATE '2025-03-12' AND (trim(category) IS NULL OR trim(category) <> 'MA')),
s AS (SELECT DISTINCT replace(national_number, ' ', '') AS snum, customer_id AS sc, date AS slaughter_date FROM animals_slaughter),
x AS (SELECT h.num, max(coalesce(h.exit_date, s.slaughter_date)) AS exit_date
      FROM h LEFT JOIN s ON s.snum = h.num AND s.sc = h.customer_id WHERE h.rn = 1 GROUP BY 1),
r AS (SELECT f.num AS AniLifeNumber, f.start, coalesce(x.exit_date, DATE '2024-09-19') AS "end", x.exit_date IS NOT NULL AS event
      FROM f LEFT JOIN x ON x.num = f.num)
SELECT AniLifeNumber, start, "end",
       CAST((year("end") - year(start)) * 12 + month("end") - month(start)
            - CASE WHEN (year("end") - year(start)) * 12 + month("end") - month(start) > 0 AND day("end") < day(start) THEN 1 ELSE 0 END
            AS INTEGER) AS time_months, event
FROM r WHERE "end" >= start
"""
