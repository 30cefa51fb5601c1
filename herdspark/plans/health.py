"""Health jobs: health problems per animal, herd health events, diagnosis classes,
prevalence by disease category and the animal-year panel behind the age-risk models.

The disease catalogue is a small fixed table: it is broadcast after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.functions.expr import DATA_HORIZON, classify_text, clean_id, years_since
from herdspark.operators.joins import broadcast_if_small
from herdspark.sources.readers import FarmTables

# Names of the disease catalogue by the part of the cow they concern; the first class with a word of the
# name wins, and what no class knows is "other".
DIAGNOSIS_CLASSES = [
    ("udder", "mastitis"),
    ("hoof", "lameness|dermatitis|sole ulcer|hoof"),
    ("reproductive", "placenta|metritis|ovaries|calving"),
    ("metabolic", "milk fever|ketosis|acidosis"),
    ("digestive", "abomasum|diarrhea"),
    ("respiratory", "pneumonia"),
    ("eye", "eye"),
]


def diagnoses(t: FarmTables) -> DataFrame:
    """Diagnoses with disease (fixed catalogue, broadcast) and animal columns, left-joined."""
    dis = broadcast_if_small(t.disease.select("DisId", "DisName", "DisDcaId", "DisCurePeriod"))
    ani = t.animal.select("AniId", "AniLifeNumber", "customer_id", "AniBirthday")
    d = t.diagnosis.join(dis, F.col("DiaDisId") == F.col("DisId"), "left")
    return d.join(ani, F.col("DiaAniId") == F.col("AniId"), "left")


def is_health_problem(name: str = "DisName") -> F.Column:
    """A diagnosis that is a health problem: named, not the routine drying-off, not a vaccination."""
    n = F.col(name)
    return n.isNotNull() & (n != F.lit("Drying-off")) & ~F.lower(n).contains("vaccin")


def health_problems(t: FarmTables) -> DataFrame:
    return diagnoses(t).where(is_health_problem()).withColumn("AniLifeNumber", clean_id("AniLifeNumber"))


def health_problem_summary(t: FarmTables) -> DataFrame:
    """Per animal number: count of health problems, total cure days, last diagnosis date and name."""
    hp = health_problems(t)
    latest = F.max_by(F.col("DisName"), F.struct(F.col("DiaDate"), -F.col("DiaId")))
    return hp.groupBy("AniLifeNumber").agg(
        F.count(F.lit(1)).alias("n_health_problems"),
        F.coalesce(F.sum("DisCurePeriod"), F.lit(0)).cast("long").alias("recovery_duration"),
        F.max("DiaDate").alias("date_last_diagnosis"), latest.alias("last_diagnosis"))


def herd_health_events(t: FarmTables, customer_id: str) -> DataFrame:
    """Diagnoses of the animals of one farm with disease name, category and cure period."""
    herd = t.animal.where(F.col("customer_id") == customer_id).select("AniId", clean_id("AniLifeNumber").alias("AniLifeNumber"))
    dis = broadcast_if_small(t.disease.select("DisId", "DisName", "DisDcaId", "DisCurePeriod"))
    d = t.diagnosis.join(herd, F.col("DiaAniId") == F.col("AniId"), "inner").join(dis, F.col("DiaDisId") == F.col("DisId"), "left")
    return d.select("DiaId", "AniLifeNumber", "DiaDate", "DisName", "DisDcaId", "DisCurePeriod", "DiaWithMilk", "DiaWithMeat")


def diagnosis_classes(t: FarmTables) -> DataFrame:
    """Health problems mapped to diagnosis classes: events, animals and days from the
    diagnosis to the animal's latest registry exit per class."""
    from herdspark.plans.cycles import latest_exit_by_number
    hp = health_problems(t).withColumn("diagnosis_class", classify_text("DisName", DIAGNOSIS_CLASSES, "other"))
    ex = latest_exit_by_number(t.animals_history)
    j = hp.join(ex, hp["AniLifeNumber"] == ex["num"], "left")
    to_exit = F.datediff(F.col("exit_date"), F.col("DiaDate"))
    return j.groupBy("diagnosis_class").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(F.nullif(F.col("AniLifeNumber"), F.lit(""))).alias("n_animals"),
        F.avg(to_exit).alias("mean_days_to_exit"),
        F.percentile(to_exit, 0.5).alias("median_days_to_exit"),
        F.count(to_exit).alias("n_with_exit"))


def health_by_age_panel(t: FarmTables, horizon=DATA_HORIZON) -> DataFrame:
    """Animal-year panel: one row per animal number and year of age until its exit (or the
    data horizon), with whether a health problem fell in that year and weight 1/years.

    Register rows sharing a number are one animal: the earliest recorded birthday is used
    and the problems of all its rows count. Problems are mapped to their age year and
    equi-joined to the panel, so no range join is needed.
    """
    from herdspark.plans.cycles import latest_exit_by_number
    animals = (t.animal.where(F.col("AniBirthday").isNotNull())
               .groupBy(clean_id("AniLifeNumber").alias("AniLifeNumber")).agg(F.min("AniBirthday").alias("bd"))
               .where(F.col("AniLifeNumber").isNotNull()))
    ex = latest_exit_by_number(t.animals_history)
    a = animals.join(ex, animals["AniLifeNumber"] == ex["num"], "left")
    a = a.withColumn("_end", F.coalesce(F.col("exit_date"), F.lit(horizon))).withColumn("n_years", years_since("bd", "_end"))
    a = a.where(F.col("n_years") >= 1)
    panel = a.select("AniLifeNumber", "bd", "n_years",
                     F.explode(F.sequence(F.lit(0), F.col("n_years") - 1)).alias("age_year"))
    hp = health_problems(t).where(F.col("DiaDate").isNotNull()).select(
        F.col("AniLifeNumber").alias("_num"), "DiaDate").distinct()
    hp = hp.join(animals.select(F.col("AniLifeNumber").alias("_num"), "bd"), "_num")
    hits = hp.select("_num", years_since("bd", "DiaDate").alias("_age")).distinct()
    j = panel.join(hits, (panel["AniLifeNumber"] == hits["_num"]) & (panel["age_year"] == hits["_age"]), "left")
    return j.select("AniLifeNumber", F.col("age_year").cast("int").alias("age_year"),
                    F.col("_num").isNotNull().alias("had_problem"), (F.lit(1.0) / F.col("n_years")).alias("weight"))


def diagnosis_prevalence(t: FarmTables) -> DataFrame:
    """Share of each farm's herd with at least one diagnosis of each disease category."""
    num = clean_id("AniLifeNumber")
    herd = t.animal.groupBy("customer_id").agg(F.count_distinct(F.nullif(num, F.lit(""))).alias("herd_size"))
    dis = broadcast_if_small(t.disease.select("DisId", "DisDcaId"))
    d = (t.diagnosis.join(t.animal.select("AniId", "customer_id", num.alias("num")), F.col("DiaAniId") == F.col("AniId"))
         .join(dis, F.col("DiaDisId") == F.col("DisId")))
    per = d.groupBy("customer_id", "DisDcaId").agg(F.count_distinct("num").alias("n_animals"))
    j = per.join(herd, "customer_id", "left")
    return j.select("customer_id", "DisDcaId", "n_animals", "herd_size",
                    F.try_divide(F.col("n_animals").cast("double"), F.nullif(F.col("herd_size"), F.lit(0))).alias("prevalence"))


# Reference SQL (DuckDB).
HEALTH_CTE = """
hp AS (SELECT d.DiaId, d.DiaDate, ds.DisName, ds.DisCurePeriod, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber
       FROM diagnosis d LEFT JOIN disease ds ON ds.DisId = d.DiaDisId LEFT JOIN animal a ON a.AniId = d.DiaAniId
       WHERE ds.DisName IS NOT NULL AND ds.DisName <> 'Drying-off' AND NOT contains(lower(ds.DisName), 'vaccin'))
"""

HEALTH_PROBLEM_SUMMARY_SQL = "WITH " + HEALTH_CTE + """
SELECT AniLifeNumber, count(*) AS n_health_problems, CAST(coalesce(sum(DisCurePeriod), 0) AS BIGINT) AS recovery_duration,
       max(DiaDate) AS date_last_diagnosis, arg_max(DisName, (DiaDate, -DiaId)) AS last_diagnosis
FROM hp GROUP BY AniLifeNumber"""

HERD_HEALTH_EVENTS_SQL = """
SELECT d.DiaId, replace(a.AniLifeNumber, ' ', '') AS AniLifeNumber, d.DiaDate, ds.DisName, ds.DisDcaId, ds.DisCurePeriod,
       d.DiaWithMilk, d.DiaWithMeat
FROM diagnosis d JOIN animal a ON a.AniId = d.DiaAniId LEFT JOIN disease ds ON ds.DisId = d.DiaDisId
WHERE a.customer_id = {farm}"""

HEALTH_BY_AGE_PANEL_SQL = "WITH " + HEALTH_CTE + """,
an AS (SELECT replace(AniLifeNumber, ' ', '') AS num, min(AniBirthday) AS bd FROM animal
       WHERE AniBirthday IS NOT NULL GROUP BY 1 HAVING num IS NOT NULL),
ex AS (SELECT replace(animal, ' ', '') AS num, max(exit_date) AS exit_date FROM animals_history WHERE exit_date IS NOT NULL GROUP BY 1),
a AS (SELECT an.num, an.bd, coalesce(ex.exit_date, DATE '2024-09-19') AS e FROM an LEFT JOIN ex ON ex.num = an.num),
b AS (SELECT num, bd, CASE WHEN e < bd + to_years(year(e) - year(bd)) THEN year(e) - year(bd) - 1 ELSE year(e) - year(bd) END AS n_years FROM a),
p AS (SELECT num, bd, n_years, unnest(range(0, n_years)) AS age_year FROM b WHERE n_years >= 1)
SELECT p.num AS AniLifeNumber, CAST(p.age_year AS INTEGER) AS age_year,
       EXISTS (SELECT 1 FROM hp WHERE hp.AniLifeNumber = p.num AND hp.DiaDate >= p.bd + to_years(CAST(p.age_year AS INTEGER))
                                  AND hp.DiaDate < p.bd + to_years(CAST(p.age_year AS INTEGER) + 1)) AS had_problem,
       1.0 / p.n_years AS weight
FROM p"""

DIAGNOSIS_PREVALENCE_SQL = """
WITH herd AS (SELECT customer_id, count(DISTINCT nullif(replace(AniLifeNumber, ' ', ''), '')) AS herd_size FROM animal GROUP BY 1),
per AS (SELECT a.customer_id, ds.DisDcaId, count(DISTINCT replace(a.AniLifeNumber, ' ', '')) AS n_animals
        FROM diagnosis d JOIN animal a ON a.AniId = d.DiaAniId JOIN disease ds ON ds.DisId = d.DiaDisId GROUP BY 1, 2)
SELECT per.customer_id, per.DisDcaId, per.n_animals, herd.herd_size, per.n_animals / nullif(herd.herd_size, 0) AS prevalence
FROM per LEFT JOIN herd ON herd.customer_id = per.customer_id"""


def predicted_risk_by_age(t: FarmTables) -> DataFrame:
    """Per age year of the panel: rows, raw and weighted share with a problem, and a 95%
    Wilson interval of the raw share."""
    from herdspark.operators.stats import wilson_interval
    p = health_by_age_panel(t).withColumn("_y", F.col("had_problem").cast("double"))
    g = p.groupBy("age_year").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("rate"),
                                  (F.sum(F.col("weight") * F.col("_y")) / F.sum("weight")).alias("weighted_rate"))
    lo, hi = wilson_interval(F.col("rate"), F.col("n").cast("double"))
    return g.select("age_year", "n", "rate", "weighted_rate", lo.alias("lower"), hi.alias("upper"))


def quadratic_separates(with_problem: set[int], without_problem: set[int]) -> bool:
    """Is there a quadratic in age, not zero everywhere, that is never negative at ages with a
    problem and never positive at ages without? Then the likelihood has no single maximum.

    If there is one and three or more ages were seen, there is also one that is zero at two of them."""
    ages = sorted(with_problem | without_problem)
    if len(ages) < 3:
        return True
    for i, a in enumerate(ages):
        for b in ages[i + 1:]:
            for sign in (1, -1):
                if (all(sign * (x - a) * (x - b) >= 0 for x in with_problem)
                        and all(sign * (x - a) * (x - b) <= 0 for x in without_problem)):
                    return True
    return False


def health_logistic_age(t: FarmTables) -> DataFrame:
    """Weighted logistic regression of a yearly health problem on age and age squared. The panel
    is first summed to one row per age year and outcome, which has the same likelihood; the
    estimates are NULL when the outcomes are separated by age and no maximum exists."""
    from herdspark.operators.models import fit_binomial_glm
    from herdspark.operators.persist import materialize
    age = F.col("age_year").cast("double")
    groups = materialize(health_by_age_panel(t).groupBy("age_year", "had_problem")
                         .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n"))
                         .withColumns({"_y": F.col("had_problem").cast("double"), "age": age, "age_sq": age * age}))
    seen = groups.select("age_year", "had_problem", "n").collect()   # two rows per year of a cow's life
    est = [None, None, None]
    if not quadratic_separates({r["age_year"] for r in seen if r["had_problem"]},
                               {r["age_year"] for r in seen if not r["had_problem"]}):
        model, _ = fit_binomial_glm(groups, "_y", ["age", "age_sq"], weight="weight")
        est = [float(model.intercept), *[float(c) for c in model.coefficients]]
    n = sum(r["n"] for r in seen)
    rows = [(term, e, n) for term, e in zip(["intercept", "age", "age_sq"], est)]
    return t.spark.createDataFrame(rows, "term string, estimate double, n bigint")


def diagnosis_risk_model(t: FarmTables, degree: int = 3) -> DataFrame:
    """Yearly probability of a health problem by age: a weighted binomial GLM (weights
    1/years per animal, so every animal counts once) on a polynomial of age.

    The years of one animal aren't independent, so the standard errors come from sums per animal. All
    estimates are NULL when no animal, or every one, had a problem in each year."""
    from herdspark.functions.distributions import norm_sf
    from herdspark.operators.models import clustered_covariance, fit_binomial_glm
    from herdspark.operators.persist import materialize
    xs = ["age", *[f"age_{k}" for k in range(2, degree + 1)]]
    powers = {name: F.pow(F.col("age_year").cast("double"), k) for k, name in enumerate(xs, 1)}
    p = materialize(health_by_age_panel(t).withColumns({"_y": F.col("had_problem").cast("double"), **powers}))
    rows = [(term, None, None, None, None) for term in ["intercept", *xs]]
    if p.select("_y").distinct().count() == 2:
        model, _ = fit_binomial_glm(p, "_y", xs, weight="weight")
        est = [float(model.intercept), *[float(c) for c in model.coefficients]]
        errors = [float(v) ** 0.5 if v > 0 else None for v in clustered_covariance(p, "_y", xs, est, "weight", "AniLifeNumber").diagonal()]
        rows = [(term, e, s, s and e / s, s and 2 * norm_sf(abs(e / s))) for term, e, s in zip(["intercept", *xs], est, errors)]
    return t.spark.createDataFrame(rows, "term string, estimate double, std_error double, z double, p_value double")


def monthly_problem_counts(t: FarmTables) -> DataFrame:
    """Health problems per calendar month 1..12 of the diagnosis date, empty months as 0."""
    hp = health_problems(t).where(F.col("DiaDate").isNotNull())
    counts = hp.groupBy(F.month("DiaDate").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = t.spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(counts, "month", "left").select("month", F.coalesce("n", F.lit(0)).alias("n"))


def chi_square_uniform_months(t: FarmTables) -> DataFrame:
    from herdspark.operators.stats import chi_square_gof
    return chi_square_gof(monthly_problem_counts(t))


CHI_SQUARE_UNIFORM_COUNTS_SQL = "WITH " + HEALTH_CTE + """,
c AS (SELECT month(DiaDate) AS month, count(*) AS n FROM hp WHERE DiaDate IS NOT NULL GROUP BY 1),
m AS (SELECT range AS month FROM range(1, 13))
SELECT m.month, coalesce(c.n, 0) AS n FROM m LEFT JOIN c ON c.month = m.month
"""

def lactation_health_events(t: FarmTables) -> DataFrame:
    """Per rebuilt lactation: health problems diagnosed between calving and dry-off, their
    cure days and the days in milk at the first one. Diagnoses are placed in lactations by
    one running window per animal (no range join); lactations without problems count 0."""
    from herdspark.operators.windows import events_in_intervals
    from herdspark.plans.cycles import stored_cycle_summary
    cyc = stored_cycle_summary(t).select("AniId", "LacCalvingDate", "dry_off_date")
    hp = health_problems(t).where(F.col("DiaAniId").isNotNull() & F.col("DiaDate").isNotNull()).select(
        "DiaId", "DiaAniId", "DiaDate", "DisCurePeriod")
    placed = events_in_intervals(hp, cyc.withColumnRenamed("AniId", "DiaAniId"), "DiaAniId", "DiaDate",
                                 "LacCalvingDate", "dry_off_date", carry=[])
    per = (placed.where(F.col("i_LacCalvingDate").isNotNull())
           .groupBy(F.col("DiaAniId").alias("_a"), F.col("i_LacCalvingDate").alias("_c"))
           .agg(F.count(F.lit(1)).alias("n_health_problems"),
                F.coalesce(F.sum("DisCurePeriod"), F.lit(0)).cast("long").alias("cure_days"),
                F.min("DiaDate").alias("_first")))
    j = cyc.join(per, (cyc["AniId"] == per["_a"]) & (cyc["LacCalvingDate"] == per["_c"]), "left")
    return j.select("AniId", "LacCalvingDate", F.coalesce("n_health_problems", F.lit(0)).cast("long").alias("n_health_problems"),
                    F.coalesce("cure_days", F.lit(0)).cast("long").alias("cure_days"),
                    F.datediff("_first", "LacCalvingDate").alias("first_problem_dim"))


LACTATION_HEALTH_EVENTS_SQL = """
WITH {ctes},
hp AS (SELECT d.DiaId, d.DiaAniId, d.DiaDate, ds.DisCurePeriod FROM diagnosis d LEFT JOIN disease ds ON ds.DisId = d.DiaDisId
       WHERE ds.DisName IS NOT NULL AND ds.DisName <> 'Drying-off' AND NOT contains(lower(ds.DisName), 'vaccin')
         AND d.DiaAniId IS NOT NULL AND d.DiaDate IS NOT NULL),
per AS (SELECT l.AniId, l.LacCalvingDate, count(hp.DiaId) AS n, coalesce(sum(hp.DisCurePeriod), 0) AS cure, min(hp.DiaDate) AS f
        FROM lcsn l LEFT JOIN hp ON hp.DiaAniId = l.AniId AND hp.DiaDate BETWEEN l.LacCalvingDate AND l.dry_off_date
        GROUP BY 1, 2)
SELECT AniId, LacCalvingDate, n AS n_health_problems, CAST(cure AS BIGINT) AS cure_days,
       CAST(f - LacCalvingDate AS INTEGER) AS first_problem_dim
FROM per
"""

PREDICTED_RISK_BY_AGE_SQL = """
WITH r AS (SELECT age_year, count(*) AS n, avg(CAST(had_problem AS DOUBLE)) AS rate,
                  sum(weight * CAST(had_problem AS DOUBLE)) / sum(weight) AS weighted_rate
           FROM ({panel}) panel GROUP BY age_year),
z AS (SELECT 1.959963984540054 AS z)
SELECT age_year, n, rate, weighted_rate,
       (rate + z * z / (2 * n)) / (1 + z * z / n) - z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS lower,
       (rate + z * z / (2 * n)) / (1 + z * z / n) + z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS upper
FROM r, z
""".format(panel=HEALTH_BY_AGE_PANEL_SQL)
