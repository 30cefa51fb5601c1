"""Per-cycle studies: age and dry-period bands, dry period against the next lactation's
yield, outlier screens, summary statistics, group tests and regressions.

All of them start from the cycle summary; the "next cycle" of a row is found with a lead
over the animal's cycles, which runs on the animal partitioning the summary already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import clean_id_or_null, first_match, whole_months
from herdspark.operators import stats as S
from herdspark.operators.joins import attach_row
from herdspark.operators.mixed import random_level_fit
from herdspark.operators.models import assemble, coefficient_table, fit_ols, truncated_power_basis
from herdspark.operators.profile import summarize_columns
from herdspark.operators.ranks import exact_quantiles, quantile_columns, value_rank_table
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES, delivered_milk_estimates, stored_cycle_summary
from herdspark.plans.repro import calving_interval
from herdspark.session import ship_package
from herdspark.sources.readers import FarmTables

LONG_DRY_DAYS = 75       # a dry period longer than this is "long"
DRY_BAND_ORDER = ["< 45d", "45-75d", "> 75d"]
AGE_BAND_ORDER = ["< 24m", "24-35m", "36-59m", "60m+"]


def dry_band(days) -> F.Column:
    d = F.col(days) if isinstance(days, str) else days
    return first_match([(d < 45, "< 45d"), (d.between(45, 75), "45-75d"), (d > 75, "> 75d")])


def age_band(months) -> F.Column:
    m = F.col(months) if isinstance(months, str) else months
    return first_match([(m < 24, "< 24m"), (m.between(24, 35), "24-35m"), (m.between(36, 59), "36-59m"), (m >= 60, "60m+")])


def cycles_with_age(t: FarmTables, summary: DataFrame | None = None) -> DataFrame:
    """Cycle summary rows with age at calving in whole months (from the animal's birthday)."""
    s = summary if summary is not None else stored_cycle_summary(t)
    bd = t.animal.select(F.col("AniId").alias("_aid"), "AniBirthday")
    s = s.join(bd, s["AniId"] == bd["_aid"], "left").drop("_aid")
    return s.withColumn("age_months", whole_months("AniBirthday", "LacCalvingDate"))


def age_bins(t: FarmTables) -> DataFrame:
    s = cycles_with_age(t)
    return s.select("AniId", "LacCalvingDate", "age_months", age_band("age_months").alias("age_band"),
                    F.col("dry_off_interval").alias("dry_days"), dry_band("dry_off_interval").alias("dry_band"))


def cycle_pairs(t: FarmTables, summary: DataFrame | None = None) -> DataFrame:
    """Each cycle with a dry-off interval joined to the same animal's next cycle (by cycle
    number): dry_days, dry_band, long_dry and the next cycle's yield, age, LacId."""
    s = cycles_with_age(t, summary)
    w = Window.partitionBy("AniId").orderBy("CalculatedLactationCycle", "LacCalvingDate")
    for c, out in (("avg_daily_yield", "next_yield"), ("age_months", "next_age_months"), ("LacId", "next_LacId"),
                   ("LacCalvingDate", "next_calving")):
        s = s.withColumn(out, F.lead(c).over(w))
    s = s.where(F.col("dry_off_interval").isNotNull())
    return s.withColumns({"dry_days": F.col("dry_off_interval"), "dry_band": dry_band("dry_off_interval"),
                          "long_dry": F.col("dry_off_interval") > LONG_DRY_DAYS})


def dry_period_next_yield(t: FarmTables) -> DataFrame:
    p = cycle_pairs(t)
    g = p.groupBy("dry_band").agg(F.count(F.lit(1)).alias("n"), F.avg("next_yield").alias("mean_next_yield"),
                                  F.stddev_samp("next_yield").alias("sd_next_yield"))
    med = exact_quantiles(p, "next_yield", [0.5], ["dry_band"]).select("dry_band", F.col("q").alias("median_next_yield"))
    return g.join(med, "dry_band", "left").select("dry_band", "n", "mean_next_yield", "median_next_yield", "sd_next_yield")


def yield_trend_bins(t: FarmTables, width: int = 10) -> DataFrame:
    p = cycle_pairs(t).where(F.col("next_yield").isNotNull())
    b = (F.floor(F.col("dry_days") / width) * width).cast("int")
    g = p.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg("next_yield").alias("mean_next_yield"),
                                      F.stddev_samp("next_yield").alias("_sd"))
    return g.select("bin", "n", "mean_next_yield", F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")).alias("std_error"))


def next_cycle_repro(t: FarmTables) -> DataFrame:
    """Cycle pairs with the next cycle's AI count and failed pregnancies."""
    from herdspark.plans.repro import failed_pregnancies, insemination_outcomes
    p = cycle_pairs(t)
    ai = (t.insemination.where(F.col("InsLacId").isNotNull()).groupBy(F.col("InsLacId").alias("_lid"))
          .agg(F.max("InsNumber").alias("_mx"), F.count_if(F.col("InsNumber").isNull()).alias("_nulls")))
    fp = failed_pregnancies(t, insemination_outcomes(t)).select(F.col("LacId").alias("_flid"), "n_failed_pregnancies")
    p = p.join(ai, p["next_LacId"] == ai["_lid"], "left").withColumn("next_n_insem", F.when(F.col("_nulls") == 0, F.col("_mx")).cast("int"))
    p = p.join(fp, p["next_LacId"] == fp["_flid"], "left")
    return p.withColumn("next_failed", F.coalesce(F.col("n_failed_pregnancies"), F.lit(0)))


def long_dry_period_repro(t: FarmTables) -> DataFrame:
    p = next_cycle_repro(t).where(F.col("next_n_insem").isNotNull())
    return p.groupBy("long_dry", F.col("next_n_insem").alias("n_insem")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("next_failed").alias("mean_failed"))


def chi_square_long_dry(t: FarmTables) -> DataFrame:
    p = next_cycle_repro(t).where(F.col("next_n_insem").isNotNull())
    counts = p.groupBy(F.col("long_dry").alias("a"), (F.col("next_n_insem") > 1).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    return S.chi_square_independence(counts, "a", "b").select("n", "chi2", "df", "p_value")


def lifecycle_profile(t: FarmTables) -> DataFrame:
    """Per farm: calving-to-first-AI days and calving intervals, with outliers beyond the
    1.5 IQR fences."""
    from herdspark.plans.repro import calving_to_first_ai
    farm = t.animal.select(F.col("AniId").alias("_aid"), "customer_id")
    c2ai = calving_to_first_ai(t).where(F.col("calving_to_insem_days").isNotNull())
    lac_ani = t.lactation.select(F.col("LacId").alias("_lid"), F.col("LacAniId"))
    a = (c2ai.join(lac_ani, c2ai["LacId"] == lac_ani["_lid"]).join(farm, F.col("LacAniId") == F.col("_aid"), "left")
         .select("customer_id", F.lit("calving_to_ai").alias("measure"), F.col("calving_to_insem_days").cast("double").alias("v")))
    cal = (t.lactation.where((F.col("LacNumber") > 0) & F.col("LacCalvingDate").isNotNull())
           .select("LacAniId", "LacCalvingDate").distinct())
    w = Window.partitionBy("LacAniId").orderBy("LacCalvingDate")
    cal = cal.withColumn("v", F.datediff(F.lead("LacCalvingDate").over(w), F.col("LacCalvingDate")).cast("double"))
    b = (cal.where(F.col("v").isNotNull()).join(farm, F.col("LacAniId") == F.col("_aid"), "left")
         .select("customer_id", F.lit("calving_interval").alias("measure"), "v"))
    vals = a.unionByName(b)
    keys = ["customer_id", "measure"]
    q = quantile_columns(vals, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    j = S.join_null_safe(vals, q, keys)
    iqr = F.col("q3") - F.col("q1")
    out = j.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.first("median").alias("median"),
                               F.count_if((F.col("v") < F.col("q1") - 1.5 * iqr) | (F.col("v") > F.col("q3") + 1.5 * iqr)).alias("n_outliers"))
    return out


def iqr_outliers(t: FarmTables) -> DataFrame:
    s = stored_cycle_summary(t).where(F.col("avg_daily_yield").isNotNull())
    q = quantile_columns(s, "avg_daily_yield", {"q1": 0.25, "q3": 0.75})
    j = attach_row(s, q)
    iqr = F.col("q3") - F.col("q1")
    v = F.col("avg_daily_yield")
    out = j.where((v < F.col("q1") - 1.5 * iqr) | (v > F.col("q3") + 1.5 * iqr))
    return out.select("AniId", "LacCalvingDate", "avg_daily_yield",
                      ((v < F.col("q1") - 3 * iqr) | (v > F.col("q3") + 3 * iqr)).alias("is_extreme"))


def summary_statistics(t: FarmTables) -> DataFrame:
    s = stored_cycle_summary(t).withColumn("lac_group", F.when(F.col("RemLactation_LacNumber").isNotNull(), F.least(F.col("RemLactation_LacNumber"), F.lit(4))))
    cols = ["total_milk_production", "avg_daily_yield", "lactation_duration", "dry_off_interval"]
    return summarize_columns(s, cols, ["lac_group"])


def welch_first_vs_later(t: FarmTables) -> DataFrame:
    s = stored_cycle_summary(t).where(F.col("RemLactation_LacNumber") >= 1)
    return S.two_sample_t(s, "avg_daily_yield", F.col("RemLactation_LacNumber") == 1, equal_var=False)


def _band_values(t: FarmTables) -> DataFrame:
    return cycle_pairs(t).where(F.col("next_yield").isNotNull() & F.col("dry_band").isNotNull())


def anova_dry_band(t: FarmTables) -> DataFrame:
    return S.one_way_anova(_band_values(t), "next_yield", "dry_band")


def levene_dry_band(t: FarmTables) -> DataFrame:
    return S.levene_test(_band_values(t), "next_yield", "dry_band")


def kruskal_dry_band(t: FarmTables) -> DataFrame:
    return S.kruskal_wallis(_band_values(t), "next_yield", "dry_band")


def dunn_dry_band(t: FarmTables) -> DataFrame:
    return S.dunn_test(_band_values(t), "next_yield", "dry_band")


SPEARMAN_COLUMNS = ["total_milk_production", "avg_daily_yield", "lactation_duration", "dry_off_interval", "mean_fat_percent"]


def spearman_cycle_measures(t: FarmTables) -> DataFrame:
    return S.spearman_matrix(stored_cycle_summary(t), SPEARMAN_COLUMNS, ["AniId", "LacCalvingDate"])


def normality_moments(t: FarmTables, value: str = "avg_daily_yield", chunk: int = 1_000_000) -> DataFrame:
    """Normal quantile-plot points (one per sorted value) with skewness and excess kurtosis.

    Positions come from the bucketed rank table; each distinct value expands to its run of
    positions in chunks of at most ``chunk`` so no row carries an unbounded array.
    """
    ship_package(t.spark)
    s = stored_cycle_summary(t).where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    rt = value_rank_table(s, "v")
    chunks = rt.select("v", "cum_before", "cnt", "n",
                       F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("cnt") - 1) / chunk).cast("long"))).alias("_c"))
    chunks = chunks.repartition(max(1, t.spark.sparkContext.defaultParallelism))
    lo = F.col("cum_before") + F.col("_c") * chunk + 1
    hi = F.least(F.col("cum_before") + F.col("cnt"), F.col("cum_before") + (F.col("_c") + 1) * chunk)
    pos = chunks.select("v", "n", F.explode(F.sequence(lo, hi)).alias("i"))
    n = F.col("n").cast("double")
    prob = F.when(F.col("n") > 10, (F.col("i") - 0.5) / n).otherwise((F.col("i") - 0.375) / (n + 0.25))
    m = S.moments(s, "v").select("skew", "kurt")
    out = attach_row(pos.withColumn("theoretical", S.norm_ppf_col(prob)), m)
    return out.select(F.col("i").cast("long").alias("i"), F.col("v").alias("sample"), "theoretical", "skew", "kurt")


def regression_rows(t: FarmTables) -> DataFrame:
    """Cycle pairs usable by the yield regression: next yield, dry days and next age present."""
    return cycle_pairs(t).where(F.col("next_yield").isNotNull() & F.col("dry_days").isNotNull()
                                & F.col("next_age_months").isNotNull())


def yield_linear_regression(t: FarmTables) -> DataFrame:
    rows = regression_rows(t).withColumnRenamed("next_age_months", "age_months_next")
    model, _ = fit_ols(rows, "next_yield", ["dry_days", "age_months_next"])
    tab = coefficient_table(model, ["dry_days", "age_months"], t.spark)
    return tab


def regression_residuals(t: FarmTables) -> DataFrame:
    rows = regression_rows(t).withColumnRenamed("next_age_months", "age_months_next")
    model, data = fit_ols(rows, "next_yield", ["dry_days", "age_months_next"])
    pred = model.transform(data).withColumn("resid", F.col("next_yield") - F.col("prediction"))
    sse = pred.agg(F.sum(F.pow("resid", 2)).alias("sse"), F.count(F.lit(1)).alias("n"))
    sigma = sse.select(F.sqrt(F.col("sse") / (F.col("n") - 3)).alias("_sigma"))
    out = attach_row(pred, sigma)
    std = F.col("resid") / F.col("_sigma")
    return out.select("AniId", "LacCalvingDate", F.col("prediction").alias("fitted"), "resid", std.alias("std_resid"),
                      (F.abs(std) > 2).alias("outlier"))


def within_animal_effect(t: FarmTables) -> DataFrame:
    """Fixed-effects (within-animal) slope of next yield on dry days: both demeaned by the
    animal's own means; animals with one row carry no within information and drop out."""
    rows = regression_rows(t)
    w = Window.partitionBy("AniId")
    d = (rows.withColumn("_k", F.count(F.lit(1)).over(w)).where(F.col("_k") >= 2)
         .withColumn("dx", F.col("dry_days") - F.avg("dry_days").over(w))
         .withColumn("dy", F.col("next_yield") - F.avg("next_yield").over(w)))
    s = d.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("AniId").alias("n_animals"),
              F.sum(F.col("dx") * F.col("dy")).alias("sxy"), F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
              F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    rss = F.col("syy") - slope * F.col("sxy")
    dof = F.col("n") - F.col("n_animals") - 1
    se = F.sqrt(F.try_divide(rss, dof.cast("double")) / F.col("sxx"))
    return s.select("n", "n_animals", slope.alias("slope"), F.when(dof > 0, se).alias("std_error"))


def calving_interval_yield_model(spark: SparkSession, root: str) -> DataFrame:
    """Milk of a lactation by its calving interval, with a level of its own for each animal, and the share of the
    variance that lies between animals (``repeatability``)."""
    t = FarmTables(spark, root)
    summary = stored_cycle_summary(t)  # the fit reads the rows several times
    milk = summary.select("AniId", "LacCalvingDate", "total_milk_production")
    rows = calving_interval(t, delivered_milk_estimates(t, summary=summary)).withColumn("animal", clean_id_or_null("AniLifeNumber")).join(milk, ["AniId", "LacCalvingDate"])
    fit = random_level_fit(rows, "total_milk_production", "calving_interval_days", "animal")
    total = fit.group_variance and fit.group_variance + fit.residual_variance
    share = fit.group_variance / total if total else fit.group_variance
    return spark.createDataFrame([(*fit, share)], "n long, n_animals long, intercept double, slope double, slope_error double, animal_variance double, "
                                                  "residual_variance double, repeatability double")


def spline_yield_regression(t: FarmTables, knots=(45.0, 60.0, 75.0), grid_step: int = 1) -> DataFrame:
    """Cubic regression spline of next yield on dry days (truncated power basis, knots at the
    band edges); the fitted curve over the observed dry-day range with the best dry period
    flagged."""
    rows = cycle_pairs(t).where(F.col("next_yield").isNotNull() & F.col("dry_days").isNotNull())
    basis = truncated_power_basis("dry_days", knots, prefix="x")
    data = rows.withColumns(basis)
    model, _ = fit_ols(data, "next_yield", list(basis))
    rng = rows.agg(F.min("dry_days").alias("lo"), F.max("dry_days").alias("hi"))
    grid = rng.select(F.explode(F.sequence("lo", "hi", F.lit(grid_step))).alias("dry_days"))
    pred = model.transform(assemble(grid.withColumns(basis), list(basis)))
    best = pred.agg(F.max_by("dry_days", "prediction").alias("_best"))
    out = attach_row(pred, best)
    return out.select("dry_days", F.col("prediction").alias("fitted_next_yield"),
                      (F.col("dry_days") == F.col("_best")).alias("is_best"))


# Reference SQL (DuckDB).

PAIRS_CTES = CYCLE_SUMMARY_CTES + """,
wa AS (SELECT lcsn.*, a.AniBirthday,
              CAST((year(LacCalvingDate) - year(a.AniBirthday)) * 12 + month(LacCalvingDate) - month(a.AniBirthday)
                   - CASE WHEN (year(LacCalvingDate) - year(a.AniBirthday)) * 12 + month(LacCalvingDate) - month(a.AniBirthday) > 0
                               AND day(LacCalvingDate) < day(a.AniBirthday) THEN 1
                          WHEN (year(LacCalvingDate) - year(a.AniBirthday)) * 12 + month(LacCalvingDate) - month(a.AniBirthday) < 0
                               AND day(LacCalvingDate) > day(a.AniBirthday) THEN -1 ELSE 0 END AS INTEGER) AS age_months
       FROM lcsn LEFT JOIN animal a ON a.AniId = lcsn.AniId),
pr AS (SELECT *, lead(avg_daily_yield) OVER w AS next_yield, lead(age_months) OVER w AS next_age_months,
              lead(LacId) OVER w AS next_LacId, dry_off_interval AS dry_days,
              CASE WHEN dry_off_interval < 45 THEN '< 45d' WHEN dry_off_interval BETWEEN 45 AND 75 THEN '45-75d'
                   WHEN dry_off_interval > 75 THEN '> 75d' END AS dry_band
       FROM wa WINDOW w AS (PARTITION BY AniId ORDER BY CalculatedLactationCycle, LacCalvingDate)),
pairs AS (SELECT * FROM pr WHERE dry_off_interval IS NOT NULL)
"""

AGE_BINS_SQL = "WITH " + PAIRS_CTES + """
SELECT AniId, LacCalvingDate, age_months,
       CASE WHEN age_months < 24 THEN '< 24m' WHEN age_months BETWEEN 24 AND 35 THEN '24-35m'
            WHEN age_months BETWEEN 36 AND 59 THEN '36-59m' WHEN age_months >= 60 THEN '60m+' END AS age_band,
       dry_off_interval AS dry_days,
       CASE WHEN dry_off_interval < 45 THEN '< 45d' WHEN dry_off_interval BETWEEN 45 AND 75 THEN '45-75d'
            WHEN dry_off_interval > 75 THEN '> 75d' END AS dry_band
FROM wa"""

DRY_PERIOD_NEXT_YIELD_SQL = "WITH " + PAIRS_CTES + """
SELECT dry_band, count(*) AS n, avg(next_yield) AS mean_next_yield, quantile_cont(next_yield, 0.5) AS median_next_yield,
       stddev_samp(next_yield) AS sd_next_yield
FROM pairs GROUP BY dry_band"""

YIELD_TREND_BINS_SQL = "WITH " + PAIRS_CTES + """
SELECT CAST(floor(dry_days / 10) * 10 AS INTEGER) AS bin, count(*) AS n, avg(next_yield) AS mean_next_yield,
       CASE WHEN count(*) >= 2 THEN stddev_samp(next_yield) / sqrt(count(*)) END AS std_error
FROM pairs WHERE next_yield IS NOT NULL GROUP BY 1"""

IQR_OUTLIERS_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
q AS (SELECT quantile_cont(avg_daily_yield, 0.25) AS q1, quantile_cont(avg_daily_yield, 0.75) AS q3 FROM lcsn)
SELECT AniId, LacCalvingDate, avg_daily_yield,
       (avg_daily_yield < q1 - 3 * (q3 - q1) OR avg_daily_yield > q3 + 3 * (q3 - q1)) AS is_extreme
FROM lcsn, q WHERE avg_daily_yield < q1 - 1.5 * (q3 - q1) OR avg_daily_yield > q3 + 1.5 * (q3 - q1)"""

SUMMARY_STATISTICS_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
l AS (SELECT least(RemLactation_LacNumber, 4) AS lac_group, v.variable, v.value
      FROM lcsn, LATERAL (VALUES ('total_milk_production', CAST(total_milk_production AS DOUBLE)),
                                 ('avg_daily_yield', CAST(avg_daily_yield AS DOUBLE)),
                                 ('lactation_duration', CAST(lactation_duration AS DOUBLE)),
                                 ('dry_off_interval', CAST(dry_off_interval AS DOUBLE))) v(variable, value))
SELECT lac_group, variable, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max, count(*) FILTER (WHERE value IS NULL) AS n_missing
FROM l GROUP BY 1, 2"""

LONG_DRY_PERIOD_REPRO_SQL = "WITH " + PAIRS_CTES + """,
ai AS (SELECT InsLacId, CASE WHEN count(*) FILTER (WHERE InsNumber IS NULL) = 0 THEN max(InsNumber) END AS n_insem
       FROM insemination WHERE InsLacId IS NOT NULL GROUP BY 1),
pc AS (SELECT PreInsId, max(PreDate) AS PreDate FROM pregnancy WHERE PreInsId IS NOT NULL GROUP BY 1),
fp AS (SELECT l.LacId, count(*) FILTER (WHERE i.InsId IS NOT NULL AND NOT (pc.PreDate IS NOT NULL AND l.LacCalvingDate IS NOT NULL)) AS nf
       FROM lactation l LEFT JOIN insemination i ON i.InsLacId = l.LacId LEFT JOIN pc ON pc.PreInsId = i.InsId
       WHERE l.LacNumber > 0 GROUP BY l.LacId)
SELECT dry_off_interval > 75 AS long_dry, ai.n_insem, count(*) AS n, avg(coalesce(fp.nf, 0)) AS mean_failed
FROM pairs JOIN ai ON ai.InsLacId = pairs.next_LacId LEFT JOIN fp ON fp.LacId = pairs.next_LacId
WHERE ai.n_insem IS NOT NULL GROUP BY 1, 2"""

WITHIN_ANIMAL_EFFECT_SQL = "WITH " + PAIRS_CTES + """,
r AS (SELECT AniId, dry_days, next_yield FROM pairs WHERE next_yield IS NOT NULL AND next_age_months IS NOT NULL),
d AS (SELECT AniId, dry_days - avg(dry_days) OVER (PARTITION BY AniId) AS dx, next_yield - avg(next_yield) OVER (PARTITION BY AniId) AS dy,
             count(*) OVER (PARTITION BY AniId) AS k FROM r),
s AS (SELECT count(*) AS n, count(DISTINCT AniId) AS n_animals, sum(dx * dy) AS sxy, sum(dx * dx) AS sxx, sum(dy * dy) AS syy FROM d WHERE k >= 2)
SELECT n, n_animals, sxy / sxx AS slope,
       CASE WHEN n - n_animals - 1 > 0 THEN sqrt((syy - sxy / sxx * sxy) / (n - n_animals - 1) / sxx) END AS std_error
FROM s"""
