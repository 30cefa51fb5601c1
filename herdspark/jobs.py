"""Runnable jobs: one function per job, each taking a session and the folder holding the
farm tables (``<root>/<table>.parquet``) and returning the job's result DataFrame.

Jobs scoped to one farm take it as ``customer_id``; when it is omitted they run for the farm
with the largest herd register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdspark.plans import animals, audits, cycles, health, registry, repro, sales, studies, survival
from herdspark.session import work_dir
from herdspark.sources import landing
from herdspark.streaming import landing as stream_landing
from herdspark.sources.readers import FarmTables


def _t(spark: SparkSession, root: str) -> FarmTables:
    return FarmTables(spark, root)


def _farm(t: FarmTables, customer_id: str | None) -> str:
    return customer_id if customer_id is not None else registry.largest_farm(t.animal)


# --- lactation cycles -------------------------------------------------------------------

def milk_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each usable milk row with its gap to the previous day and its cycle number (new cycle after a gap over 7 days)."""
    return cycles.milk_gap_sessions(_t(spark, root).milk_day)


def calving_milk_match(spark: SparkSession, root: str) -> DataFrame:
    """Each calving with the first milk day 0-30 days after it."""
    return cycles.calving_milk_match(_t(spark, root))


def lactation_cycle_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the stored tables ``lactation_cycle_summary`` and ``lactation_cycle_summary_named``
    (in ``out_dir``, by default a fresh folder under the shared work folder) and return the second:
    the cycle summary with life numbers."""
    return cycles.store_cycle_tables(_t(spark, root), out_dir or _run_dir(spark, "cycles"))["lactation_cycle_summary_named"]


def lactation_cycle_summary_v0(spark: SparkSession, root: str) -> DataFrame:
    """The earlier cycle summary: kg totals, no early/mid windows, still-milking flag on each animal's last cycle."""
    return cycles.lactation_cycle_summary_v0(_t(spark, root))


def lactation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily milk by days in milk and parity group."""
    return cycles.lactation_curve(_t(spark, root))


def lactation_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak daily milk, days to peak and persistency per rebuilt lactation."""
    return cycles.lactation_peaks(_t(spark, root))


def delivered_milk_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Per-cycle yields scaled to delivered milk, with registry exit and still-milking flag."""
    return cycles.delivered_milk_estimates_view(_t(spark, root))


# --- registry and herd register ---------------------------------------------------------

def animal_id_clean(spark: SparkSession, root: str) -> DataFrame:
    """Space-free animal and mother numbers per register row, with why a number cannot serve as a key."""
    return registry.animal_id_clean(_t(spark, root).animal)


def herd_history_latest(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Latest registry record per animal of one farm, males dropped."""
    t = _t(spark, root)
    return registry.herd_history_latest(t.animals_history, _farm(t, customer_id))


def slaughter_clean(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Distinct slaughter returns of one farm with cleaned numbers and harmonised grades."""
    t = _t(spark, root)
    return registry.slaughter_clean(t.animals_slaughter, _farm(t, customer_id))


def animal_meta(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Entry and exit metadata per animal of one farm from registry, herd register and slaughter returns."""
    t = _t(spark, root)
    return registry.animal_meta(t, _farm(t, customer_id))


def birthday_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Birthday per lactation row: own, else from the register, else from the registry master."""
    return registry.birthday_backfill(_t(spark, root))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Key values present more than once in each landed table."""
    return registry.duplicate_key_audit(_t(spark, root))


def multiple_entries_exits_audit(spark: SparkSession, root: str) -> DataFrame:
    """Registry stays of animals with more than one stay, flagging double arrivals."""
    return registry.multiple_entries_exits_audit(_t(spark, root).animals_history)


def code_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Registry stays counted by entry and exit code."""
    return registry.code_crosstab(_t(spark, root).animals_history)


def born_on_farm_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each calf's mother calved 0-2 days before its birthday."""
    return registry.born_on_farm_check(_t(spark, root))


# --- reproduction -----------------------------------------------------------------------

def insemination_lactation(spark: SparkSession, root: str) -> DataFrame:
    """Every AI attempt with its lactation and animal; lactations without AI keep one row."""
    return repro.insemination_lactation(_t(spark, root))


def insemination_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per AI attempt with its latest check and success flags. The attempts and the
    undeduplicated attempt-by-check rows are stored in ``out_dir``, by default a fresh folder under
    the shared work folder."""
    t = _t(spark, root)
    out = repro.insemination_outcomes(t).select(
        "LacId", "InsId", "InsDate", "PreDate", "n_checks", "successful_insem", "successful_pregnancy")
    base = (out_dir or _run_dir(spark, "inseminations")).rstrip("/")
    out.write.mode("overwrite").parquet(f"{base}/insemination_outcomes")
    repro.insemination_check_rows(t).write.mode("overwrite").parquet(f"{base}/insemination_check_rows")
    return spark.read.parquet(f"{base}/insemination_outcomes")


def insemination_check_rows(spark: SparkSession, root: str) -> DataFrame:
    """The undeduplicated AI attempt-by-pregnancy-check rows."""
    return repro.insemination_check_rows(_t(spark, root))


def early_insemination_append(spark: SparkSession, root: str) -> DataFrame:
    """AI rows plus attempts before 2013-03-01 attached to each animal's highest lactation."""
    return repro.early_insemination_append(_t(spark, root))


def lactation_repro_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AI attempts and failed attempts per cycle, with the reason when unknown."""
    return repro.lactation_repro_metrics(_t(spark, root))


def calving_to_first_ai(spark: SparkSession, root: str) -> DataFrame:
    """Days from calving to the first AI per lactation."""
    return repro.calving_to_first_ai(_t(spark, root))


def failed_pregnancies(spark: SparkSession, root: str) -> DataFrame:
    """AI attempts per lactation that did not end in a confirmed pregnancy with a calving."""
    return repro.failed_pregnancies(_t(spark, root))


def calving_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days to the animal's next calving per cycle, or why there is none."""
    return repro.calving_interval(_t(spark, root))


def last_lactation_flag(spark: SparkSession, root: str) -> DataFrame:
    """The highest-numbered cycle of each animal that left the herd."""
    return repro.last_lactation_flag(_t(spark, root))


def ai_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """AI success rate, first-AI conception rate and mean calving interval per animal."""
    return repro.ai_success_rate(_t(spark, root))


def next_cycle_after_success(spark: SparkSession, root: str) -> DataFrame:
    """First successful AI of lactation N with the calving and dry-off of lactation N+1."""
    return repro.next_cycle_after_success(_t(spark, root))


def services_per_conception(spark: SparkSession, root: str) -> DataFrame:
    """Lactations in the top tail of AI attempts per conception, with median and quartiles."""
    return repro.services_per_conception(_t(spark, root))


# --- health -----------------------------------------------------------------------------

def health_problem_summary(spark: SparkSession, root: str) -> DataFrame:
    """Health problems per animal: count, cure days, last diagnosis."""
    return health.health_problem_summary(_t(spark, root))


def herd_health_events(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """Diagnoses of one farm's animals with disease name, category and cure period."""
    t = _t(spark, root)
    return health.herd_health_events(t, _farm(t, customer_id))


def diagnosis_classes(spark: SparkSession, root: str) -> DataFrame:
    """Health problems by diagnosis class: events, animals and days to exit."""
    return health.diagnosis_classes(_t(spark, root))


def health_by_age_panel(spark: SparkSession, root: str) -> DataFrame:
    """Animal-year panel of health problems by age year, weighted 1/years."""
    return health.health_by_age_panel(_t(spark, root))


def lactation_health_events(spark: SparkSession, root: str) -> DataFrame:
    """Health problems between calving and dry-off per rebuilt lactation."""
    return health.lactation_health_events(_t(spark, root))


def diagnosis_prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Share of each farm's herd with a diagnosis of each disease category."""
    return health.diagnosis_prevalence(_t(spark, root))


# --- audits and reconciliation ----------------------------------------------------------

def calvings_without_milk(spark: SparkSession, root: str) -> DataFrame:
    """Calvings followed by no milk row, with the animal's registry exit."""
    return audits.calvings_without_milk(_t(spark, root))


def monthly_milk_per_animal(spark: SparkSession, root: str) -> DataFrame:
    """Each animal's milk per calendar month."""
    return audits.monthly_milk_per_animal(_t(spark, root).milk_day)


def milk_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Milk revenue at each farm-month's last invoice date against the month's milk volume."""
    return audits.milk_revenue_by_month(_t(spark, root))


def lactation_reconciliation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilt against second-system lactations. The per-animal counts of both systems and the
    mismatch listing (unpaired or shifted lactations) are written to ``out_dir``, by default a fresh
    folder under the shared work folder."""
    t = _t(spark, root)
    rec = audits.lactation_reconciliation(t)
    audits.write_reconciliation(t, rec, out_dir or _run_dir(spark, "reconciliation"))
    return rec


def lactation_start_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per animal, lactations after the cut-over in both systems and their difference."""
    return audits.lactation_start_agreement(_t(spark, root))


def missing_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lactations missing dry-off, milk, birthday or AI, by activity flag."""
    return audits.missing_data_audit(_t(spark, root))


def approx_yield_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily-yield percentiles per farm."""
    return audits.approx_yield_quantiles(_t(spark, root).milk_day)


def yield_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Daily milk production in 2 kg bins."""
    return audits.yield_histogram(_t(spark, root).milk_day)


def missing_value_profile(spark: SparkSession, root: str, table: str = "animal") -> DataFrame:
    """Missing values per column of a table (NULL or empty text)."""
    return audits.missing_value_profile(getattr(_t(spark, root), table))


def schema_report(spark: SparkSession, root: str, table: str = "milk_day") -> DataFrame:
    """Columns of a table as its files have them, with their Spark SQL types."""
    return audits.schema_of(spark.read.parquet(f"{root}/{table}.parquet"))


# --- per-cycle studies ------------------------------------------------------------------

def age_bins(spark: SparkSession, root: str) -> DataFrame:
    """Cycles banded by age at calving and dry period."""
    return studies.age_bins(_t(spark, root))


def dry_period_next_yield(spark: SparkSession, root: str) -> DataFrame:
    """Next-lactation yield statistics per dry-period band."""
    return studies.dry_period_next_yield(_t(spark, root))


def yield_trend_bins(spark: SparkSession, root: str) -> DataFrame:
    """Mean next-lactation yield per 10-day dry-period bin with its standard error."""
    return studies.yield_trend_bins(_t(spark, root))


def long_dry_period_repro(spark: SparkSession, root: str) -> DataFrame:
    """Long dry periods against AI count and failed pregnancies of the next lactation."""
    return studies.long_dry_period_repro(_t(spark, root))


def chi_square_independence(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of long dry period against more than one AI next lactation."""
    return studies.chi_square_long_dry(_t(spark, root))


def lifecycle_profile(spark: SparkSession, root: str) -> DataFrame:
    """Calving-to-first-AI and calving interval per farm: n, mean, median, outliers."""
    return studies.lifecycle_profile(_t(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Cycles whose daily yield lies beyond the 1.5 (and 3) IQR fences."""
    return studies.iqr_outliers(_t(spark, root))


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary, mean and missing count of cycle measures by parity group."""
    return studies.summary_statistics(_t(spark, root))


def welch_t_test(spark: SparkSession, root: str) -> DataFrame:
    """Welch t-test of daily yield, first against later lactations."""
    return studies.welch_first_vs_later(_t(spark, root))


def one_way_anova(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA of next-lactation yield across dry-period bands with effect sizes."""
    return studies.anova_dry_band(_t(spark, root))


def levene_test(spark: SparkSession, root: str) -> DataFrame:
    """Median-centred Levene test across dry-period bands."""
    return studies.levene_dry_band(_t(spark, root))


def kruskal_wallis(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis test across dry-period bands."""
    return studies.kruskal_dry_band(_t(spark, root))


def dunn_posthoc(spark: SparkSession, root: str) -> DataFrame:
    """Dunn pairwise comparisons after Kruskal-Wallis with adjusted p-values."""
    return studies.dunn_dry_band(_t(spark, root))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlations between cycle measures."""
    return studies.spearman_cycle_measures(_t(spark, root))


def normality_moments(spark: SparkSession, root: str) -> DataFrame:
    """Normal quantile-plot points, skewness and excess kurtosis of daily yield."""
    return studies.normality_moments(_t(spark, root))


def yield_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares regression of next-lactation yield on dry days and age."""
    return studies.yield_linear_regression(_t(spark, root))


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values and standardized residuals of the yield regression."""
    return studies.regression_residuals(_t(spark, root))


def within_animal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Within-animal slope of next-lactation yield on dry days."""
    return studies.within_animal_effect(_t(spark, root))


def spline_yield_regression(spark: SparkSession, root: str) -> DataFrame:
    """Regression spline of next-lactation yield over dry days with the best dry period."""
    return studies.spline_yield_regression(_t(spark, root))


# --- per-animal tables ------------------------------------------------------------------

def cow_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime and monthly milk, short lactations and the high-yield flag per animal."""
    return animals.cow_outcomes(_t(spark, root))


def median_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Animal outcomes with missing values filled by column medians."""
    return animals.median_imputation(_t(spark, root))


def cow_features(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """One feature row per animal for the exit and sale studies."""
    return animals.cow_features(_t(spark, root), customer_id)


# --- sales ------------------------------------------------------------------------------

def sale_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Per sale: price per kg, days from last milking, fattened flag, live weight."""
    return sales.sale_price_features(_t(spark, root)).select(*sales.SALE_COLUMNS)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled sales split 80/20 into train and test within each fattened value."""
    return sales.sale_split(_t(spark, root))


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of a median price rule against the fattened label."""
    return sales.price_confusion(_t(spark, root))


def pooled_t_test(spark: SparkSession, root: str) -> DataFrame:
    """Pooled t-test of price per kg between fattened and not fattened cows."""
    return sales.fattened_price_t_test(_t(spark, root))


def tukey_hsd(spark: SparkSession, root: str) -> DataFrame:
    """Tukey pairwise comparisons of price per kg between carcass grades."""
    return sales.grade_price_tukey(_t(spark, root))


def box_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of carcass weight by category."""
    return sales.weight_box_statistics(_t(spark, root))


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factors of the sale-price predictors."""
    return sales.variance_inflation(_t(spark, root))


def price_trend_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Prices per kg with the market trend over sale date removed."""
    return sales.price_trend_adjustment(_t(spark, root))


def fattening_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Weight gain and trend-adjusted price of each sold cow against cows that were not fattened."""
    return sales.fattening_benefit(_t(spark, root))


def fattening_threshold_model(spark: SparkSession, root: str) -> DataFrame:
    """Live-weight threshold under which fattening pays."""
    return sales.fattening_threshold_model(_t(spark, root))


def sale_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Split list of a tree predicting beneficial fattening."""
    return sales.sale_decision_tree(_t(spark, root))


def price_forest_importance(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest variable importance for selling price."""
    return sales.price_forest_importance(_t(spark, root))


# --- survival and exit risk -------------------------------------------------------------

def survival_rows(spark: SparkSession, root: str) -> DataFrame:
    """Months from first calving to exit or censoring per animal."""
    return survival.survival_rows(_t(spark, root))


def kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curves by yield quartile with a log-rank test."""
    return survival.yield_quartile_curves(_t(spark, root))


def risk_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Concordance of mean daily yield as a score against survival."""
    return survival.yield_concordance(_t(spark, root))


def exit_risk_forest(spark: SparkSession, root: str) -> DataFrame:
    """Exit-risk score per animal from a forest of the yearly exit hazard."""
    return survival.exit_risk_forest(_t(spark, root))


def risk_quartile_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean features per exit-risk quartile."""
    return survival.risk_quartile_profiles(_t(spark, root))


def exit_driver_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The feature raising each animal's exit risk most, as a readable reason."""
    return survival.exit_driver_attribution(_t(spark, root))


# --- health models and registry tables --------------------------------------------------

def predicted_risk_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Share with a health problem per age year with a Wilson interval."""
    return health.predicted_risk_by_age(_t(spark, root))


def health_logistic_age(spark: SparkSession, root: str) -> DataFrame:
    """Weighted logistic regression of a yearly health problem on age and age squared."""
    return health.health_logistic_age(_t(spark, root))


def diagnosis_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Weighted binomial model of a yearly health problem on a cubic in age."""
    return health.diagnosis_risk_model(_t(spark, root))


def chi_square_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test that health problems spread evenly over calendar months."""
    return health.chi_square_uniform_months(_t(spark, root))


def chi_square_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Standardized residuals of the entry-by-exit code table."""
    return registry.chi_square_residuals(_t(spark, root).animals_history)


def pairwise_proportion_tests(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise chi-square tests between entry codes with adjusted p-values."""
    return registry.pairwise_proportion_tests(_t(spark, root).animals_history)


# --- landing ----------------------------------------------------------------------------

def _run_dir(spark: SparkSession, name: str) -> str:
    import uuid
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def farm_tables_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Land the milking-system tables (into ``out_dir``, by default a fresh folder under the
    shared work folder) and return the landed milk table."""
    out = out_dir or _run_dir(spark, "landed")
    paths = landing.land_farm_tables(spark, root, out)
    return spark.read.schema(landing.LANDED_MILK).parquet(paths["milk_day"]).select(*landing.LANDED_MILK.names)


def registry_ingest(spark: SparkSession, root: str, customer_id: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Land one farm's registry, slaughter, ledger and second-system extracts (with quarantine)
    and return the landed registry history."""
    t = _t(spark, root)
    out = out_dir or _run_dir(spark, "registry")
    paths = landing.land_registry(spark, root, out, _farm(t, customer_id))
    cols = ["national_number", "category", "customer_id", "date", "entry_code", "entry_date", "exit_code",
            "exit_date", "month", "year"]
    return spark.read.schema(landing.LANDED_HISTORY).parquet(paths["animals_history"]).select(*cols)


def land_milk_files(spark: SparkSession, root: str, out: str) -> None:
    """Land the milk files dropped in the folder ``root`` below ``out`` with the streaming job (catch-up run)."""
    stream_landing.run_milk_landing(spark, root, f"{out}/milk_day", f"{out}/checkpoints", f"{out}/quarantine")


def milk_day_stream_landing(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``land_milk_files``, then the landed table."""
    out = out_dir or _run_dir(spark, "stream")
    land_milk_files(spark, root, out)
    return stream_landing.landed_milk(spark, f"{out}/milk_day")
