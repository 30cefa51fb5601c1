"""Audit and reconciliation jobs: calvings without milk, monthly milk series, ledger
revenue against delivered volume, the two-system lactation reconciliation, missing-data
counts and table profiles.

Per-farm and per-month totals are plain grouped sums, so map-side partial aggregation
keeps a farm holding a large share of the milk rows from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdspark.functions.expr import KG_PER_LITRE, MILK_CUTOVER, clean_id, clean_id_or_null
from herdspark.operators.joins import greedy_one_to_one
from herdspark.operators.profile import histogram, missing_profile, schema_report
from herdspark.operators.windows import asof_forward, latest_per_key, rows_at_group_max
from herdspark.plans.cycles import CYCLE_SUMMARY_CTES, lactation_cycle_summary, stored_cycle_summary
from herdspark.sources.readers import FarmTables

MILK_SALES_ACCOUNT = "706100"
PAIR_WINDOW_DAYS = 60      # two systems' lactation starts further apart are not the same lactation
SHIFT_DAYS = 10            # paired starts further apart than this are reported as shifted


def cleaned_number(c) -> F.Column:
    """Trimmed, space-free number; blank becomes NULL."""
    return clean_id_or_null(F.trim(c))


def latest_registry_row(animals_history: DataFrame) -> DataFrame:
    """(num, exit_code, exit_date) of each animal number's latest registry row."""
    h = animals_history.select(clean_id("animal").alias("num"), "date", "exit_code", "exit_date")
    return latest_per_key(h, "num", [("date", "desc"), ("exit_date", "desc"),
                                     ("exit_code", "asc")]).drop("date")


def calvings_without_milk(t: FarmTables, cutover=MILK_CUTOVER) -> DataFrame:
    """Calvings after which the animal has no milk row at all, with its registry exit."""
    lac = (t.lactation.where((F.col("LacNumber") > 0) & (F.col("LacCalvingDate") > F.lit(cutover)))
           .select("LacAniId", "LacNumber", "LacCalvingDate").distinct())
    last_milk = (t.milk_day.where(F.col("MdpAniId").isNotNull()).groupBy(F.col("MdpAniId").alias("_mani"))
                 .agg(F.max("MdpProductionDate").alias("_last")))
    c = lac.join(last_milk, F.col("LacAniId") == F.col("_mani"), "left")
    c = c.where(F.col("_last").isNull() | (F.col("_last") < F.col("LacCalvingDate")))
    ani = t.animal.select(F.col("AniId").alias("_aid"), cleaned_number("AniLifeNumber").alias("AniLifeNumber"))
    c = c.join(ani, F.col("LacAniId") == F.col("_aid"), "left")
    ex = latest_registry_row(t.animals_history)
    c = c.join(ex, F.col("AniLifeNumber") == F.col("num"), "left")
    return c.select("LacAniId", "LacNumber", "LacCalvingDate", "AniLifeNumber", F.lit(0).cast("long").alias("milk_count"),
                    "exit_code", "exit_date")


def monthly_milk_per_animal(milk_day: DataFrame) -> DataFrame:
    """Each animal's milk per calendar month, keyed by the month's last day."""
    m = milk_day.where(F.col("MdpAniId").isNotNull())
    return (m.groupBy("MdpAniId", F.last_day("MdpProductionDate").alias("month_end"))
            .agg(F.sum("MdpDayProduction").alias("milk_kg"), F.count_distinct("MdpProductionDate").alias("n_days"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("MdpAniId", "month_end", "milk_kg", (F.col("milk_kg") / KG_PER_LITRE).alias("milk_l"), "n_days", "n_rows"))


def farm_monthly_milk(milk_day: DataFrame) -> DataFrame:
    """(customer_id, month_end, milk_l, milk_days): each farm's milk per month, every row counted."""
    return (milk_day.groupBy("customer_id", F.last_day("MdpProductionDate").alias("month_end"))
            .agg(F.sum(F.col("MdpDayProduction") / KG_PER_LITRE).alias("milk_l"),
                 F.count_distinct("MdpProductionDate").alias("milk_days")))


def milk_invoice_lines(gl_entries: DataFrame, account: str = MILK_SALES_ACCOUNT) -> DataFrame:
    """Milk-sales ledger lines, each exported line counted once."""
    return gl_entries.where(F.col("gl_account_number") == account).distinct()


def milk_revenue_by_month(t: FarmTables, account: str = MILK_SALES_ACCOUNT) -> DataFrame:
    """Revenue booked at each farm-month's last invoice date against that month's milk volume."""
    gl = milk_invoice_lines(t.gl_entries, account).withColumn("month_end", F.last_day("date"))
    last = rows_at_group_max(gl, ["customer_id", "month_end"], "date")
    rev = last.groupBy("customer_id", "month_end").agg(
        F.max("date").alias("last_invoice_date"), F.sum(F.col("credit") - F.col("debit")).alias("revenue"),
        F.sum("quantity").alias("invoiced_qty"))
    milk = farm_monthly_milk(t.milk_day).select(F.col("customer_id").alias("_c"), F.col("month_end").alias("_m"), "milk_l")
    j = rev.join(milk, (F.col("customer_id") == F.col("_c")) & (F.col("month_end") == F.col("_m")), "left")
    return j.select("customer_id", "month_end", "last_invoice_date", "revenue", "invoiced_qty", "milk_l",
                    F.try_divide(F.col("revenue"), F.nullif(F.col("milk_l"), F.lit(0.0))).alias("price_per_l"))


def _second_system(t: FarmTables, cutover=MILK_CUTOVER) -> DataFrame:
    return (t.second_system_lactations.where(F.col("lactation_start_date") > F.lit(cutover))
            .withColumn("num", clean_id_or_null("national_number")))


def lactation_start_agreement(t: FarmTables, summary: DataFrame | None = None, cutover=MILK_CUTOVER) -> DataFrame:
    """Per animal number: lactations after the cut-over in each system and their difference."""
    s = summary if summary is not None else lactation_cycle_summary(t)
    left = (s.select(cleaned_number("AniLifeNumber").alias("num")).where(F.col("num").isNotNull())
            .groupBy("num").agg(F.count(F.lit(1)).alias("n_rebuilt")))
    right = (_second_system(t, cutover).drop("num").distinct().select(clean_id_or_null("national_number").alias("num"))
             .where(F.col("num").isNotNull()).groupBy("num").agg(F.count(F.lit(1)).alias("n_second")))
    j = left.join(right, "num", "full")
    return j.select(F.col("num").alias("national_number"),
                    F.coalesce("n_rebuilt", F.lit(0)).cast("long").alias("n_rebuilt"),
                    F.coalesce("n_second", F.lit(0)).cast("long").alias("n_second"),
                    (F.coalesce("n_second", F.lit(0)) - F.coalesce("n_rebuilt", F.lit(0))).cast("long").alias("diff"))


def lactation_reconciliation(t: FarmTables, summary: DataFrame | None = None, window_days: int = PAIR_WINDOW_DAYS,
                             shift_days: int = SHIFT_DAYS, cutover=MILK_CUTOVER) -> DataFrame:
    """Rebuilt lactations against the second system's, paired per animal by closest start.

    Candidate pairs (same number, starts at most ``window_days`` apart) come from an equi
    join on (animal number, start bucket); the one-to-one closest-first choice is made in
    rounds of pairs that are the best remaining choice for both of their rows.
    """
    s = summary if summary is not None else stored_cycle_summary(t)
    left = (s.select(cleaned_number("AniLifeNumber").alias("num"), F.col("milk_production_start_date").alias("rebuilt_start"),
                     F.col("CalculatedLactationCycle").alias("rebuilt_cycle"), F.col("AniId").alias("_ani"))
            .where(F.col("num").isNotNull()))
    right = (_second_system(t, cutover).select("num", F.col("lactation_start_date").alias("second_start"),
                                               F.col("lactation_number").alias("second_lactation_number"),
                                               "lactation_status", "lactation_total_milk_production_kg",
                                               "lactation_duration", "customer_id", "national_number"))
    unnamed = right.where(F.col("num").isNull())  # rows without a number pair with nothing
    right = right.where(F.col("num").isNotNull())
    # row ids numbered inside each animal over all columns: the same on every recomputation,
    # and identical rows are interchangeable, so no stored copy is needed
    left = left.withColumn("lid", F.row_number().over(Window.partitionBy("num").orderBy(*[c for c in left.columns if c != "num"])))
    right = right.withColumn("rid", F.row_number().over(Window.partitionBy("num").orderBy(*[c for c in right.columns if c != "num"])))
    left = left.select("num", "rebuilt_start", "rebuilt_cycle", F.col("lid").cast("long").alias("lid"))
    right = right.select("num", "second_start", "second_lactation_number", F.col("rid").cast("long").alias("rid"))
    # band join on (number, start bucket): a right row is offered to its own and both
    # neighbouring buckets of ``window_days`` days, so every pair within the window meets
    # exactly once and rows of one number far apart in time are never paired up
    width = window_days + 1
    lb = left.withColumn("_bk", F.floor(F.datediff("rebuilt_start", F.lit("1970-01-01")) / width))
    rb = right.withColumn("_bk", F.explode(F.array(*[F.floor(F.datediff("second_start", F.lit("1970-01-01")) / width) + k
                                                     for k in (-1, 0, 1)])))
    cand = (lb.alias("l").join(rb.alias("r"), (F.col("l.num") == F.col("r.num")) & (F.col("l._bk") == F.col("r._bk")))
            .where(F.abs(F.datediff("r.second_start", "l.rebuilt_start")) <= window_days)
            .select(F.col("l.num").alias("num"), "lid", "rid",
                    F.abs(F.datediff("r.second_start", "l.rebuilt_start")).alias("d"), "second_start", "rebuilt_start"))
    pairs = greedy_one_to_one(cand, "num", "lid", "rid", ["d", "second_start", "rebuilt_start", "lid", "rid"])
    both = (pairs.join(left, ["num", "lid"]).join(right, ["num", "rid"])
            .select("num", "rebuilt_start", "second_start", "rebuilt_cycle", "second_lactation_number",
                    F.lit("both").alias("status")))
    only_l = left.join(pairs.select("num", "lid"), ["num", "lid"], "left_anti").select(
        "num", "rebuilt_start", F.lit(None).cast("date").alias("second_start"), "rebuilt_cycle",
        F.lit(None).cast("int").alias("second_lactation_number"), F.lit("only_rebuilt").alias("status"))
    only_r = right.join(pairs.select("num", "rid"), ["num", "rid"], "left_anti").select(
        "num", F.lit(None).cast("date").alias("rebuilt_start"), "second_start", F.lit(None).cast("long").alias("rebuilt_cycle"),
        "second_lactation_number", F.lit("only_second").alias("status"))
    only_r = only_r.unionByName(unnamed.select(clean_id("national_number").alias("num"), F.lit(None).cast("date").alias("rebuilt_start"), "second_start",
                                               F.lit(None).cast("long").alias("rebuilt_cycle"), "second_lactation_number", F.lit("only_second").alias("status")))
    out = both.unionByName(only_l).unionByName(only_r)
    diff = F.when(F.col("status") == "both", F.datediff("second_start", "rebuilt_start"))
    return out.select(F.col("num").alias("national_number"), "rebuilt_start", "second_start", "rebuilt_cycle",
                      "second_lactation_number", "status", diff.alias("start_diff_days"),
                      F.coalesce((F.col("status") == "both") & (F.abs(diff) > shift_days), F.lit(False)).alias("shifted"))


def write_reconciliation(t: FarmTables, reconciliation: DataFrame, out_dir: str) -> dict[str, str]:
    """Replace the per-animal cycle counts of both systems and the mismatch listing (rows
    not paired, or paired with starts more than the shift tolerance apart) below ``out_dir``."""
    base = out_dir.rstrip("/")
    paths = {"lactation_counts": f"{base}/lactation_counts", "lactation_mismatches": f"{base}/lactation_mismatches"}
    lactation_start_agreement(t).write.mode("overwrite").parquet(paths["lactation_counts"])
    (reconciliation.where((F.col("status") != "both") | F.col("shifted"))
     .write.mode("overwrite").parquet(paths["lactation_mismatches"]))
    return paths


def missing_data_audit(t: FarmTables, match_days: int = 30) -> DataFrame:
    """Per herd-register activity flag: lactations missing a dry-off date, milk in the 30
    days after calving, a birthday or any AI record."""
    lac = t.lactation.where(F.col("LacNumber") > 0).select("LacId", "LacAniId", "LacCalvingDate", "LacDryOffDate")
    ani = t.animal.select(F.col("AniId").alias("_aid"), "AniActive", "AniBirthday")
    base = lac.join(ani, F.col("LacAniId") == F.col("_aid"), "left")
    milk_days = (t.milk_day.where(F.col("MdpAniId").isNotNull())
                 .select(F.col("MdpAniId").alias("LacAniId"), "MdpProductionDate").distinct())
    with_milk = asof_forward(base.where(F.col("LacCalvingDate").isNotNull()), milk_days, "LacAniId", "LacCalvingDate",
                             "MdpProductionDate", carry=[], tolerance=match_days)
    has_milk = with_milk.where(F.col("m_MdpProductionDate").isNotNull()).select(F.col("LacId").alias("_ml"))
    ai = t.insemination.where(F.col("InsLacId").isNotNull()).select(F.col("InsLacId").alias("_al")).distinct()
    j = (base.join(has_milk, F.col("LacId") == F.col("_ml"), "left")
             .join(ai, F.col("LacId") == F.col("_al"), "left"))
    return j.groupBy("AniActive").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("LacDryOffDate").isNull()).alias("no_dry_off"),
        F.count_if(F.col("_ml").isNull()).alias("no_milk"), F.count_if(F.col("AniBirthday").isNull()).alias("no_birthday"),
        F.count_if(F.col("_al").isNull()).alias("no_ai"))


def approx_yield_quantiles(milk_day: DataFrame, probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate daily-yield percentiles per farm (rank error about n/accuracy) with the
    exact row count; one mergeable sketch per farm, so a large farm costs no more than a sum."""
    agg = milk_day.groupBy("customer_id").agg(
        F.percentile_approx("MdpDayProduction", list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    z = F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value")))
    return agg.select("customer_id", "n", z.alias("z")).select(
        "customer_id", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def yield_histogram(milk_day: DataFrame, width: float = 2.0) -> DataFrame:
    """Daily milk production in ``width`` kg bins."""
    return histogram(milk_day, "MdpDayProduction", width)


def missing_value_profile(df: DataFrame) -> DataFrame:
    return missing_profile(df)


def schema_of(df: DataFrame) -> DataFrame:
    return schema_report(df)


# Reference SQL (DuckDB).
CALVINGS_WITHOUT_MILK_SQL = """
WITH c AS (SELECT DISTINCT LacAniId, LacNumber, LacCalvingDate FROM lactation
           WHERE LacNumber > 0 AND LacCalvingDate > DATE '2016-10-31'),
h AS (SELECT * FROM (SELECT replace(animal, ' ', '') AS num, exit_code, exit_date,
                            row_number() OVER (PARTITION BY replace(animal, ' ', '')
                                               ORDER BY date DESC NULLS LAST, exit_date DESC NULLS LAST, exit_code ASC NULLS LAST) AS rn
                     FROM animals_history) WHERE rn = 1)
SELECT c.LacAniId, c.LacNumber, c.LacCalvingDate, nullif(replace(trim(a.AniLifeNumber), ' ', ''), '') AS AniLifeNumber,
       CAST(0 AS BIGINT) AS milk_count, h.exit_code, h.exit_date
FROM c LEFT JOIN animal a ON a.AniId = c.LacAniId
LEFT JOIN h ON h.num = nullif(replace(trim(a.AniLifeNumber), ' ', ''), '')
WHERE NOT EXISTS (SELECT 1 FROM milk_day m WHERE m.MdpAniId = c.LacAniId AND m.MdpProductionDate >= c.LacCalvingDate)
"""

MONTHLY_MILK_PER_ANIMAL_SQL = """
SELECT MdpAniId, last_day(MdpProductionDate) AS month_end, sum(MdpDayProduction) AS milk_kg,
       sum(MdpDayProduction) / 1.03 AS milk_l, count(DISTINCT MdpProductionDate) AS n_days, count(*) AS n_rows
FROM milk_day WHERE MdpAniId IS NOT NULL GROUP BY 1, 2
"""

MILK_REVENUE_BY_MONTH_SQL = """
WITH gl AS (SELECT DISTINCT * FROM gl_entries WHERE gl_account_number = '706100'),
g AS (SELECT *, last_day(date) AS month_end, max(date) OVER (PARTITION BY customer_id, last_day(date)) AS last_date FROM gl),
r AS (SELECT customer_id, month_end, max(date) AS last_invoice_date, sum(credit - debit) AS revenue, sum(quantity) AS invoiced_qty
      FROM g WHERE date = last_date GROUP BY 1, 2),
m AS (SELECT customer_id, last_day(MdpProductionDate) AS month_end, sum(MdpDayProduction / 1.03) AS milk_l FROM milk_day GROUP BY 1, 2)
SELECT r.customer_id, r.month_end, r.last_invoice_date, r.revenue, r.invoiced_qty, m.milk_l, r.revenue / nullif(m.milk_l, 0) AS price_per_l
FROM r LEFT JOIN m ON m.customer_id = r.customer_id AND m.month_end = r.month_end
"""

MISSING_DATA_AUDIT_SQL = """
WITH b AS (SELECT l.LacId, l.LacAniId, l.LacCalvingDate, l.LacDryOffDate, a.AniActive, a.AniBirthday
           FROM lactation l LEFT JOIN animal a ON a.AniId = l.LacAniId WHERE l.LacNumber > 0)
SELECT AniActive, count(*) AS n, count(*) FILTER (WHERE LacDryOffDate IS NULL) AS no_dry_off,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM milk_day m WHERE m.MdpAniId = b.LacAniId
                        AND m.MdpProductionDate BETWEEN b.LacCalvingDate AND b.LacCalvingDate + 30)) AS no_milk,
       count(*) FILTER (WHERE AniBirthday IS NULL) AS no_birthday,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM insemination i WHERE i.InsLacId = b.LacId)) AS no_ai
FROM b GROUP BY AniActive
"""

LACTATION_START_AGREEMENT_SQL = "WITH " + CYCLE_SUMMARY_CTES + """,
l AS (SELECT nullif(replace(trim(AniLifeNumber), ' ', ''), '') AS num, count(*) AS n_rebuilt FROM lcsn GROUP BY 1),
r AS (SELECT nullif(replace(national_number, ' ', ''), '') AS num, count(*) AS n_second
      FROM (SELECT DISTINCT * FROM second_system_lactations WHERE lactation_start_date > DATE '2016-10-31') GROUP BY 1)
SELECT coalesce(l.num, r.num) AS national_number, coalesce(n_rebuilt, 0) AS n_rebuilt, coalesce(n_second, 0) AS n_second,
       coalesce(n_second, 0) - coalesce(n_rebuilt, 0) AS diff
FROM (SELECT * FROM l WHERE num IS NOT NULL) l FULL JOIN (SELECT * FROM r WHERE num IS NOT NULL) r ON l.num = r.num
"""

YIELD_HISTOGRAM_SQL = """
SELECT CAST(floor(MdpDayProduction / 2) * 2 AS DOUBLE) AS bin_start, count(*) AS n FROM milk_day
WHERE MdpDayProduction IS NOT NULL GROUP BY 1
"""
