"""Statistical tests as Spark jobs.

Each test reduces its input with grouped aggregations to sufficient statistics (counts,
sums, variances, rank sums) -- a handful of rows -- and attaches tail probabilities with a
vectorised pandas function on those rows. Ranks come from the bucketed exact rank table,
so no step sorts all values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from herdspark.functions import distributions as D
from herdspark.operators.joins import attach_row
from herdspark.operators.persist import materialize
from herdspark.operators.ranks import (bucketize, exact_quantiles, join_null_safe, split_points, tie_term,
                                       value_rank_table)
from herdspark.session import ship_package


@pandas_udf(DoubleType())
def chi2_sf_col(x: pd.Series, k: pd.Series) -> pd.Series:
    return D.vectorized(D.chi2_sf)(x, k)


@pandas_udf(DoubleType())
def t_sf2_col(t: pd.Series, df: pd.Series) -> pd.Series:
    return D.vectorized(D.t_sf2)(t, df)


@pandas_udf(DoubleType())
def f_sf_col(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return D.vectorized(D.f_sf)(f, d1, d2)


@pandas_udf(DoubleType())
def norm_sf2_col(z: pd.Series) -> pd.Series:
    return D.vectorized(lambda v: 2.0 * D.norm_sf(abs(v)))(z)


@pandas_udf(DoubleType())
def ptukey_sf_col(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return D.vectorized(lambda a, b, c: D.ptukey_sf(a, int(b), c))(q, k, df)


@pandas_udf(DoubleType())
def qtukey_col(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    return D.vectorized(lambda a, b, c: D.qtukey(a, int(b), c))(p, k, df)


@pandas_udf(DoubleType())
def norm_ppf_col(p: pd.Series) -> pd.Series:
    return D.vectorized(D.norm_ppf)(p)


def _prep(df: DataFrame) -> None:
    ship_package(df.sparkSession)


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """(group, n, mean, var) per group, non-null values only."""
    v = F.col(value).cast("double")
    return (df.where(F.col(value).isNotNull()).groupBy(group)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")))


def two_sample_t(df: DataFrame, value: str, group: Column, equal_var: bool, labels=("a", "b")) -> DataFrame:
    """Two-sample t test of ``value`` between group==True (first) and group==False (second).
    Welch when ``equal_var`` is false, pooled otherwise; statistics NULL when a group has
    fewer than 2 values."""
    _prep(df)
    a, b = labels
    v = F.col(value).cast("double")
    g = df.where(F.col(value).isNotNull() & group.isNotNull()).select(v.alias("v"), group.alias("g"))
    s = g.agg(*[x for flag, tag in ((True, a), (False, b)) for x in (
        F.count_if(F.col("g") == flag).alias(f"n_{tag}"),
        F.avg(F.when(F.col("g") == flag, F.col("v"))).alias(f"mean_{tag}"),
        F.var_samp(F.when(F.col("g") == flag, F.col("v"))).alias(f"var_{tag}"))])
    na, nb, ma, mb, va, vb = (F.col(f"n_{a}"), F.col(f"n_{b}"), F.col(f"mean_{a}"), F.col(f"mean_{b}"),
                              F.col(f"var_{a}"), F.col(f"var_{b}"))
    ok = (na >= 2) & (nb >= 2)
    if equal_var:
        dfree = na + nb - 2
        sp2 = F.try_divide((na - 1) * va + (nb - 1) * vb, dfree)
        t = F.try_divide(ma - mb, F.sqrt(sp2 * (F.try_divide(F.lit(1.0), na) + F.try_divide(F.lit(1.0), nb))))
        dfe = dfree.cast("double")
    else:
        part_a, part_b = F.try_divide(va, na), F.try_divide(vb, nb)
        se2 = part_a + part_b
        t = F.try_divide(ma - mb, F.sqrt(se2))
        dfe = F.try_divide(se2 * se2, F.try_divide(F.pow(part_a, 2), na - 1) + F.try_divide(F.pow(part_b, 2), nb - 1))
    s = s.withColumn("t", F.when(ok, t)).withColumn("df", F.when(ok, dfe))
    s = s.withColumn("p_value", t_sf2_col("t", "df"))
    return s.select(na.alias(f"n_{a}"), nb.alias(f"n_{b}"), F.when(na > 0, ma).alias(f"mean_{a}"),
                    F.when(nb > 0, mb).alias(f"mean_{b}"), "t", "df", "p_value")


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """k, N, between/within sums of squares, F, p, eta squared and Cohen's f."""
    _prep(df)
    m = group_moments(df.where(F.col(group).isNotNull()), value, group)
    tot = m.agg(F.count(F.lit(1)).alias("_k"), F.sum("n").alias("_N"),
                F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("_gm"))
    j = attach_row(m, tot)
    s = j.groupBy("_k", "_N").agg(F.sum(F.col("n") * F.pow(F.col("mean") - F.col("_gm"), 2)).alias("ss_between"),
                                  F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ss_within"))
    df1, df2 = F.col("_k") - 1, F.col("_N") - F.col("_k")
    f = F.try_divide(F.try_divide(F.col("ss_between"), df1), F.try_divide(F.col("ss_within"), df2))
    eta = F.try_divide(F.col("ss_between"), F.col("ss_between") + F.col("ss_within"))
    s = s.select(F.col("_k").cast("long").alias("k"), F.col("_N").cast("long").alias("n"), "ss_between", "ss_within",
                 f.alias("f"), df1.cast("double").alias("_d1"), df2.cast("double").alias("_d2"), eta.alias("eta_sq"))
    s = s.withColumn("p_value", f_sf_col("f", "_d1", "_d2"))
    return s.select("k", "n", "ss_between", "ss_within", "f", "p_value", "eta_sq",
                    F.sqrt(F.try_divide(F.col("eta_sq"), 1 - F.col("eta_sq"))).alias("cohens_f"))


def levene_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test: ANOVA of |x - group median|."""
    d = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    med = exact_quantiles(d, "_v", [0.5], [group]).select(group, F.col("q").alias("_med"))
    z = d.join(med, group).select(group, F.abs(F.col("_v") - F.col("_med")).alias("_z"))
    a = one_way_anova(z, "_z", group)
    return a.select("f", (F.col("k") - 1).alias("df1"), (F.col("n") - F.col("k")).alias("df2"), "p_value")


def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis H with tie correction, df = k-1, chi-square p-value."""
    _prep(df)
    d = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    rs = rank_sums(d, "_v", group)
    ties = tie_term(d, "_v")
    s = rs.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"), F.sum(F.pow("rank_sum", 2) / F.col("n")).alias("r2"))
    s = attach_row(s, ties.select("ties"))
    n = F.col("N").cast("double")
    h = F.try_divide(F.try_divide(F.lit(12.0), n * (n + 1)) * F.col("r2") - 3 * (n + 1), 1 - F.try_divide(F.col("ties"), F.pow(n, 3) - n))
    s = s.select(h.alias("h"), (F.col("k") - 1).cast("long").alias("df"))
    return s.withColumn("p_value", chi2_sf_col("h", F.col("df").cast("double")))


def rank_sums(d: DataFrame, value: str, group: str) -> DataFrame:
    """(group, n, rank_sum) with average ranks over all values (ties share their mean rank)."""
    rt = value_rank_table(d, value).select(value, (F.col("cum_before") + (F.col("cnt") + 1) / 2.0).alias("_r"))
    vc = d.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    return vc.join(rt, value).groupBy(group).agg(F.sum("_c").alias("n"), F.sum(F.col("_c") * F.col("_r")).alias("rank_sum"))


def bh_adjust(df: DataFrame, p: str, out: str) -> DataFrame:
    """Benjamini-Hochberg step-up adjusted p-values over all rows with a p-value; the others stay NULL (a small result table:
    one row per comparison, so a single-partition window is bounded)."""
    m = Window.partitionBy(F.lit(1))
    w_rank = Window.partitionBy(F.lit(1)).orderBy(F.col(p).desc_nulls_last())
    w_cum = w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_m", F.count(p).over(m)).withColumn("_i", F.count(p).over(m) - F.row_number().over(w_rank) + 1)
    d = d.withColumn(out, F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min(F.try_divide(F.col(p) * F.col("_m"), F.col("_i"))).over(w_cum))))
    return d.drop("_m", "_i")


def dunn_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """Dunn's pairwise rank comparisons with Bonferroni and BH adjustments."""
    _prep(df)
    d = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    rs = rank_sums(d, "_v", group).withColumn("mr", F.col("rank_sum") / F.col("n"))
    ties = tie_term(d, "_v").select(F.col("n").alias("N"), "ties")
    g1 = rs.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mr").alias("mr1"))
    g2 = rs.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mr").alias("mr2"))
    # one row per pair of groups: k groups give k(k-1)/2 rows
    pairs = attach_row(g1.join(g2, F.col("group1") < F.col("group2")), ties)
    n = F.col("N").cast("double")
    var = (n * (n + 1) / 12.0 - F.try_divide(F.col("ties"), 12.0 * (n - 1))) * (1.0 / F.col("n1") + 1.0 / F.col("n2"))
    z = F.try_divide(F.col("mr1") - F.col("mr2"), F.sqrt(var))
    p = pairs.select("group1", "group2", z.alias("z")).withColumn("p", norm_sf2_col("z"))
    w = Window.partitionBy(F.lit(1))
    p = p.withColumn("p_bonf", F.least(F.lit(1.0), F.col("p") * F.count(F.lit(1)).over(w)))
    return bh_adjust(p, "p", "p_bh").select("group1", "group2", "z", "p", "p_bonf", "p_bh")


def tukey_hsd(df: DataFrame, value: str, group: str, conf: float = 0.95) -> DataFrame:
    """Tukey HSD pairwise comparisons: diff = mean2 - mean1, interval and adjusted p from the
    studentized range with k groups and N-k degrees of freedom (Tukey-Kramer for unequal n)."""
    _prep(df)
    m = group_moments(df.where(F.col(group).isNotNull()), value, group)
    tot = m.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                F.sum(F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))).alias("ssw"))
    tot = tot.withColumn("mse", F.try_divide("ssw", F.col("N") - F.col("k"))).withColumn("dfw", (F.col("N") - F.col("k")).cast("double"))
    g1 = m.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    g2 = m.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    pairs = attach_row(g1.join(g2, F.col("group1") < F.col("group2")), tot)
    se = F.sqrt(F.col("mse") / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    pairs = pairs.withColumn("diff", F.col("m2") - F.col("m1")).withColumn("_se", se)
    pairs = pairs.withColumn("_q", F.try_divide(F.abs("diff"), F.col("_se")))
    pairs = pairs.withColumn("p_adj", ptukey_sf_col("_q", F.col("k").cast("double"), "dfw"))
    pairs = pairs.withColumn("_crit", qtukey_col(F.lit(conf), F.col("k").cast("double"), "dfw"))
    return pairs.select("group1", "group2", "diff", (F.col("diff") - F.col("_crit") * F.col("_se")).alias("lwr"),
                        (F.col("diff") + F.col("_crit") * F.col("_se")).alias("upr"), "p_adj")


def chi_square_table(counts: DataFrame, a: str, b: str, n: str = "n", full_grid: bool = True) -> DataFrame:
    """Expected counts and standardized residuals of a long-form contingency table.
    ``full_grid`` adds absent (a, b) combinations as zero cells."""
    rows = counts.groupBy(a).agg(F.sum(n).alias("_rt"))
    cols = counts.groupBy(b).agg(F.sum(n).alias("_ct"))
    total = counts.agg(F.sum(n).alias("_N"))
    if full_grid:
        # the result holds a cell for every pair of levels
        grid = rows.crossJoin(cols)
    else:
        grid = join_null_safe(join_null_safe(counts.select(a, b), rows, [a]), cols, [b])
    cells = attach_row(join_null_safe(grid, counts.select(a, b, n), [a, b], "left"), total)
    o = F.coalesce(F.col(n), F.lit(0)).cast("long")
    e = F.try_divide(F.col("_rt") * F.col("_ct"), F.col("_N"))
    cells = cells.select(a, b, o.alias("observed"), e.alias("expected"), "_rt", "_ct", "_N")
    std = F.try_divide(F.col("observed") - F.col("expected"), F.sqrt(
        F.col("expected") * (1 - F.try_divide("_rt", "_N")) * (1 - F.try_divide("_ct", "_N"))))
    return cells.withColumn("stdres", std)


def chi_square_independence(counts: DataFrame, a: str, b: str, n: str = "n") -> DataFrame:
    """Pearson chi-square (no continuity correction) of a long-form table: n, chi2, df, p."""
    _prep(counts)
    cells = chi_square_table(counts, a, b, n, full_grid=False)
    # an absent cell adds what is expected of it; together that is all that the present cells don't expect
    absent = F.max("_N") - F.sum("expected")
    s = cells.agg(F.sum("observed").alias("n"),
                  (F.sum(F.try_divide(F.pow(F.col("observed") - F.col("expected"), 2), F.col("expected"))) + absent).alias("chi2"),
                  ((F.count_distinct(a) - 1) * (F.count_distinct(b) - 1)).cast("long").alias("df"))
    return s.withColumn("p_value", chi2_sf_col("chi2", F.col("df").cast("double")))


def chi_square_gof(counts: DataFrame, n: str = "n") -> DataFrame:
    """Goodness of fit to equal cell probabilities over the given cells (zeros included)."""
    _prep(counts)
    s = counts.agg(F.sum(n).alias("n"), F.count(F.lit(1)).alias("_k"), F.sum(F.pow(F.col(n), 2)).alias("_s2"))
    chi = F.try_divide(F.col("_s2") * F.col("_k"), F.col("n")) - F.col("n")
    s = s.select(F.col("n").cast("long").alias("n"), chi.alias("chi2"), (F.col("_k") - 1).cast("long").alias("df"))
    return s.withColumn("p_value", chi2_sf_col("chi2", F.col("df").cast("double")))


def spearman_matrix(df: DataFrame, columns: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Spearman rho (Pearson correlation of average ranks) and t-based p-value for every
    ordered pair of distinct columns, over complete cases. ``key`` identifies rows."""
    _prep(df)
    cc = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)).select(*key, *columns)
    ranked = cc
    for c in columns:
        rt = value_rank_table(cc, c).select(c, (F.col("cum_before") + (F.col("cnt") + 1) / 2.0).alias(f"_r_{c}"))
        ranked = ranked.join(rt, c)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c1 in enumerate(columns):
        for c2 in columns[i + 1:]:
            aggs.append(F.corr(f"_r_{c1}", f"_r_{c2}").alias(f"{c1}|{c2}"))
    wide = ranked.agg(*aggs)
    pairs = [(c1, c2) for i, c1 in enumerate(columns) for c2 in columns[i + 1:]]
    stack = F.explode(F.array(*[F.struct(F.lit(x).alias("var1"), F.lit(y).alias("var2"), F.col(f"`{c1}|{c2}`").alias("rho"))
                                for c1, c2 in pairs for x, y in ((c1, c2), (c2, c1))]))
    long = wide.select("n", stack.alias("s")).select("s.var1", "s.var2", "n", "s.rho")
    t = F.col("rho") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.pow("rho", 2)))
    return long.withColumn("p_value", t_sf2_col(t, (F.col("n") - 2).cast("double")))


def wilson_interval(rate: Column, n: Column, z: float = 1.959963984540054) -> tuple[Column, Column]:
    """95% Wilson score interval of a proportion."""
    den = 1 + z * z / n
    centre = (rate + z * z / (2 * n)) / den
    half = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / den
    return centre - half, centre + half


def moments(df: DataFrame, value: str) -> DataFrame:
    """n, mean, population skewness and excess kurtosis of ``value`` (one row)."""
    v = F.col(value).cast("double")
    return df.where(v.isNotNull()).agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                       F.skewness(v).alias("skew"), (F.kurtosis(v)).alias("kurt"))



def confusion_metrics(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Confusion matrix of a boolean prediction against a boolean label (true = positive)
    with accuracy, sensitivity, specificity and Cohen's kappa; ratios NULL on a zero
    denominator."""
    p, y = F.col(prediction), F.col(label)
    c = df.where(p.isNotNull() & y.isNotNull()).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"), F.count_if(~p & y).alias("fn"))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    acc = F.try_divide(tp + tn, F.nullif(n, F.lit(0.0)))
    pe = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), F.nullif(n * n, F.lit(0.0)))
    kappa = F.try_divide(acc - pe, F.nullif(1 - pe, F.lit(0.0)))
    return c.select("tp", "fp", "tn", "fn", acc.alias("accuracy"),
                    F.try_divide(tp, F.nullif(tp + fn, F.lit(0.0))).alias("sensitivity"),
                    F.try_divide(tn, F.nullif(tn + fp, F.lit(0.0))).alias("specificity"), kappa.alias("kappa"))


TUPLES_PER_BUCKET = 200_000   # (score, time) tuples compared within one task


def larger_before(rank: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For every position, the summed weight of the earlier positions with a larger rank.

    Two ranks differ first at one binary digit: the larger has a one there and both agree in the
    digits above. So each digit needs one running sum over the positions grouped by the digits above."""
    out = np.zeros(len(rank), dtype=np.int64)
    for digit in range(int(rank.max(initial=0)).bit_length()):
        order = np.argsort(rank >> (digit + 1), kind="stable")
        above = (rank >> (digit + 1))[order]
        one = ((rank >> digit) & 1)[order]
        ones = weight[order] * one
        before = np.cumsum(ones) - ones
        out[order] += np.where(one == 0, before - before[np.searchsorted(above, above)], 0)
    return out


def _concordant_pairs(tuples: pd.DataFrame) -> pd.DataFrame:
    """Pairs of an event with a row of smaller score and later time, within one bucket."""
    tuples = tuples.sort_values(["s", "t"])
    _, rank = np.unique(tuples["t"].to_numpy(), return_inverse=True)
    pairs = larger_before(rank, tuples["n"].to_numpy()) * tuples["ne"].to_numpy()
    return pd.DataFrame({"pairs": [int(pairs.sum())]})


def concordance_index(df: DataFrame, time: str, event: str, score: str) -> DataFrame:
    """Harrell's concordance of ``score`` as a risk score: over pairs with time_i < time_j
    and an event at i, the share where score_i > score_j, tied scores counting one half.

    No pair is ever formed. Rows collapse to (score, time) counts; comparable and tied counts come
    from rank tables of the times. For the concordant count both score and time are cut into buckets.
    Two rows share a score bucket, or else a time bucket, or neither: the first two kinds are
    counted inside the buckets, the last from the table of bucket counts.
    """
    _prep(df)
    d = materialize(df.where(F.col(time).isNotNull() & F.col(event).isNotNull() & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.col(time).cast("double").alias("t"), F.col(event).alias("e")))
    agg = d.groupBy("s", "t").agg(F.count(F.lit(1)).alias("n"), F.count_if("e").alias("ne"))
    n_buckets = max(1, -(-agg.count() // TUPLES_PER_BUCKET))
    agg = bucketize(agg, "s", split_points(agg, "s", n_buckets), "sb")
    agg = materialize(bucketize(agg, "t", split_points(agg, "t", n_buckets), "tb"))
    later = (F.col("n") - F.col("cum_before") - F.col("cnt")).alias("_later")
    comparable = (agg.groupBy("t").agg(F.sum("ne").alias("ne")).join(value_rank_table(d, "t").select("t", later), "t")
                  .agg(F.coalesce(F.sum(F.col("ne") * F.col("_later")), F.lit(0)).alias("comparable")))
    tied = (agg.select("s", "t", "ne").join(value_rank_table(d, "t", ["s"]).select("s", "t", later), ["s", "t"])
            .agg(F.coalesce(F.sum(F.col("ne") * F.col("_later")), F.lit(0)).alias("tied")))

    same_score = agg.groupBy("sb").applyInPandas(_concordant_pairs, "pairs long")
    same_time = (agg.groupBy("tb", F.col("sb").alias("s"), "t").agg(F.sum("n").alias("n"), F.sum("ne").alias("ne"))
                 .groupBy("tb").applyInPandas(_concordant_pairs, "pairs long"))
    cells = agg.groupBy("sb", "tb").agg(F.sum("n").alias("n"), F.sum("ne").alias("ne"))
    grid = agg.select("sb").distinct().select("sb", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("tb"))
    later_buckets = Window.partitionBy("sb").orderBy(F.col("tb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    lower_buckets = Window.partitionBy("tb").orderBy("sb").rowsBetween(Window.unboundedPreceding, -1)
    neither = (grid.join(cells, ["sb", "tb"], "left").fillna(0, ["n", "ne"])
               .withColumn("_later", F.coalesce(F.sum("n").over(later_buckets), F.lit(0)))
               .withColumn("_both", F.coalesce(F.sum("_later").over(lower_buckets), F.lit(0)))
               .select((F.col("ne") * F.col("_both")).alias("pairs")))
    concordant = same_score.union(same_time).union(neither).agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("concordant"))
    out = attach_row(attach_row(comparable, tied), concordant)
    return out.select("comparable", "concordant", "tied",
                      F.try_divide(F.col("concordant") + F.col("tied") / 2.0, F.col("comparable").cast("double")).alias("c_index"))
