"""Exact ranks and quantiles without a single-task global sort.

Rows are first collapsed to (group, value, count) with a partial aggregation (a value
repeated by a third of all rows is one row here). The distinct values are then cut into
value buckets at approximate quantile points; running sums inside each bucket plus a
prefix over the small (group, bucket) total table give, for every distinct value, the
number of rows below it. Ranks, tie counts and interpolated quantiles all follow from
that table, so every step is a grouped or bucket-partitioned job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES_PER_BUCKET = 2_000_000  # distinct (group, value) rows numbered inside one bucket


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group); the key
    columns are kept once, from the left side."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key column")
    lt = left.alias("_jl")
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys], *[c for c in right.columns if c not in keys]).alias("_jr")
    cond = [F.col(f"_jl.`{k}`").eqNullSafe(F.col(f"_jr.`_r_{k}`")) for k in keys]
    return lt.join(r, cond, how).drop(*["_r_" + k for k in keys])


def bucketize(df: DataFrame, value: str, splits: Sequence[float], out: str) -> DataFrame:
    """Bucket index (0..len(splits)) of ``value`` by binary search over sorted split points;
    equal values always share a bucket and buckets follow the value order."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer
    tmp = "_bucketize_in"
    cuts = [float("-inf"), *sorted(set(float(x) for x in splits)), float("inf")]
    d = df.withColumn(tmp, F.col(value).cast("double"))
    b = Bucketizer(splits=cuts, inputCol=tmp, outputCol=out + "_d", handleInvalid="keep").transform(d)
    return b.withColumn(out, F.col(out + "_d").cast("int")).drop(tmp, out + "_d")


def split_points(df: DataFrame, value: str, n_buckets: int) -> list[float]:
    """Values that cut ``df`` into ``n_buckets`` parts of about equal size (none for one part)."""
    if n_buckets < 2:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(F.percentile_approx(F.col(value).cast("double"), probs, max(10_000, 10 * n_buckets)).alias("s")).first()
    return sorted(set(row["s"] or []))


def value_rank_table(df: DataFrame, value: str, by: Sequence[str] = (),
                     n_buckets: int | None = None) -> DataFrame:
    """(by..., value, cnt, cum_before, n): rows per distinct non-null value, rows of the
    same group with a smaller value, and the group's row count."""
    by = list(by)
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    if n_buckets is None:
        # enough buckets that one bucket's distinct values fit comfortably in one task
        n_buckets = max(1, -(-vc.count() // VALUES_PER_BUCKET))
    vc = bucketize(vc, value, split_points(vc, value, n_buckets), "_bucket")
    w_in = (Window.partitionBy(*by, "_bucket").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    vc = vc.withColumn("_cum_in", F.sum("cnt").over(w_in) - F.col("cnt"))
    bt = vc.groupBy(*by, "_bucket").agg(F.sum("cnt").alias("_bcnt"))
    w_b = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*by)
    bt = (bt.withColumn("_before", F.sum("_bcnt").over(w_b) - F.col("_bcnt"))
            .withColumn("n", F.sum("_bcnt").over(w_all)))
    out = join_null_safe(vc, bt, [*by, "_bucket"])
    return out.select(*by, value, "cnt", (F.col("_before") + F.col("_cum_in")).alias("cum_before"), "n")


def average_ranks(df: DataFrame, value: str, out: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Attach the average rank (ties share the mean of their positions) of ``value``
    within ``by`` groups; NULL values get a NULL rank."""
    rt = value_rank_table(df, value, by).select(
        *by, value, (F.col("cum_before") + (F.col("cnt") + 1) / 2.0).alias(out))
    return join_null_safe(df, rt, [*by, value], "left")


def tie_term(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, ties) with ties = sum over tie groups of t^3 - t."""
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).cast("double").alias("t"))
    return vc.groupBy(*by).agg(F.sum("t").cast("long").alias("n"),
                               F.sum(F.pow("t", 3) - F.col("t")).alias("ties"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    out_prob: str = "p", out_value: str = "q") -> DataFrame:
    """Linear-interpolation quantiles between order statistics (the default sample quantile
    of most statistics packages): position h = (n-1)p + 1, value x[floor h] +
    (h - floor h)(x[ceil h] - x[floor h]). One row per group and probability."""
    by = list(by)
    rt = value_rank_table(df, value, by)
    ps = F.explode(F.array(*[F.lit(float(p)) for p in probs]))
    groups = rt.select(*by, "n").distinct().select(*by, "n", ps.alias(out_prob))
    groups = groups.withColumn("_h", (F.col("n") - 1) * F.col(out_prob) + 1)
    pos = groups.select(*by, out_prob, "_h",
                        F.explode(F.array(F.floor("_h").cast("long"), F.ceil("_h").cast("long"))).alias("_k")).distinct()
    inside = (F.col("_a.cum_before") < F.col("_b._k")) & (F.col("_b._k") <= F.col("_a.cum_before") + F.col("_a.cnt"))
    a = rt.alias("_a")
    if by:
        b = pos.select(*[F.col(c).alias("_p_" + c) for c in by], out_prob, "_h", "_k").alias("_b")
        cond = [F.col(f"_a.`{c}`").eqNullSafe(F.col(f"_b.`_p_{c}`")) for c in by] + [inside]
        hit = a.join(b, cond).select(*[F.col(f"_a.`{c}`").alias(c) for c in by], F.col(f"_a.`{value}`").alias(value),
                                     out_prob, "_h", "_k")
    else:
        # the position table holds two rows per probability: a proven bound, so broadcast it
        b = F.broadcast(pos).alias("_b")
        hit = a.join(b, inside).select(F.col(f"_a.`{value}`").alias(value), out_prob, "_h", "_k")
    piv = hit.groupBy(*by, out_prob, "_h").agg(
        F.min_by(F.col(value).cast("double"), F.col("_k")).alias("_lo"),
        F.max_by(F.col(value).cast("double"), F.col("_k")).alias("_hi"))
    return piv.select(*by, out_prob,
                      (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias(out_value))


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles as one row per group with one column per name in ``probs``."""
    q = exact_quantiles(df, value, list(probs.values()), by)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name) for name, p in probs.items()]
    return q.groupBy(*by).agg(*aggs)


def running_sums(df: DataFrame, sums: dict[str, str], order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Running totals under ``order`` within ``by`` groups, each row included; ``sums`` maps new
    columns to the columns they add up.

    The rows are cut into consecutive ranges of the whole order. Each range is summed by itself and
    starts from the totals of the ranges before it, so neither a large group nor a value that many
    rows share has to fit into one task."""
    from herdspark.operators.persist import materialize
    by, order = list(by), list(order)
    # the last key splits a value that many rows share; they may come in any order
    ranges = materialize(df.withColumn("_any", F.rand(0)).repartitionByRange(*by, *order, "_any").withColumn("_range", F.spark_partition_id()).drop("_any"))
    inside = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    totals = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                            for name in sums])
    summed = ranges.withColumns({name: F.sum(c).over(inside) for name, c in sums.items()})
    out = join_null_safe(summed, totals, [*by, "_range"])
    return (out.withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in sums})
               .drop("_range", *[f"_before_{name}" for name in sums]))


def global_row_number(df: DataFrame, order: Sequence[str], out: str, by: Sequence[str] = ()) -> DataFrame:
    """1-based position of each row under ``order`` within ``by`` groups; rows whose first order
    column is NULL are left out."""
    rows = df.where(F.col(order[0]).isNotNull()).withColumn("_one", F.lit(1))
    return running_sums(rows, {out: "_one"}, order, by).drop("_one")
