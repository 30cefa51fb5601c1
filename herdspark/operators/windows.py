"""Window-based operators. Each one partitions by an entity key (an animal, a farm),
so after one shuffle on that key all of them run partition-local."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_TASK = 250_000  # sorted several times over in one task, these take a few hundred MB


def _cols(xs: str | Sequence[str]) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs)


def deal_by_entity(df: DataFrame, by: str, rows: int) -> DataFrame:
    """Shuffle ``df`` (about ``rows`` rows) by entity for a sequence of windows. The number of partitions
    follows the rows, so the memory of a task stays the same however large the table is."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), by)


def next_known(column: str, by: Sequence[str], order: Sequence[str]) -> Column:
    """The first value of ``column`` that isn't NULL on the rows after each row. It looks ahead in the order
    that running windows go through, so the rows need no second sort in the opposite order."""
    return F.expr(f"lead({column}) IGNORE NULLS OVER (PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)})")


def last_known(column: str, by: Sequence[str], order: Sequence[str]) -> Column:
    """The last value of ``column`` that isn't NULL on the rows before each row."""
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(column, ignorenulls=True).over(earlier)


def sessionize_gap(df: DataFrame, by: str | Sequence[str], date_col: str, max_gap: int,
                   tie_break: str | None = None, prefix: str = "", distinct_dates: bool = False,
                   order: Sequence[str] = ()) -> DataFrame:
    """Split each entity's dated rows into sessions at gaps longer than ``max_gap`` days.

    Adds ``gap_days`` (days since the previous *distinct* date, NULL for the first; with
    ``distinct_dates`` the caller promises one row per entity and date, which takes one window less),
    ``new_cycle`` (first date, or a gap > max_gap) and ``cycle_no`` (1, 2, ...). Rows that
    share an entity and date get identical values. Running frames only, so the cost is
    linear in the rows of each entity.

    Distinct dates may stand among other rows of the entity that have none, in a common ``order``. Such a row
    begins no session and gets the number of the latest one.
    """
    keys = _cols(by)
    order = list(order) or [date_col, *([tie_break] if tie_break else [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    if distinct_dates:
        gap = F.datediff(F.col(date_col), last_known(date_col, keys, order)).cast("int")
        first_of_date = F.col(date_col).isNotNull()
    else:
        prev_row_date = F.lag(date_col).over(w)
        first_of_date = prev_row_date.isNull() | (prev_row_date != F.col(date_col))
        # previous distinct date: the latest earlier date (a range frame on the day number)
        day_num = F.datediff(F.col(date_col), F.lit("1970-01-01"))
        wr = Window.partitionBy(*keys).orderBy(day_num).rangeBetween(Window.unboundedPreceding, -1)
        gap = (day_num - F.max(day_num).over(wr)).cast("int")
    out = (df.withColumn(prefix + "gap_days", gap)
             .withColumn(prefix + "new_cycle", F.col(prefix + "gap_days").isNull() | (F.col(prefix + "gap_days") > max_gap))
             .withColumn("_flag", (F.col(prefix + "new_cycle") & first_of_date).cast("long")))
    wrun = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn(prefix + "cycle_no", F.sum("_flag").over(wrun)).drop("_flag")


def _sort_key(df: DataFrame, column: str, direction: str) -> list[Column]:
    """Components that order ``column`` ascending under min(): NULLs last, ``desc`` by
    negating the value (numbers, dates and timestamps)."""
    c = F.col(column)
    if direction == "asc":
        return [c.isNull(), c]
    if direction != "desc":
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    dtype = dict(df.dtypes)[column]
    if dtype == "date":
        neg = -F.datediff(c, F.lit("1970-01-01"))
    elif dtype.startswith("timestamp"):
        neg = -F.unix_micros(c.cast("timestamp"))
    elif dtype in ("string", "binary", "boolean") or dtype.startswith(("array", "struct", "map")):
        raise ValueError(f"descending order on {dtype} column {column!r} is not supported")
    else:
        neg = -c
    return [c.isNull(), neg]


def spread_nulls(key: str) -> Column:
    """A window partition key equal to ``key`` where it is set and unique per row where it
    is NULL: rows without a key are not one entity, so they must not pile up as one
    partition (a missing key may be common) -- each becomes a group of its own."""
    return F.coalesce(F.col(key).cast("string"),
                      F.concat(F.lit("\u0000"), F.spark_partition_id().cast("string"), F.lit(":"),
                               F.monotonically_increasing_id().cast("string")))


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep one row per key: the first row under ``order``, a list of (column, 'asc' or
    'desc') with NULLs last; rows equal in the order are told apart by their other columns,
    so the choice is deterministic.

    Planned as a grouped min over (order key, row) structs, so each key is reduced map-side
    before the shuffle: a key holding a large share of the rows costs one row per task,
    never a whole group sorted in one task.
    """
    keys = _cols(key)
    rest = [c for c in df.columns if c not in keys]
    sort_parts = [p for column, direction in order for p in _sort_key(df, column, direction)]
    best = F.min(F.struct(F.struct(*[p.alias(f"_k{i}") for i, p in enumerate(sort_parts)]).alias("_k"),
                          F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_r")))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col("_best._r").getField(c).alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """Alias of ``latest_per_key`` for ascending orders (earliest row per key)."""
    return latest_per_key(df, key, order)


def rows_at_group_max(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group (ties kept; a NULL key is a
    group of its own).

    The maxima come from a grouped aggregate (reduced map-side, one row per group) joined
    back on the group key, so no group is ever gathered and sorted in one task."""
    from herdspark.operators.ranks import join_null_safe
    keys = _cols(key)
    top = df.groupBy(*keys).agg(F.max(value).alias("_top"))
    return join_null_safe(df, top, keys).where(F.col(value) == F.col("_top")).drop("_top")


def asof_forward(left: DataFrame, right: DataFrame, by: str, left_on: str, right_on: str,
                 carry: Sequence[str], tolerance: int | None = None, inclusive: bool = True,
                 prefix: str = "m_") -> DataFrame:
    """For every left row, the earliest right row of the same ``by`` value dated on/after it.

    Implemented as a union of both sides followed by one running window per entity in
    descending date order, so no range join is planned and the cost is linear in the
    rows of each entity. Adds ``<prefix><right_on>`` and ``<prefix><c>`` for each carried
    right column; rows with no match within ``tolerance`` days get NULLs.
    """
    lcols = left.columns
    rkeep = [right_on] + [c for c in carry if c != right_on]
    r = right.select(F.col(by).alias("_by"), F.col(right_on).alias("_d"), F.lit(1).alias("_kind"),
                     F.struct(*[F.col(c).alias(c) for c in rkeep]).alias("_r"))
    l_ = left.select(F.col(by).alias("_by"), F.col(left_on).alias("_d"), F.lit(0).alias("_kind"),
                     F.struct(*[F.col(c) for c in lcols]).alias("_l"))
    both = l_.unionByName(r, allowMissingColumns=True)
    # descending date; at equal dates the right row comes first so it is seen by the left row
    kind_order = F.col("_kind").desc() if inclusive else F.col("_kind").asc()
    w = (Window.partitionBy("_by").orderBy(F.col("_d").desc(), kind_order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = F.min(F.when(F.col("_kind") == 1, F.col("_r"))).over(w)
    out = both.withColumn("_n", nxt).where(F.col("_kind") == 0)
    match_date = F.col("_n").getField(right_on)
    ok = match_date.isNotNull()
    if tolerance is not None:
        ok = ok & (F.datediff(match_date, F.col("_d")) <= tolerance)
    sel = [F.col("_l").getField(c).alias(c) for c in lcols]
    sel += [F.when(ok, F.col("_n").getField(c)).alias(prefix + c) for c in rkeep]
    return out.select(*sel)


def events_in_intervals(events: DataFrame, intervals: DataFrame, by: str, event_date: str, start: str, end: str,
                        carry: Sequence[str], prefix: str = "i_") -> DataFrame:
    """Attach to every event the interval of the same ``by`` value that contains its date
    (start <= date <= end), for intervals that do not overlap within an entity.

    Events and interval starts are put in one stream per entity; a running "last interval
    started" carries each interval forward to the events after its start, and the end is
    checked on the event. No range join is planned and the cost is linear in the rows of an
    entity. Adds ``<prefix><c>`` for ``start``, ``end`` and each carried column (NULL when no
    interval contains the event).
    """
    keep = [start, end] + [c for c in carry if c not in (start, end)]
    ev = events.select(F.col(by).alias("_by"), F.col(event_date).alias("_d"), F.lit(1).alias("_kind"),
                       F.struct(*[F.col(c) for c in events.columns]).alias("_e"))
    iv = intervals.where(F.col(by).isNotNull() & F.col(start).isNotNull()).select(
        F.col(by).alias("_by"), F.col(start).alias("_d"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c).alias(c) for c in keep]).alias("_i"))
    both = ev.unionByName(iv, allowMissingColumns=True)
    w = (Window.partitionBy("_by").orderBy(F.col("_d").asc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = both.withColumn("_cur", F.last("_i", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    inside = F.col("_cur").isNotNull() & F.col("_d").isNotNull() & (F.col("_d") <= F.col("_cur").getField(end))
    sel = [F.col("_e").getField(c).alias(c) for c in events.columns]
    sel += [F.when(inside, F.col("_cur").getField(c)).alias(prefix + c) for c in keep]
    return out.select(*sel)


def ntile_nonnull(df: DataFrame, value: str, n: int, out: str, tie_break: Sequence[str] = (),
                  by: Sequence[str] = ()) -> DataFrame:
    """Equal-count buckets 1..n of ``value`` (ascending), NULL values left unranked.

    Uses the distributed exact rank (``global_row_number``) so no single task sorts all rows.
    """
    from herdspark.operators.ranks import global_row_number

    nonnull = df.where(F.col(value).isNotNull())
    ranked = global_row_number(nonnull, [value, *tie_break], "_rn", by=by)
    cnt = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_cnt")) if by else None
    if cnt is not None:
        ranked = ranked.join(cnt, list(by))
    else:
        total = nonnull.count()
        ranked = ranked.withColumn("_cnt", F.lit(total))
    # Spark/SQL ntile: the first (cnt % n) buckets hold one extra row
    q = F.floor(F.col("_cnt") / n)
    r = F.col("_cnt") % n
    rn0 = F.col("_rn") - 1
    big = (q + 1) * r
    bucket = F.when(rn0 < big, F.floor(rn0 / (q + 1)) + 1).otherwise(F.floor((rn0 - big) / F.greatest(q, F.lit(1))) + r + 1)
    ranked = ranked.withColumn(out, bucket.cast("int")).drop("_rn", "_cnt")
    nulls = df.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("int"))
    return ranked.unionByName(nulls)
