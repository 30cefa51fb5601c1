"""Join-shaped operators. Sides are never broadcast by hint unless their size is fixed by
construction; otherwise Spark's adaptive planner broadcasts a side only after measuring it
below the broadcast threshold and falls back to a sort-merge join above it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from herdspark.session import work_dir


MAX_SCALAR_ROWS = 1


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (a global aggregate such as quartiles or a test's
    totals) to every row of ``df`` as literals.

    The one row is fetched to the driver -- a handful of numbers -- so the big side is
    neither shuffled nor joined; an empty result attaches NULLs.
    """
    clash = set(one_row.columns) & set(df.columns)
    if clash:
        raise ValueError(f"attach_row would overwrite columns {sorted(clash)}")
    rows = one_row.take(MAX_SCALAR_ROWS + 1)
    if len(rows) > MAX_SCALAR_ROWS:
        raise ValueError("attach_row expects a result of at most one row")
    values = rows[0].asDict(recursive=False) if rows else {c: None for c in one_row.columns}
    return df.withColumns({c: _literal(values[c]).cast(t) for c, t in one_row.dtypes})


def _literal(v) -> Column:
    """A Python value fetched from a result row (scalars, rows, lists) as a literal column."""
    if isinstance(v, Row):
        return F.struct(*[_literal(x).alias(k) for k, x in v.asDict(recursive=False).items()])
    if isinstance(v, (list, tuple)):
        return F.array(*[_literal(x) for x in v])
    return F.lit(v)


BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after counting it below ``max_rows`` (a catalogue or a
    few result rows); a larger side is returned unhinted and joins by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def flag_exists(df: DataFrame, key: Column, keys: DataFrame, key_col: str, out: str) -> DataFrame:
    """Boolean column: does ``key`` occur among ``keys[key_col]`` (never NULL)."""
    k = keys.select(F.col(key_col).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
    return (df.join(k, key == F.col("_fk"), "left")
              .withColumn(out, F.col("_fk").isNotNull()).drop("_fk"))


def apply_corrections(df: DataFrame, rules: DataFrame, key: str, fields: Sequence[str] | None = None) -> DataFrame:
    """Apply per-key field overrides from a rules table (key, field, new_value text).

    For each rule the named field of the rows with that key is replaced by ``new_value``
    cast to the field's type; rows without a rule are unchanged and rules for absent keys
    do nothing. Rules are pivoted to one row per key first, so the join cannot fan out.
    """
    types = dict(df.dtypes)
    fields = list(fields) if fields is not None else [c for c in df.columns if c != key]
    wide = rules.groupBy(F.col(key).alias("_rk")).agg(
        *[F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"_has_{f}") for f in fields],
        *[F.max(F.when(F.col("field") == f, F.col("new_value"))).alias(f"_new_{f}") for f in fields])
    j = df.join(wide, df[key] == F.col("_rk"), "left")
    out = j.withColumns({f: F.when(F.coalesce(F.col(f"_has_{f}"), F.lit(False)), F.col(f"_new_{f}").cast(types[f]))
                         .otherwise(F.col(f)) for f in fields})
    return out.select(*df.columns)


def exclude_keys(df: DataFrame, key: Column, excluded: DataFrame, key_col: str) -> DataFrame:
    """Drop rows whose key is on the exclusion list (anti join); NULL keys are kept."""
    ex = excluded.select(F.col(key_col).alias("_ex")).where(F.col("_ex").isNotNull()).distinct()
    return df.join(ex, key == F.col("_ex"), "left_anti")


def backfill(df: DataFrame, value: str, steps: Sequence[tuple[str, DataFrame, Column, str, str]],
             source_col: str = "source", own_label: str = "own") -> DataFrame:
    """Fill NULLs of ``value`` step by step from lookup tables.

    Each step is (label, lookup, key expression on df, lookup key column, lookup value
    column); the lookup is reduced to one value per key before joining, so joins never fan
    out. ``source_col`` names the step that supplied the value. The NULL count can only
    fall from one step to the next.
    """
    out = df.withColumn(source_col, F.when(F.col(value).isNotNull(), F.lit(own_label)))
    for i, (label, lookup, key, lk, lv) in enumerate(steps):
        k, v = f"_bk{i}", f"_bv{i}"
        lut = lookup.select(F.col(lk).alias(k), F.col(lv).alias(v)).where(F.col(k).isNotNull())
        out = (out.withColumn("_key", key).join(lut, F.col("_key") == F.col(k), "left")
                  .withColumn(source_col, F.when(F.col(value).isNull() & F.col(v).isNotNull(), F.lit(label))
                              .otherwise(F.col(source_col)))
                  .withColumn(value, F.coalesce(F.col(value), F.col(v)))
                  .drop("_key", k, v))
    return out


def greedy_one_to_one(cand: DataFrame, group: str, left_id: str, right_id: str, order: Sequence[str]) -> DataFrame:
    """Closest-first one-to-one matching of candidate pairs: repeatedly take the best
    remaining pair (smallest ``order``, a total order ending in the ids) whose two sides are
    both free.

    Computed in rounds of locally dominant pairs -- a pair that is the best remaining one
    for both its left and its right row -- which gives exactly the sequential greedy result.
    Each round is two grouped minima keyed by (group, row id) and two anti joins, stored in
    the shared checkpoint folder; rounds stop when no candidate is left. The pairs of each round
    are written as Parquet files and read back together: Spark can't plan a union of checkpoints
    that carry facts about columns they have since dropped.
    """
    from herdspark.operators.persist import materialize
    spark = cand.sparkSession
    store = f"{work_dir(spark)}/pairs-{uuid.uuid4().hex}"
    key = F.struct(*[F.col(c) for c in order])
    remaining = materialize(cand.select(group, left_id, right_id, key.alias("_k")))
    schema = remaining.drop("_k").schema
    chosen: list[str] = []
    while not remaining.isEmpty():  # every round takes at least one pair
        bl = remaining.groupBy(group, left_id).agg(F.min("_k").alias("_kl"))
        br = remaining.groupBy(group, right_id).agg(F.min("_k").alias("_kr"))
        chosen.append(f"{store}/{len(chosen)}")
        (remaining.join(bl, [group, left_id]).join(br, [group, right_id])
         .where((F.col("_k") == F.col("_kl")) & (F.col("_k") == F.col("_kr")))
         .select(group, left_id, right_id).write.parquet(chosen[-1]))
        won = spark.read.schema(schema).parquet(chosen[-1])
        remaining = materialize(remaining.join(won.select(group, left_id), [group, left_id], "left_anti")
                                .join(won.select(group, right_id), [group, right_id], "left_anti"))
    if not chosen:
        return cand.select(group, left_id, right_id).limit(0)
    return spark.read.schema(schema).parquet(*chosen)
