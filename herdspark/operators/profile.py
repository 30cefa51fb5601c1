"""Table profiles and audits: one aggregation pass per table, results are a few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.operators.joins import attach_row
from herdspark.operators.ranks import join_null_safe, quantile_columns


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: position (1-based), name and Spark SQL type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, Variable string, type string"
    return df.sparkSession.createDataFrame(rows, schema)


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or empty text without trimming) in one pass."""
    checks = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull() | (c == F.lit("")) if isinstance(f.dataType, T.StringType) else c.isNull()
        checks.append(F.count_if(miss).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("__total"), *checks)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("Variable"), F.col(f"`{f.name}`").alias("Missing_Count"))
                                for f in df.schema.fields])).alias("s")
    long = wide.select("__total", stack)
    return long.select(F.col("s.Variable").alias("Variable"), F.col("s.Missing_Count").alias("Missing_Count"),
                       F.col("__total").alias("Total_Rows"),
                       F.round(F.try_divide(F.col("s.Missing_Count") * 100.0, F.col("__total")), 2).alias("Percent_Missing"))


def duplicate_keys(df: DataFrame, key: Sequence[Column], table_name: str) -> DataFrame:
    """Key values present more than once: (table_name, key_value, n). NULL or empty key
    parts are ignored; parts are rendered as text (dates as yyyy-MM-dd) joined with '|'."""
    names = [f"_k{i}" for i in range(len(key))]
    keyed = df.select(*[k.alias(n) for k, n in zip(key, names)]).where(" AND ".join(f"{n} IS NOT NULL AND CAST({n} AS STRING) <> ''" for n in names))
    repeated = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)  # text is made for duplicates only
    return repeated.select(F.lit(table_name).alias("table_name"), F.concat_ws("|", *[F.col(n).cast("string") for n in names]).alias("key_value"), "n")


def assert_unique(df: DataFrame, key: Sequence[str], name: str = "table") -> None:
    """Raise when some key value occurs more than once (a join would fan out). One grouped
    count, stopped at the first duplicate found."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{name}: key {list(key)} is not unique, e.g. {dup[0].asDict()}")


def select_any(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns that exist, in the listed order (a tolerant projection for farms
    whose extracts carry different column sets)."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def harmonise(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of ``df`` in the column order and types of ``schema``: missing columns are typed
    NULLs, present ones are cast, extra ones dropped -- so farms with different column sets
    can be unioned."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def crosstab_long(df: DataFrame, a: str, b: str, out: str = "n") -> DataFrame:
    """Two-way frequency table in long form (NULL is its own level)."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias(out))


def histogram(df: DataFrame, value: str, width: float, out: str = "bin_start") -> DataFrame:
    """Fixed-width bins: floor(value / width) * width, one row per non-empty bin."""
    b = (F.floor(F.col(value) / width) * width).cast("double")
    return df.where(F.col(value).isNotNull()).groupBy(b.alias(out)).agg(F.count(F.lit(1)).alias("n"))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles (linear interpolation), whisker ends inside the 1.5 IQR fences and outlier
    count per group."""
    vals = df.where(F.col(value).isNotNull())
    q = quantile_columns(vals, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    j = join_null_safe(vals, q, list(by)) if by else attach_row(vals, q)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value).cast("double")
    agg = j.groupBy(*by, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("n_out"))
    return agg.select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_out")


def summarize_columns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """min, q1, median, mean, q3, max of non-null values and the NULL count, per group and
    column (long form: by..., variable, ...). Quartiles interpolate linearly."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("s")
    long = df.select(*by, stack).select(*by, "s.variable", "s.value")
    keys = [*by, "variable"]
    base = long.groupBy(*keys).agg(F.min("value").alias("min"), F.avg("value").alias("mean"),
                                   F.max("value").alias("max"), F.count_if(F.col("value").isNull()).alias("n_missing"))
    q = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys)
    out = join_null_safe(base, q, keys, "left")
    return out.select(*keys, "min", "q1", "median", "mean", "q3", "max", "n_missing")


