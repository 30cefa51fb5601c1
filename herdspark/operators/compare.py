"""Whether two tables hold the same rows, without joining or sorting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str], seed: int) -> Column:
    """A 64-bit hash of a row; which of its values are NULL counts too."""
    missing = [F.col(f"`{c}`").isNull() for c in columns]
    return F.xxhash64(F.lit(seed), *missing, *[F.col(f"`{c}`") for c in columns])


def same_rows(first: DataFrame, second: DataFrame, by: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """For each group found in either table: ``n_first`` and ``n_second``, its rows, and ``same``, whether both
    tables hold the same ones.

    Order doesn't matter, repeated rows count as often as they occur, and NULLs equal each other. Columns in ``ignore``
    aren't compared. Each table is read once and reduced to a count and two sums of row hashes a group,
    so different rows pass as equal only with a chance of about 2**-128.
    """
    columns = sorted(set(first.columns) - set(ignore))
    if columns != sorted(set(second.columns) - set(ignore)):
        raise ValueError("the tables have different columns")

    def digests(df: DataFrame, is_first: bool) -> DataFrame:
        sums = [row_digest(columns, seed).cast("decimal(38,0)").alias(f"digest_{seed}") for seed in (0, 1)]
        return df.select(*by, F.lit(is_first).alias("is_first"), *sums)

    own = F.when(F.col("is_first"), 1).otherwise(-1)
    found = digests(first, True).unionByName(digests(second, False)).groupBy(*by).agg(
        F.count_if("is_first").alias("n_first"), F.count_if(~F.col("is_first")).alias("n_second"),
        *[F.sum(own * F.col(f"digest_{seed}")).alias(f"rest_{seed}") for seed in (0, 1)])
    return found.select(*by, "n_first", "n_second", ((F.col("n_first") == F.col("n_second")) & (F.col("rest_0") == 0) & (F.col("rest_1") == 0)).alias("same"))
