"""Intermediate tables in the shared folder that the session names in spark.checkpoint.dir."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdspark.session import work_dir


def new_folder(spark, name: str) -> str:
    """A path below the shared folder that nothing else uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from the files, so that later steps
    neither repeat the work nor depend on an executor that may be lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list, column: str) -> DataFrame:
    """Add each row's place, from 0, in the order of the columns or expressions ``order``.

    Rows are dealt to range partitions, stored, counted by partition and numbered inside each, so no
    task sees more than its own range. The order should be total; equal rows get any of their places.
    """
    part = f"{column}_part"
    dealt = stored(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(part).agg(F.count("*").alias("n")).select(
        part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy(part).orderBy(*order)
    return (dealt.join(F.broadcast(sizes), part)  # one row for each partition
            .withColumn(column, F.row_number().over(own) - 1 + F.col("earlier")).drop(part, "earlier"))
