"""Materialising intermediate results and writing landed tables.

Lineage is cut with reliable checkpoints in the cluster's shared checkpoint folder (never
executor-local storage), so a lost executor costs a re-read, not a recomputation that
could change row ids or ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from herdspark.session import work_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet; with ``partition_by`` and overwrite mode only the partitions present in
    ``df`` are replaced (dynamic partition overwrite), so re-running a farm is idempotent."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
