"""Stored tables that are replaced as a whole while others read them.

Every replacement writes its tables to a new folder. Only when all are complete does the small file
``current`` name that folder, and the file changes in one step. Readers therefore see all the old tables or all
the new ones, a failed run changes nothing, and a reader that began before goes on with the old tables.
Old folders stay until whoever keeps the store removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

POINTER = "current"


def _pointer(spark: SparkSession, folder: str):
    """The path of the pointer in ``folder``, and its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{POINTER}")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(path), system


def _replace(spark: SparkSession, source, target) -> None:
    """Rename a file in one step, also where the target exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(source, target, options)


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder that holds the current tables of ``store``; None before the first replacement."""
    pointer, system = _pointer(spark, store)
    if not system.exists(pointer):
        return None
    stream = system.open(pointer)
    try:
        return f"{store.rstrip('/')}/{spark._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def publish(spark: SparkSession, store: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the tables of ``store`` by ``tables`` (name -> rows), all at once, and return them as stored."""
    version = f"version-{uuid.uuid4().hex}"
    folder = f"{store.rstrip('/')}/{version}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    draft, system = _pointer(spark, folder)
    stream = system.create(draft)
    stream.write(bytearray(version.encode()))
    stream.close()
    _replace(spark, draft, _pointer(spark, store)[0])
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}


def read_current(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The current rows of one table of ``store``."""
    folder = current_version(spark, store)
    if not folder:
        raise FileNotFoundError(f"{store} holds no tables yet")
    return spark.read.parquet(f"{folder}/{table}")
