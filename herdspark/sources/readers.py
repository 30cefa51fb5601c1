"""Readers for the landed farm tables.

Every table lives as ``<root>/<name>.parquet`` (a file or a folder of part files). The
reader applies the declared schema, so Catalyst prunes columns and pushes filters into
the Parquet scan for whatever the job selects next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdspark.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one farm table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class FarmTables:
    """Lazy accessor for the farm tables below one root folder: ``FarmTables(spark, root).milk_day``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def memo(self, key: str, build):
        """A derived table built once per accessor (e.g. a stored intermediate result)."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "memo"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_csv_extract(spark: SparkSession, path: str, schema=None, null_value: str = "NA") -> DataFrame:
    """Read a CSV extract with a header; ``null_value`` (and empty fields) become NULL.

    With ``schema`` (a StructType or DDL string) the columns are typed on read; without it
    every column is text, to be typed with ``herdspark.sources.landing.conform`` so that
    rows which do not parse go to quarantine instead of failing the job."""
    reader = (spark.read.option("header", "true").option("nullValue", null_value)
              .option("mode", "PERMISSIVE").option("multiLine", "true").option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
