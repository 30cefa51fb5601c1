"""CSV extracts: tables written as text for people and other programs, and loaded back with declared types.

An extract has one record a line, and each of its files begins with the same header. Its fields are
declared once, for both ways. Lines that can't be read never stop a load: they go to a quarantine with
their text unchanged, the file they are in and what is wrong with them.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.functions.expr import parse_thousands
from herdspark.operators.profile import harmonise

#: Texts that stand for a missing value.
MISSING = ("", "NULL", "NA")


@dataclass(frozen=True)
class Kind:
    """How values of a kind are written and read; a text that isn't such a value reads as NULL."""

    type: T.DataType
    text: Callable[[Column], Column]
    value: Callable[[Column], Column]


TEXT = Kind(T.StringType(), lambda c: c.cast("string"), lambda c: c)
WHOLE = Kind(T.LongType(), lambda c: c.cast("string"), lambda c: F.trim(c).try_cast("bigint"))
DATE = Kind(T.DateType(), lambda c: F.date_format(c, "yyyy-MM-dd"), lambda c: F.try_to_date(c, "yyyy-MM-dd"))
#: A month as yyyy-MM; its value is the last day of it.
MONTH = Kind(T.DateType(), lambda c: F.date_format(c, "yyyy-MM"), lambda c: F.last_day(F.try_to_date(c, "yyyy-MM")))
#: With commas between thousands and as many decimals as tell the number from its neighbours.
NUMBER = Kind(T.DoubleType(), lambda c: F.call_function("format_number", c, F.lit("#,##0." + "#" * 340)), parse_thousands)


@dataclass(frozen=True)
class Field:
    """A column, its heading in the extract, and whether a line without it is unreadable."""

    name: str
    heading: str
    kind: Kind
    required: bool = True


def write_extract(df: DataFrame, path: str, fields: Sequence[Field]) -> None:
    """Write the fields of ``df`` as a new extract; missing values are written as NULL."""
    (df.select(*[f.kind.text(F.col(f.name)).alias(f.heading) for f in fields])
     .write.option("header", True).option("escape", '"').option("nullValue", "NULL").csv(path))


def headings(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """The header line of an extract and the headings in it; both empty without any line."""
    first = spark.read.text(path).first()
    line = first[0] if first else ""
    return line, next(csv.reader([line.removeprefix("\ufeff")]), [])


def read_extract(spark: SparkSession, path: str, fields: Sequence[Field]) -> tuple[DataFrame, DataFrame]:
    """The rows of an extract in the declared types, and its unreadable lines as (file, line, problems).

    Columns are found by their headings: they may stand in any order, others are left out, and a field
    that isn't required may be absent. A line is unreadable if it has more or fewer values than the header,
    lacks a required one, or has one that isn't of the declared kind. Blank lines are skipped.
    """
    header, found = headings(spark, path)
    absent = [f.heading for f in fields if f.required and f.heading not in found]
    if absent and found:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    columns = [f"_{i}" for i in range(len(found))]
    parsed = F.from_csv("value", ", ".join(f"{c} string" for c in [*columns, "_unparsed"]), {"columnNameOfCorruptRecord": "_unparsed", "escape": '"'})
    lines = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
             .where((F.trim("value") != "") & (F.col("value") != F.lit(header))).withColumn("_record", parsed))
    values, problems = {}, [F.when(F.col("_record._unparsed").isNotNull(), F.lit("number of values"))]
    for f in fields:
        if f.heading in found:
            text = F.col(f"_record.{columns[found.index(f.heading)]}")
            given = text.isNotNull() & ~F.trim(text).isin(*MISSING)
            values[f.name] = F.when(given, f.kind.value(text))
            wrong = values[f.name].isNull() if f.required else given & values[f.name].isNull()
            problems.append(F.when(F.col("_record._unparsed").isNull() & wrong, F.lit(f.heading)))
    checked = lines.withColumns({"problems": F.array_compact(F.array(*problems)), **values})
    schema = T.StructType([T.StructField(f.name, f.kind.type) for f in fields])
    return harmonise(checked.where(F.size("problems") == 0), schema), checked.where(F.size("problems") > 0).select("file", F.col("value").alias("line"), "problems")


def load_extract(spark: SparkSession, path: str, fields: Sequence[Field], out_dir: str) -> DataFrame:
    """Load an extract into the table ``rows`` below ``out_dir`` and its unreadable lines into ``quarantine``; returns the rows."""
    good, bad = read_extract(spark, path, fields)
    good.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/rows")
    bad.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir.rstrip('/')}/rows")
