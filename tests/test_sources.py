"""CSV extracts, number parsing and schema conformance with quarantine."""

from __future__ import annotations

from pyspark.sql import types as T

from herdspark.functions.expr import parse_decimal_comma, parse_thousands
from herdspark.sources.landing import conform
from herdspark.sources.readers import read_csv_extract


def test_number_parsing(spark):
    df = spark.createDataFrame([("1.234,56", "12,345.5"), ("-12,5", "7"), ("abc", "x1"), (None, None), ("", "")],
                               "a string, b string")
    out = df.select(parse_decimal_comma("a").alias("a"), parse_thousands("b").alias("b")).collect()
    assert [r["a"] for r in out] == [1234.56, -12.5, None, None, None]
    assert [r["b"] for r in out] == [12345.5, 7.0, None, None, None]


def test_csv_extract_and_quarantine(spark, tmp_path):
    # a made-up extract: one good row, one with an unparseable date, one with NA and a quoted comma
    path = tmp_path / "extract.csv"
    path.write_text('animal,date,weight,remark\n'
                    'NL 001,2020-01-31,301.5,ok\n'
                    'NL 002,31/31/2020,280,bad date\n'
                    'NL 003,NA,NA,"quoted, with comma"\n')
    raw = read_csv_extract(spark, str(path))
    schema = T.StructType([T.StructField("animal", T.StringType()), T.StructField("date", T.DateType()),
                           T.StructField("weight", T.DoubleType()), T.StructField("remark", T.StringType())])
    good, bad = conform(raw, schema)
    g = {r["animal"]: r for r in good.collect()}
    assert set(g) == {"NL 001", "NL 003"}
    assert str(g["NL 001"]["date"]) == "2020-01-31" and g["NL 001"]["weight"] == 301.5
    assert g["NL 003"]["date"] is None and g["NL 003"]["remark"] == "quoted, with comma"
    b = bad.collect()
    assert len(b) == 1 and b[0]["animal"] == "NL 002" and list(b[0]["_bad_columns"]) == ["date"]
    assert good.schema["date"].dataType == T.DateType()
