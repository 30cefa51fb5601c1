"""CSV extracts: every value comes back, unreadable lines are kept as they are."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from herdspark.plans import audits, exchange
from herdspark.sources.extracts import DATE, MONTH, NUMBER, TEXT, WHOLE, Field, load_extract, read_extract, write_extract
from herdspark.sources.readers import FarmTables

FIELDS = [Field("animal", "Animal", TEXT), Field("month", "Month", MONTH), Field("litres", "Litres", NUMBER),
          Field("days", "Days", WHOLE, required=False), Field("seen", "Seen", DATE, required=False)]


def test_all_values_come_back(spark, tmp_path):
    draw = random.Random(1)
    numbers = [0.0, -1234.5678, 0.1 + 0.2, 1e-7 / 3, 123456789.125, 1e22 / 7, 5e-324, *(draw.expovariate(1e-4) for _ in range(200))]
    rows = [(f'FR {i}, "a" \\ b', dt.date(2020, 2, 29), x, None if i % 3 else i, dt.date(2021, 1, 1 + i % 28)) for i, x in enumerate(numbers)]
    write_extract(spark.createDataFrame(rows, "animal string, month date, litres double, days long, seen date"), str(tmp_path / "x"), FIELDS)
    good, bad = read_extract(spark, str(tmp_path / "x"), FIELDS)
    assert sorted(map(tuple, good.collect())) == sorted(rows) and bad.isEmpty()


def test_unreadable_lines_are_kept(spark, tmp_path):
    """The lines are made up, most of them damaged on purpose."""
    folder = tmp_path / "x"
    folder.mkdir()
    header = "Litres,Extra,Month,Animal"
    lines = ['"1,234.5",x,2020-02,A', "12,x,NULL,A", "12 l,x,2020-02,A", "1,2,2020-02,A,B", "12,x,2020-02", "12,x,2020-13,A", "NaN,x,2020-02,A", '"1,2",x,2020-02,A', "", "7,,2021-01,B"]
    (folder / "1.csv").write_text("\n".join([header, *lines[:5]]) + "\n")
    (folder / "2.csv").write_text("\r\n".join([header, *lines[5:]]))
    good = load_extract(spark, str(folder), FIELDS, str(tmp_path / "out"))
    assert sorted(map(tuple, good.collect())) == [("A", dt.date(2020, 2, 29), 1234.5, None, None), ("B", dt.date(2021, 1, 31), 7.0, None, None)]
    bad = {r["line"]: r["problems"] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()}
    assert bad == {lines[1]: ["Month"], lines[2]: ["Litres"], lines[3]: ["number of values"], lines[4]: ["number of values"],
                   lines[5]: ["Month"], lines[6]: ["Litres"], lines[7]: ["Litres"]}


def test_an_extract_needs_its_required_columns(spark, tmp_path):
    (tmp_path / "x.csv").write_text("Animal,Month\nA,2020-01\n")
    with pytest.raises(ValueError, match="Litres"):
        read_extract(spark, str(tmp_path / "x.csv"), FIELDS)
    (tmp_path / "empty.csv").write_text("")
    assert all(df.isEmpty() for df in read_extract(spark, str(tmp_path / "empty.csv"), FIELDS))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_milk_comes_back(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    exchange.write_monthly_milk(spark, root, str(tmp_path / "x"))
    loaded = exchange.load_monthly_milk(spark, str(tmp_path / "x"), str(tmp_path / "out"))
    written = audits.monthly_milk_per_animal(FarmTables(spark, root).milk_day).select(*loaded.columns)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, written.collect()))
