"""The reusable operators on small made-up frames with the edge rows they must handle:
gaps of exactly 7 and 8 days, repeated days, NULL keys, calvings 0/30/31 days before milk,
events on interval bounds, corrections for absent keys and step-wise backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from herdspark.operators.joins import apply_corrections, attach_row, backfill, broadcast_if_small, exclude_keys, flag_exists
from herdspark.operators.windows import (asof_forward, events_in_intervals, last_known, latest_per_key, next_known,
                                         rows_at_group_max, sessionize_gap, spread_nulls)

D0 = dt.date(2020, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_sessionize_gap_boundaries(spark):
    # made-up milk days of one animal: gap of 7 stays in the cycle, gap of 8 starts a new one,
    # a repeated day shares its values, and a second animal starts at cycle 1
    rows = [(1, 1, day(0)), (2, 1, day(1)), (3, 1, day(8)), (4, 1, day(8)), (5, 1, day(16)), (6, 2, day(3))]
    df = spark.createDataFrame(rows, "id long, ani long, d date")
    out = {r["id"]: r for r in sessionize_gap(df, "ani", "d", 7, tie_break="id").collect()}
    assert [out[i]["cycle_no"] for i in range(1, 7)] == [1, 1, 1, 1, 2, 1]
    assert out[3]["gap_days"] == 7 and out[4]["gap_days"] == 7 and out[5]["gap_days"] == 8
    assert out[1]["gap_days"] is None and out[1]["new_cycle"] and not out[3]["new_cycle"]


def test_sessions_of_dates_among_other_rows(spark):
    # made-up milk days with two rows without one between them: these neither begin a session nor break a gap
    rows = [(1, 0, day(0)), (1, 5, None), (1, 7, day(7)), (1, 9, None), (1, 15, day(15)), (2, 3, None)]
    df = spark.createDataFrame(rows, "ani long, place int, d date")
    out = {(r["ani"], r["place"]): (r["gap_days"], r["cycle_no"])
           for r in sessionize_gap(df, "ani", "d", 7, distinct_dates=True, order=["place"]).collect()}
    assert out == {(1, 0): (None, 1), (1, 5): (None, 1), (1, 7): (7, 1), (1, 9): (None, 1), (1, 15): (8, 2), (2, 3): (None, 0)}


def test_next_and_last_known(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (1, 3, "b"), (1, 4, None), (2, 1, None)], "k long, n int, v string")
    out = df.select("k", "n", last_known("v", ["k"], ["n"]).alias("last"), next_known("v", ["k"], ["n"]).alias("next"))
    assert {tuple(r) for r in out.collect()} == {(1, 1, None, "b"), (1, 2, "a", "b"), (1, 3, "a", None), (1, 4, "b", None), (2, 1, None, None)}


def test_asof_forward_tolerance(spark):
    # made-up calvings 0, 30 and 31 days before the next milk day; the last finds none in range
    cal = spark.createDataFrame([(1, day(0)), (1, day(40)), (1, day(100)), (2, day(5))], "ani long, c date")
    milk = spark.createDataFrame([(1, day(0)), (1, day(70)), (1, day(131)), (2, day(1))], "ani long, d date")
    out = {(r["ani"], r["c"]): r["m_d"] for r in asof_forward(cal, milk, "ani", "c", "d", carry=[], tolerance=30).collect()}
    assert out[(1, day(0))] == day(0)
    assert out[(1, day(40))] == day(70)
    assert out[(1, day(100))] is None
    assert out[(2, day(5))] is None


def test_events_in_intervals_bounds(spark):
    # made-up intervals [0, 10] and [20, 30]; events on both bounds, between and after
    iv = spark.createDataFrame([(1, day(0), day(10)), (1, day(20), day(30))], "ani long, s date, e date")
    ev = spark.createDataFrame([(1, 1, day(0)), (2, 1, day(10)), (3, 1, day(15)), (4, 1, day(20)), (5, 1, day(31)),
                                (6, 2, day(5)), (7, None, day(5))], "id long, ani long, d date")
    out = {r["id"]: r["i_s"] for r in events_in_intervals(ev, iv, "ani", "d", "s", "e", carry=[]).collect()}
    assert out == {1: day(0), 2: day(0), 3: None, 4: day(20), 5: None, 6: None, 7: None}


def test_latest_per_key_nulls_last_and_ties(spark):
    rows = [("a", day(1), "x"), ("a", None, "y"), ("a", day(1), "w"), ("b", None, "z"), (None, day(3), "n")]
    df = spark.createDataFrame(rows, "k string, d date, v string")
    out = {r["k"]: (r["d"], r["v"]) for r in latest_per_key(df, "k", [("d", "desc"), ("v", "asc")]).collect()}
    assert out == {"a": (day(1), "w"), "b": (None, "z"), None: (day(3), "n")}


def test_rows_at_group_max_keeps_ties_and_null_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), (None, 2), (None, 1)], "k string, v int")
    out = sorted((r["k"] or "", r["v"]) for r in rows_at_group_max(df, "k", "v").collect())
    assert out == [("", 2), ("a", 3), ("a", 3)]


def test_spread_nulls_gives_each_null_its_own_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    keys = [r["pk"] for r in df.select(spread_nulls("k").alias("pk")).collect()]
    assert keys.count("a") == 2 and len(set(keys)) == 3


def test_apply_corrections_and_absent_keys(spark):
    df = spark.createDataFrame([(1, "NL1", day(0)), (2, "NL2", day(1))], "id long, num string, bd date")
    rules = spark.createDataFrame([(1, "bd", "2019-05-01"), (9, "num", "NL9"), (2, "num", "NL22")],
                                  "id long, field string, new_value string")
    out = {r["id"]: (r["num"], r["bd"]) for r in apply_corrections(df, rules, "id", ["num", "bd"]).collect()}
    assert out == {1: ("NL1", dt.date(2019, 5, 1)), 2: ("NL22", day(1))}


def test_backfill_only_lowers_missing(spark):
    base = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "c", day(3)), (4, None, None)],
                                 "id long, k string, bd date")
    first = spark.createDataFrame([("a", day(1))], "k string, v date")
    second = spark.createDataFrame([("a", day(9)), ("b", day(2))], "k string, v date")
    out = backfill(base, "bd", [("first", first, F.col("k"), "k", "v"), ("second", second, F.col("k"), "k", "v")])
    got = {r["id"]: (r["bd"], r["source"]) for r in out.collect()}
    assert got == {1: (day(1), "first"), 2: (day(2), "second"), 3: (day(3), "own"), 4: (None, None)}


def test_flags_exclusions_and_attached_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "")], "id long, k string")
    keys = spark.createDataFrame([("a",), (None,)], "k string")
    flagged = {r["id"]: r["hit"] for r in flag_exists(df, F.col("k"), keys, "k", "hit").collect()}
    assert flagged == {1: True, 2: False, 3: False, 4: False}
    kept = sorted(r["id"] for r in exclude_keys(df, F.col("k"), keys, "k").collect())
    assert kept == [2, 3, 4]
    one = df.agg(F.max("id").alias("top"))
    assert {r["top"] for r in attach_row(df, one).collect()} == {4}
    assert broadcast_if_small(keys, max_rows=1).count() == 2


def test_unique_check_tolerant_select_and_harmonise(spark):
    import pytest
    from pyspark.sql import types as T
    from herdspark.operators.profile import assert_unique, harmonise, select_any
    df = spark.createDataFrame([(1, "a"), (1, "b")], "id long, k string")
    assert_unique(df, ["id", "k"])
    with pytest.raises(ValueError):
        assert_unique(df, ["id"])
    assert select_any(df, ["k", "missing", "id"]).columns == ["k", "id"]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("extra", T.DateType()),
                           T.StructField("k", T.StringType())])
    h = harmonise(df, schema)
    assert h.columns == ["id", "extra", "k"] and h.schema["id"].dataType == T.IntegerType()
    assert h.where(F.col("extra").isNull()).count() == 2
