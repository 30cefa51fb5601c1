"""Compare a Spark result with the same question asked of DuckDB over the same Parquet files.

Rows are matched as multisets; doubles are compared with a relative tolerance because the
two engines sum in different orders."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

FARM_TABLES = ["milk_day", "animal", "lactation", "insemination", "pregnancy", "disease", "diagnosis",
               "animals_history", "animals", "animals_slaughter", "second_system_lactations", "gl_entries",
               "milk_visit", "device_visit"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FARM_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v == dt.datetime.combine(v.date(), dt.time()):
        return v.date()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 3)
        out.append((v is None, str(v)))
    return tuple(out)


def _close(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        try:
            fx, fy = float(x), float(y)
        except (TypeError, ValueError):
            return False
        if math.isnan(fx) and math.isnan(fy):
            return True
        return abs(fx - fy) <= 1e-6 * max(1.0, abs(fx), abs(fy))
    return x == y


def rows(df: pd.DataFrame, cols) -> list[list]:
    out = [[_canon(v) for v in r] for r in df[list(cols)].astype(object).itertuples(index=False)]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, root: str, sql: str) -> None:
    a = spark_df.toPandas()
    b = duck(root, sql)
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra, rb = rows(a, a.columns), rows(b, a.columns)
    assert len(ra) == len(rb), f"row count {len(ra)} != {len(rb)}"
    bad = [(x, y) for x, y in zip(ra, rb) if not all(_close(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
