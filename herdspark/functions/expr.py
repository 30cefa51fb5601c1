"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDF),
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Domain constants of the milk records.
KG_PER_LITRE = 1.03            # daily totals are kg; litres = kg / 1.03
DELIVERED_SHARE = 0.959        # share of produced milk that is delivered (kept/total calibration)
DAYS_PER_MONTH = 30.44         # mean month length for day -> month conversions
MILK_CUTOVER = _dt.date(2016, 10, 31)   # milk and calvings are used strictly after this date
DATA_HORIZON = _dt.date(2024, 9, 19)    # last day covered by the backups
GAP_DAYS = 7                   # a recording gap longer than this starts a new cycle
MATCH_DAYS = 30                # a calving anchors the first milk day within this many days


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: ColumnOrName) -> Column:
    """National/life number as a join key: cast to text, every space removed (inner, leading, trailing).
    NULL stays NULL and empty stays empty."""
    return F.regexp_replace(col(c).cast("string"), r"\s", "")


def clean_id_or_null(c: ColumnOrName) -> Column:
    """``clean_id`` with an empty result turned into NULL (blank numbers cannot serve as keys)."""
    return F.nullif(clean_id(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """NULL or the empty string (no trimming)."""
    return col(c).isNull() | (col(c).cast("string") == F.lit(""))


def whole_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Completed calendar months from start to end, the day of month compared
    (2015-01-31 -> 2015-02-28 is 0 months)."""
    s, e = col(start), col(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    adj = F.when((raw > 0) & (F.dayofmonth(e) < F.dayofmonth(s)), raw - 1) \
           .when((raw < 0) & (F.dayofmonth(e) > F.dayofmonth(s)), raw + 1) \
           .otherwise(raw)
    return adj.cast("int")


def whole_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Completed years from start to end (anniversaries compared by month and day)."""
    m = whole_months(start, end)
    return F.floor(m / F.lit(12)).cast("int")


def add_years(d: ColumnOrName, years: ColumnOrName) -> Column:
    """Date plus whole years (Feb 29 rolls to Feb 28 when the target year has none)."""
    return F.add_months(col(d), (col(years) * 12).cast("int"))


def if_else_na(cond: Column, yes: Column, no: Column) -> Column:
    """Two-branch choice that yields NULL when the condition is NULL."""
    return F.when(cond.isNull(), F.lit(None)).when(cond, yes).otherwise(no)


def first_match(branches: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Ordered label bands: the first true condition wins; no match gives ``default``."""
    out = None
    for cond, label in branches:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if default is not None else out


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; other values (and NULL) are unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, col(c)), col(c)) if mapping else col(c)


def lookup_label(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map values through ``mapping``; unknown values give NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, col(c))


def classify_text(c: ColumnOrName, rules: Iterable[tuple[str, str]], default: str | None = None) -> Column:
    """Case-insensitive regular-expression classifier: the first (label, pattern) whose
    pattern is found in the text gives the label."""
    text = col(c)
    return first_match([(text.rlike("(?i)" + pattern), label) for label, pattern in rules], default)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end - start in days (int)."""
    return F.datediff(col(end), col(start))


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0)))


def date_lit(d: _dt.date | str) -> Column:
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def years_since(start: ColumnOrName, d: ColumnOrName) -> Column:
    """Whole years k with start + k years <= d (anniversaries by calendar, Feb 29 -> Feb 28),
    i.e. the k for which d falls in [start + k years, start + (k+1) years)."""
    s, e = col(start), col(d)
    y0 = F.year(e) - F.year(s)
    return F.when(e < F.add_months(s, y0 * 12), y0 - 1).otherwise(y0).cast("int")


def parse_decimal_comma(c: ColumnOrName) -> Column:
    """Number written with a decimal comma and optional thousands dots or spaces
    ("1.234,56", "-12,5") as double; text that is not such a number gives NULL."""
    text = F.regexp_replace(F.trim(col(c).cast("string")), r"[\s.]", "")
    return F.regexp_replace(text, ",", ".").try_cast("double")


def parse_thousands(c: ColumnOrName) -> Column:
    """Number written with or without commas between thousands ("12,345.6") as double; NULL when not a number."""
    text = F.trim(col(c).cast("string"))
    number = text.rlike(r"^[+-]?(\d{1,3}(,\d{3})+|\d*)(\.\d*)?([eE][+-]?\d+)?$")
    return finite(F.when(number, F.regexp_replace(text, ",", "").try_cast("double")))


def finite(c: ColumnOrName) -> Column:
    """The number, NULL where it is infinite or not a number."""
    return F.when(~F.isnan(col(c)) & (F.abs(col(c)) < float("inf")), col(c))
