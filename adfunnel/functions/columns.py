"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "this lead carries no campaign tag" besides NULL.
UNTAGGED_VALUES = ("", "xxxxx")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: str | _dt.date) -> Column:
    """A date literal from an ISO string or a ``date``."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def to_day(d: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def is_untagged(tag: str | Column) -> Column:
    c = col(tag)
    return c.isNull() | c.isin(*UNTAGGED_VALUES)


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; other values (spaces included) are kept as written."""
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def local_day(ts: str | Column) -> Column:
    """Calendar day of a local wall-clock timestamp (TIMESTAMP_NTZ)."""
    return F.to_date(col(ts))


def month_key(day: str | Column) -> Column:
    return F.date_format(col(day), "yyyy-MM")


def in_months(day: str | Column, first: str, last: str | None = None) -> Column:
    """Whether a day lies in the months from ``first`` to ``last`` ('yyyy-MM'): day bounds, which reach the file scan."""
    lo = _dt.date.fromisoformat(f"{first}-01")
    hi = _dt.date.fromisoformat(f"{last or first}-28") + _dt.timedelta(days=4)
    return (col(day) >= F.lit(lo)) & (col(day) < F.lit(hi.replace(day=1)))


def platform_key(p: str | Column) -> Column:
    """lower(trim(platform)) with NULL and '' grouped as '(none)'."""
    k = F.lower(F.trim(col(p)))
    return F.when(k.isNull() | (k == ""), F.lit("(none)")).otherwise(k)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is NULL or zero."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct_2dp(part: str | Column, whole: str | Column) -> Column:
    """round(100 * part / whole, 2) half up, computed exactly on integer counts.

    floor((20000 * part + whole) / (2 * whole)) / 100 is the exact half-up
    rounding of 100 * part / whole for non-negative integers; the quotient is
    far enough from an integer that double division cannot misplace it.
    """
    p = col(part).cast("long")
    w = col(whole).cast("long")
    q = F.floor(F.try_divide((p * 20000 + w).cast("double"), (w * 2).cast("double")))
    return q / F.lit(100.0)


def decimal_ratio(num: str | Column, den: str | Column) -> Column:
    """Quotient of two amounts to 14 decimals, NULL on a NULL or zero divisor.

    The types leave Spark room for 14 decimals; wider ones would round the
    quotient to 6 before the caller rounds it again.
    """
    d = col(den)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        col(num).cast("decimal(24,4)") / d.cast("decimal(24,4)"))


def sum_zero(c: str | Column) -> Column:
    """SUM that treats NULL as 0."""
    return F.sum(F.coalesce(col(c), F.lit(0)))


def count_when(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("long")


def sorted_join(c: str | Column, sep: str = ",", null_as: str | None = None) -> Column:
    """Sorted distinct values joined by ``sep``; NULL is spelled ``null_as`` when given."""
    v = col(c)
    if null_as is not None:
        v = F.coalesce(v, F.lit(null_as))
    return F.array_join(F.sort_array(F.collect_set(v)), sep)


def first_match(rules: Iterable[tuple[Column, str]], default: str | None) -> Column:
    """First-match-wins cascade of (predicate, label) pairs."""
    expr = None
    for pred, label in rules:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
