"""Shared column expressions: exact money, exact rounded ratios, month buckets, rankings.

All rounding is half away from zero on exact values. Means and percentages are computed from an
exact decimal or integer numerator and an integer count with integer division, so no
intermediate rounding can move a value across a half-cent boundary, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)
_EXACT_INT = T.DecimalType(38, 0)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money value as ``DECIMAL(38,2)``; rounds half away from zero if it has more places."""
    return F.round(col_of(c), 2).cast(MONEY)


def total(c: str | Column) -> Column:
    """Exact sum of the non-NULL values, as ``DECIMAL(38,2)``; NULL when there are none."""
    return money(F.sum(col_of(c)))


def round_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2, exact_places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both sides are exact decimals or integers with at most ``exact_places`` fractional digits
    (money has two). Both are scaled to integers and the quotient is formed by integer division,
    so it is exact whatever the magnitudes. NULL when either side is NULL or the denominator is 0.
    """
    unit = F.lit(10**exact_places)
    exact = T.DecimalType(38, exact_places)
    n = (col_of(numerator).cast(exact) * unit * F.lit(10**scale)).cast(_EXACT_INT)
    d = (col_of(denominator).cast(exact) * unit).cast(_EXACT_INT)
    two = F.lit(2).cast(_EXACT_INT)
    q = F.call_function("div", two * F.abs(n) + F.abs(d), two * F.abs(d))
    sign = (F.signum(n) * F.signum(d)).cast(_EXACT_INT)
    rounded = (sign * q.cast(_EXACT_INT)) / F.lit(10**scale)
    return F.when(d != 0, rounded.cast(T.DecimalType(38, scale)))


def mean2(c: str | Column) -> Column:
    """Exact mean of the non-NULL values, rounded half away from zero to two places."""
    x = col_of(c)
    return round_ratio(F.sum(x), F.count(x))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places (counts or money)."""
    return round_ratio(col_of(part) * F.lit(100), whole)


def share_of_all(count_col: str) -> Column:
    """Percentage of a group's count in the sum over all groups (after aggregation)."""
    from pyspark.sql.window import Window

    return percent(count_col, F.sum(F.col(count_col)).over(Window.partitionBy()))


def month_start(c: str | Column) -> Column:
    """The timestamp at 00:00:00 on the first day of its month, without any time zone."""
    return F.trunc(col_of(c).cast("date"), "month").cast("timestamp_ntz")


def quarter_start(c: str | Column) -> Column:
    """The timestamp at 00:00:00 on the first day of its calendar quarter."""
    return F.trunc(col_of(c).cast("date"), "quarter").cast("timestamp_ntz")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``; times ignored."""
    return F.datediff(col_of(end).cast("date"), col_of(start).cast("date"))



def fractional_days(start: str | Column, end: str | Column) -> Column:
    return (F.timestamp_diff("SECOND", col_of(start), col_of(end)) / F.lit(86400.0)).cast("double")


def fractional_hours(start: str | Column, end: str | Column) -> Column:
    return (F.timestamp_diff("SECOND", col_of(start), col_of(end)) / F.lit(3600.0)).cast("double")


def top(df: DataFrame, n: int, by: list[Column], keys: list[str]) -> DataFrame:
    """The first ``n`` rows by ``by``, ties broken by ``keys`` ascending with NULLs last.

    Planned as a single ``TakeOrderedAndProject``: each partition keeps its own best ``n`` and
    only those reach the final merge, so no full sort or shuffle of the groups happens.
    """
    order = list(by) + [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order).limit(n)


def sum_of_pairs(a: str | Column, b: str | Column) -> Column:
    """Sum of ``a + b`` over rows where both are non-NULL (a NULL part skips the row)."""
    return F.sum(col_of(a) + col_of(b))
