"""Small Column builders for business rules.

Bands read left to right and the first match wins.  A condition that is
NULL falls through to the next branch, exactly as SQL ``CASE WHEN`` does,
so flags built with :func:`flag` are false on NULL input.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import as_timestamp


def first_match(*branches, otherwise=None) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE otherwise END``."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def flag(cond: Column) -> Column:
    """A boolean that is false, not NULL, when the condition is unknown."""
    return F.coalesce(cond, F.lit(False))


def as_int_flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ts_lit(value) -> Column:
    """A timestamp literal for an ``as_of`` style parameter."""
    return F.lit(as_timestamp(value)).cast("timestamp")


def date_lit(value) -> Column:
    """The UTC calendar date of an ``as_of`` style parameter."""
    ts = as_timestamp(value)
    return F.lit(_dt.date(ts.year, ts.month, ts.day))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def date_key(ts: Column) -> Column:
    """yyyyMMdd integer key of the UTC day of a timestamp or date."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def joined_reasons(sep: str, *branches) -> Column:
    """Join the labels whose condition holds, in order, with ``sep``.

    ``concat_ws`` skips NULLs, so a label whose condition is false or
    unknown simply disappears; no label gives the empty string.
    """
    parts = [F.when(cond, F.lit(label) if isinstance(label, str) else label)
             for cond, label in branches]
    return F.concat_ws(sep, *parts)


def labels_array(*branches) -> Column:
    """Array of the labels whose condition holds, in order (empty if none)."""
    parts = [F.when(cond, F.lit(label)) for cond, label in branches]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())


def null_safe_differs(cols: list[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two aliased row images."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


MONEY = "decimal(38,10)"


def money_sum(col) -> Column:
    """Exact sum of a money column (as DECIMAL), returned as a double.

    Floating-point sums depend on the order rows arrive in; a decimal sum
    does not, so rounded results derived from it are repeatable.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def money_sum_dec(col) -> Column:
    """Exact sum of a money column, kept as DECIMAL for further arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY))


def on_or_after(df, ts_col: str, start: Column, end: Column | None = None,
                day_col: str = "transaction_day"):
    """Rows with ``ts_col`` in [start, end); when the table is partitioned by a
    day column the same bounds are stated on it too, so the scan prunes."""
    cond = F.col(ts_col) >= start
    if end is not None:
        cond = cond & (F.col(ts_col) < end)
    if day_col in df.columns:
        cond = cond & (F.col(day_col) >= F.to_date(start))
        if end is not None:
            cond = cond & (F.col(day_col) <= F.to_date(end))
    return df.where(cond)


def round_ratio(numerator, denominator, scale: int, times: int = 1) -> Column:
    """round(times * numerator / denominator, scale) in DECIMAL, returned as a double.

    Doubles such as 1044.3 / 12 land just below a half (87.02499...), so a
    double round gives 87.02 where exact arithmetic gives 87.03; dividing
    in DECIMAL keeps half-way cases exact.
    """
    n = numerator if isinstance(numerator, Column) else F.col(numerator)
    d = denominator if isinstance(denominator, Column) else F.col(denominator)
    # Types sized so that Spark keeps 14 places in the quotient and 10 after
    # scaling (wide DECIMAL(38, x) operands would be cut to 6 places first).
    quotient = n.cast("decimal(20,4)") / d.cast("decimal(20,8)")
    value = quotient * F.lit(times).cast("decimal(3,0)")
    return F.round(value, scale).cast("double")
