"""Scalar rules of the sales mart, written as built-in Spark expressions.

Money is kept in decimals end to end. Every division that feeds a rounded
result is done with integral division on decimals (SQL ``div``), so the
rounding is exact rather than depending on an intermediate scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(num: Column, den: Column) -> Column:
    """Exact integral quotient, truncated toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def divide_round(num: ColumnLike, den: ColumnLike, digits: int = 2, half_even: bool = False) -> Column:
    """``num / den`` rounded to ``digits`` places, computed exactly.

    Halves go away from zero, or to even when ``half_even``. NULL when either
    side is NULL or the denominator is zero. Returns ``decimal(38, digits)``.
    """
    n = _col(num).cast("decimal(38,6)") * F.lit(10**digits)
    d = _col(den).cast("decimal(38,6)")
    abs_n, abs_d = F.abs(n), F.abs(F.when(d != 0, d))
    if half_even:
        q0 = _idiv(abs_n, abs_d)
        rem2 = (abs_n - q0 * abs_d) * 2
        bump = F.when(rem2 > abs_d, 1).when((rem2 == abs_d) & (q0 % 2 == 1), 1).otherwise(0)
        q = q0 + bump
    else:
        q = _idiv(abs_n * 2 + abs_d, abs_d * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = (signed.cast("decimal(38,0)") / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(d != 0, scaled)


def round_money(c: ColumnLike, digits: int = 2) -> Column:
    """Round a decimal half away from zero and widen it to ``decimal(38, digits)``."""
    return F.round(_col(c), digits).cast(f"decimal(38,{digits})")


def round_half_away(c: ColumnLike, digits: int = 2) -> Column:
    """Round half away from zero for any numeric type.

    Computed as ``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`` on the stored
    binary value (so 1.005, stored as 1.00499..., gives 1.0), which is how SQL
    engines round doubles; Spark's ``round`` on a double rounds its decimal text
    instead. For decimals use :func:`round_money`.
    """
    x = _col(c)
    scale = float(10**digits)
    as_double = F.signum(x).cast("long") * F.floor(F.abs(x) * scale + 0.5).cast("long") / scale
    return as_double


def quarter_from_label(label: ColumnLike) -> Column:
    """Quarter number from a label such as ``Q3``: every capital Q removed, then read as an integer.

    A label that is not a whole number after removal (``q3``, ``Q``, ``Q3.5``) gives NULL.
    """
    return F.replace(_col(label), F.lit("Q"), F.lit("")).try_cast("bigint")


def zero_if_null(c: ColumnLike) -> Column:
    """NULL amounts become 0, keeping the column's type."""
    return F.coalesce(_col(c), F.lit(0))


def customer_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First and last name joined by one blank, exactly as stored; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def gross_profit(amount: ColumnLike, cost: ColumnLike) -> Column:
    """Sales amount less total cost; NULL propagates."""
    return _col(amount) - _col(cost)


def net_sales(amount: ColumnLike, returns: ColumnLike) -> Column:
    """Sales amount less returned amount, a NULL return counting as 0. Discounts are not subtracted."""
    return _col(amount) - zero_if_null(returns)


def margin_hundredths(amount: ColumnLike, cost: ColumnLike) -> Column:
    """A line's gross margin percent in whole hundredths, rounded half away from zero.

    ``(amount - cost) / amount * 100`` to 2 places, as an integer count of 0.01.
    NULL unless the amount is positive.
    """
    a, c = _col(amount), _col(cost)
    num = (a - c) * F.lit(10000)
    positive = F.when(a > 0, a)
    q = _idiv(F.abs(num) * 2 + positive, positive * 2)
    return F.when(num < 0, -q).otherwise(q)


def gross_margin_pct(amount: ColumnLike, cost: ColumnLike) -> Column:
    """A line's gross margin percent to 2 places; NULL unless the amount is positive."""
    return (margin_hundredths(amount, cost).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def year_month_label(year: ColumnLike, month: ColumnLike) -> Column:
    """``2021-03`` style label; NULL if either part is NULL."""
    return F.concat(_col(year).cast("string"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0"))


def name_contains_any(name: str, needles: tuple[str, ...]) -> bool:
    """Case-insensitive substring test on a column or table name."""
    lowered = name.lower()
    return any(n in lowered for n in needles)
