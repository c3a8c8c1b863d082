"""Column functions for fill rates, sell-outs and output rounding.

All rounding is half away from zero and happens once, at output.  Where the
inputs are integers the rounding is done in exact integer arithmetic so a
figure such as 1803 of 2000 (90.15%) always rounds to 90.2.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.schemas import SELLOUT_THRESHOLD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when either is null or the divisor is 0."""
    return _col(num).cast("double") / F.nullif(_col(den), F.lit(0)).cast("double")


def fill_rate(value: Column | str = "attendance", capacity: Column | str = "capacity") -> Column:
    """Attendance over capacity as an unrounded fraction; null for a null input or zero capacity."""
    return safe_divide(value, capacity)


def _whole_quotient(num: Column, den: Column) -> Column:
    """The integer part of a ratio of decimals; dividing what is left after the remainder is exact."""
    return (num - num % den) / den


def _round_ratio_half_up(num: Column, den: Column, scale: int) -> Column:
    """round(num / den, scale) half away from zero, exactly, for integer num and den."""
    factor = 10**scale
    n = num.cast("decimal(38,0)") * F.lit(2 * factor)
    d = den.cast("decimal(38,0)")
    q = _whole_quotient(F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(factor))).cast("double")


def fill_rate_pct(value: Column | str = "attendance", capacity: Column | str = "capacity",
                  digits: int = 1) -> Column:
    """100 * value / capacity rounded to ``digits`` places, multiplying before dividing.

    Exact for integer inputs; null when either input is null or capacity is 0.
    """
    v, c = _col(value), _col(capacity)
    return F.when(c != 0, _round_ratio_half_up(v * F.lit(100), c, digits))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero (Spark's ``round``), as a double."""
    return F.round(_col(c), digits).cast("double")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """round(total / count, 0) half away from zero as a bigint, exact for integer totals."""
    t, n = _col(total), _col(count)
    return F.when(n != 0, _round_ratio_half_up(t, n, 0).cast("bigint"))


def sellout_flag(value: Column | str = "attendance", capacity: Column | str = "capacity",
                 threshold: str = SELLOUT_THRESHOLD) -> Column:
    """1 when value >= threshold * capacity compared exactly (no rounding), else 0; nulls give 0.

    The threshold is taken as an exact fraction p/q and the test is value * q >= capacity * p
    in integer arithmetic, so 49750 of 50000 is a sell-out at 0.995 and 49749 is not.
    """
    p, q = Decimal(threshold).as_integer_ratio()
    lhs = _col(value).cast("decimal(38,0)") * F.lit(q)
    rhs = _col(capacity).cast("decimal(38,0)") * F.lit(p)
    return F.when(F.coalesce(lhs >= rhs, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def single_value(c: Column | str) -> Column:
    """Aggregate: the group's value as text if it is single-valued (null counting as a value), else '*'.

    Identical repeats keep their value; a group mixing two values, or a value and null, shows '*'.
    """
    x = _col(c)
    non_null = F.count(x)
    all_rows = F.count(F.lit(1))
    single = ((non_null == 0) | ((non_null == all_rows) & (F.min(x) == F.max(x))))
    return F.when(single, F.min(x).cast("string")).otherwise(F.lit("*"))


def ratio_half_even(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """round(num / den, digits) half to even, exactly, for integer num and den; null for den 0."""
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    an = F.abs(n) * F.lit(10**digits)
    ad = F.abs(d)
    q = _whole_quotient(an, ad)
    r2 = (an - q * ad) * F.lit(2)
    up = (r2 > ad) | ((r2 == ad) & (F.pmod(q, F.lit(2)) == 1))
    mag = F.when(up, q + 1).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -mag).otherwise(mag)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**digits)))
