"""Numeric column helpers with exact, partition-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy does.

    Scales, rounds to the nearest integer (ties to even) and scales back. This
    matches ``numpy.round`` bit for bit, unlike ``round`` (half up) and
    ``bround`` (which rounds the decimal text of the double).
    """
    scale = float(10**digits)
    return (F.rint(_c(col).cast("double") * F.lit(scale)) / F.lit(scale)).cast("double")


def round_decimal_half_even(col: Column | str, digits: int, precision: int = 38) -> Column:
    """Round an exact decimal half to even and fix its type."""
    return F.bround(_c(col), digits).cast(f"decimal({precision},{digits})")


def exact_mean_half_even(total: Column, count: Column, digits: int = 2) -> Column:
    """total / count rounded once, half to even at ``digits`` decimals, for a total of three decimals.

    Works on whole thousandths, since a decimal division rounds by itself first.
    Null when the count is 0.
    """
    step = F.nullif(count.cast("decimal(20,0)"), F.lit(0)) * F.lit(10 ** (3 - digits))
    thousandths = (total * F.lit(1000)).cast("decimal(38,0)")
    rest = F.pmod(thousandths, step).cast("decimal(38,0)")
    whole = ((thousandths - rest) / step).cast("decimal(38,0)")
    up = (rest * 2 > step) | ((rest * 2 == step) & (F.pmod(whole, F.lit(2)) == 1))
    return ((whole + up.cast("int")).cast("decimal(38,0)") / F.lit(10**digits)).cast(f"decimal(38,{digits})")


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer division rounding toward minus infinity, for integral columns."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a - F.pmod(a, b)) / b).cast("long")


def ceil_div_nonneg(a: Column, b: Column | int) -> Column:
    """Ceiling of a / b for a >= 0 and b > 0, in integer arithmetic."""
    b = F.lit(b) if isinstance(b, int) else b
    return ((a + b - F.lit(1)) / b).cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored toward minus infinity.

    Elapsed time, not a calendar difference: 18:00 to 09:00 two days later is 1
    day. Works on ``timestamp_ntz`` without any time-zone conversion, and is
    negative when ``end`` is earlier (one hour earlier gives -1).
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(24,6)")
    return F.floor(seconds / F.lit(86400)).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_double(col: Column | str) -> Column:
    """Mean of a column as double: exact sum over the non-null count.

    ``avg`` on a decimal keeps only four extra decimals; summing exactly and
    dividing once keeps full double precision.
    """
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
