"""Exact decimal rounding, half away from zero.

Averages of doubles rounded with ``round(avg(x), 2)`` can land on the wrong side of a
half-way point, because the mean is computed in binary floating point.  The measures in
the export have a known number of decimals (calories are whole, durations and BMI have
two, weights one), so they are summed exactly as integers in units of their last decimal
(``decimal(38,0)``) and the quotient is rounded with integer division:

    round(N / D, d) = sign(N) * ((2 * |N| * 10^d + D) div (2 * D)) / 10^d

Everything stays inside Spark's codegen; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

DEC0 = DecimalType(38, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def units(c: str | Column, scale: int) -> Column:
    """``c * 10^scale`` as an exact integer-valued ``decimal(38,0)``.

    For a double with at most ``scale`` decimals, rounding the scaled double recovers the
    exact integer (e.g. ``1.15 * 100 = 114.999..`` becomes 115).
    """
    c = _col(c)
    if scale == 0:
        return F.round(c).cast(DEC0)
    return F.round(c * F.lit(10**scale)).cast(DEC0)


def ratio_round(num: Column, den: Column, digits: int) -> Column:
    """Round ``num / den`` to ``digits`` decimals, half away from zero, exactly.

    ``num`` and ``den`` must be integer-valued (decimal(38,0) or long); ``den`` > 0.
    NULL when either side is NULL or ``den`` is 0.
    """
    n = num.cast(DEC0)
    d = den.cast(DEC0)
    scaled = F.abs(n) * F.lit(10**digits).cast(DEC0)
    q = F.call_function("div", scaled * F.lit(2).cast(DEC0) + d, d * F.lit(2).cast(DEC0))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(10**digits)))


def avg_exact(c: str | Column, scale: int, digits: int) -> Column:
    """Aggregate: mean of ``c`` (at most ``scale`` decimals), rounded to ``digits``.

    NULL over an empty group, like ``avg``.
    """
    c = _col(c)
    total = F.sum(units(c, scale))
    n = F.count(c).cast(DEC0) * F.lit(10**scale).cast(DEC0)
    return ratio_round(total, n, digits)


def sum_exact(c: str | Column, scale: int, digits: int) -> Column:
    """Aggregate: exact sum of ``c`` (at most ``scale`` decimals), rounded to ``digits``."""
    total = F.sum(units(c, scale))
    return ratio_round(total, F.lit(10**scale), digits)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round an arbitrary double half away from zero (Spark's ``round`` on doubles)."""
    return F.round(_col(c), digits)
