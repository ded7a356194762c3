"""Money, rate and range expressions with exact decimal rounding.

Spark rounds decimals half away from zero (``HALF_UP``), exactly. Inputs stay
decimal until the final cast, so no binary floating point enters a rounded
value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int) -> Column:
    """Round to ``scale`` places, half away from zero, typed ``DECIMAL(18, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal(18,{scale})")


def clamp_rounded(c, scale: int) -> Column:
    """Negative values become 0, others are rounded; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(F.round(c, scale)).cast(f"decimal(18,{scale})")


def absolute_rounded(c, scale: int) -> Column:
    """Absolute value, rounded; NULL stays NULL."""
    return F.round(F.abs(_col(c)), scale).cast(f"decimal(18,{scale})")


def guarded_ratio(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded, when the divisor is positive; else 0.

    A NULL divisor gives 0; a NULL dividend over a positive divisor gives NULL.
    The division happens only inside the guard, so ANSI mode never sees a zero
    divisor.
    """
    num, den = _col(numerator), _col(denominator)
    ratio = F.when(den > 0, F.round(num / den, scale)).otherwise(F.lit(0))
    return ratio.cast(f"decimal(18,{scale})")


def null_out_of_range(c, low, high, scale: int) -> Column:
    """NULL outside ``[low, high]`` (both ends allowed), else rounded."""
    c = _col(c)
    return (F.when((c < low) | (c > high), F.lit(None))
            .otherwise(F.round(c, scale)).cast(f"decimal(18,{scale})"))


def daily_rate(amount, daily_level, month_date, scale: int = 2) -> Column:
    """Monthly amount over (daily level x days in that month), guarded as a ratio."""
    amount, level = _col(amount), _col(daily_level)
    days = F.dayofmonth(F.last_day(_col(month_date)))
    return F.when(level > 0, F.round(amount / (level * days), scale)).otherwise(F.lit(0))
