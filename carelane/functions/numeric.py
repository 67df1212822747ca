"""Numeric helpers: exact rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as a double.

    Rounding a double directly rounds its binary approximation; going through
    a decimal first makes ``1.005`` round to ``1.01`` as written.
    """
    return F.round(value.cast("decimal(38,12)"), places).cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def percent_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """100 × num / den for integer num and den, rounded half away from zero, exactly.

    Integer division does the rounding, so no binary fraction is involved:
    ``sign(num) * floor((2·|num|·100·10^p + den) / (2·den)) / 10^p``.
    NULL when den is 0.
    """
    scale = 100 * 10 ** places
    n = num.cast("long")
    d = den.cast("long")
    numer = (F.abs(n).cast("decimal(38,0)") * F.lit(2 * scale) + d).cast("decimal(38,0)")
    rounded = F.call_function("div", numer, (d * 2).cast("decimal(38,0)"))
    return F.when(d != 0, (F.signum(n) * rounded / F.lit(10 ** places)).cast("double"))
