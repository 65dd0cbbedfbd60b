"""Exact rounding of integer ratios.

Averages and percentages in the reports are ratios of integers.  Rounding the
floating-point quotient disagrees between engines near ties, so the ratio is
rounded half away from zero in integer arithmetic and only then turned into a
double: ``sign * ((2*s*|n| + |d|) div (2*|d|)) / s`` with ``s = 10**places``.
"""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num, den, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals.

    NULL when den is 0 or NULL, or num is NULL.
    """
    scale = 10 ** places
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    whole = F.call_function(
        "div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2)
    )
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def percent(num, den, places: int = 1) -> Column:
    """100 * num / den, rounded half away from zero."""
    return rounded_ratio(_col(num).cast("long") * F.lit(100), den, places)
