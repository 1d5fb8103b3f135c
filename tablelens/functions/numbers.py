"""Exact arithmetic helpers.

Statistics over one-decimal ratings are defined on the decimal values (6.1, not its binary
neighbour) and rounded with halves to even. Spark's ``round`` rounds halves up and a
double-based ``bround`` mis-rounds values such as 1.015, so means and quantiles are carried
as DECIMAL and rounded with the helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_decimal(c: Column, scale: int, precision: int = 18) -> Column:
    """A numeric column as DECIMAL(precision, scale).

    Doubles convert through their shortest decimal form, so 6.1 becomes exactly 6.1.
    """
    return c.cast(f"decimal({precision},{scale})")


def floor_to_multiple(c: Column, width: int) -> Column:
    """Round down to a multiple of ``width`` (1999 -> 1990, -5 -> -10 for width 10)."""
    return c - F.pmod(c, F.lit(width))


def floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for integral DECIMAL or bigint a and positive b, computed exactly."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def round_half_even(c: Column, places: int) -> Column:
    """Round a DECIMAL column to ``places`` with halves to even, exactly, as a double."""
    return F.bround(c, places).cast("double")


def round_ratio_half_even(num: Column, den: Column, num_scale: int, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals with halves to even, exactly.

    ``num`` is a DECIMAL with ``num_scale`` decimals (for example a sum of one-decimal
    ratings) and ``den`` a positive count. The quotient is formed in integers so that a
    value just above or below a half is never mistaken for the half itself.
    """
    units = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    a = units * F.lit(10 ** max(places - num_scale, 0))
    b = den.cast("decimal(20,0)") * F.lit(10 ** max(num_scale - places, 0))
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    rem = F.pmod(a, b)
    quo = ((a - rem) / b).cast("decimal(38,0)")
    twice = rem * 2
    up = (twice > b) | ((twice == b) & (F.pmod(quo, F.lit(2)) != 0))
    rounded = quo + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(den > 0, (rounded / F.lit(10 ** places)).cast("double"))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of values whose exact DECIMAL sum is ``total``, as a DECIMAL with 17 decimals.

    Use it to rank groups: equal rational means give equal keys, so ties fall to the
    explicit tie-breaker rather than to floating-point noise.
    """
    return F.when(count > 0, total.cast("decimal(24,4)") / count.cast("decimal(12,0)"))
