"""Rounding rules used in reports.

Spark's ``round`` and ``bround`` work on the decimal text of a double, so
``bround(1.015, 2)`` gives 1.02. Reports here round the binary value instead,
as NumPy and DuckDB do: scale, round half to even with ``rint``, scale back.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals (binary value)."""
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column) -> Column:
    """Round a double half away from zero to an integer-valued double."""
    return F.signum(c) * F.floor(F.abs(c) + F.lit(0.5))
