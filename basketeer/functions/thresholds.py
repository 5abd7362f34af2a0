"""Support thresholds as exact integer basket counts.

A fractional support ``s`` over ``N`` baskets becomes ``ceil(s * N)`` computed
on the exact decimal value of ``s`` (0.003 is 3/1000, not the nearest double),
so a threshold never drifts by one basket through floating-point rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def support_fraction(min_support) -> Fraction:
    """The exact rational value of a support written as a decimal."""
    frac = Fraction(str(min_support))
    if not 0 < frac <= 1:
        raise ValueError(f"min_support must be in (0, 1], got {min_support!r}")
    return frac


def count_threshold(n_baskets: int, min_support=None, min_count=None,
                    floor: int | None = None) -> int:
    """Resolve exactly one of ``min_support`` and ``min_count`` to a basket count."""
    if (min_support is None) == (min_count is None):
        raise ValueError("give exactly one of min_support and min_count")
    if min_count is not None:
        if int(min_count) != min_count or min_count < 1:
            raise ValueError(f"min_count must be a positive integer, got {min_count!r}")
        value = int(min_count)
    else:
        frac = support_fraction(min_support)
        value = -((-frac.numerator * n_baskets) // frac.denominator)
    if floor is not None:
        value = max(floor, value)
    return value


def _wide(x) -> Column:
    if isinstance(x, Column):
        return x.cast(_WIDE)
    if isinstance(x, str):
        return F.col(x).cast(_WIDE)
    return F.lit(int(x)).cast(_WIDE)


def ceil_scaled(count, numerator, denominator) -> Column:
    """``ceil(count * numerator / denominator)`` in exact integer arithmetic.

    The product is formed as ``decimal(38,0)``, so it cannot overflow 64 bits.
    The remainder is taken first, which makes the division exact; the
    quotient then fits a ``bigint`` again.
    """
    num = _wide(count) * _wide(numerator)
    den = _wide(denominator)
    remainder = num % den
    quotient = ((num - remainder) / den).cast("bigint")
    return quotient + F.when(remainder > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def scaled_group_threshold(n_group, min_support, floor: int | None = None) -> Column:
    """Per-group threshold ``ceil(min_support * n_group)``, at least ``floor``."""
    frac = support_fraction(min_support)
    value = ceil_scaled(n_group, frac.numerator, frac.denominator)
    if floor is not None:
        value = F.greatest(F.lit(floor).cast("bigint"), value)
    return value
