"""Exact decimal arithmetic on columns.

Spark rounds a decimal quotient to six places, which can change a truncated
day count or a half-way rounding.  The helpers here keep quantities as whole
cents in ``decimal(38,0)`` and use integer division, so every result is the
exact rational answer, truncated or rounded as asked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col: Column | str) -> Column:
    """A ``decimal(p,2)`` amount as whole cents in ``decimal(38,0)``."""
    return (_c(col) * 100).cast(WIDE)


def from_cents(col: Column | str, dtype: str = "decimal(20,2)") -> Column:
    """Whole cents back to a two-place decimal, exactly."""
    return (_c(col).cast(WIDE) / 100).cast(dtype)


def div_trunc(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero, as bigint (``den`` non-zero)."""
    return F.call_function("div", num.cast(WIDE), den.cast(WIDE))


def round_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number (``den`` > 0)."""
    a = F.abs(num.cast(WIDE))
    d = den.cast(WIDE)
    q = F.call_function("div", a * 2 + d, d * 2)
    return F.when(num < 0, -q).otherwise(q)


COVER_DAYS = 30
LEAD_DAYS = 7
FLOOR_FACTOR = 2


def reorder_qty(sum_cents: Column, n: Column, threshold: Column,
                cover_days: int = COVER_DAYS, lead_days: int = LEAD_DAYS,
                floor_factor: int = FLOOR_FACTOR) -> Column:
    """Whole units of ``max((cover + lead) * S / n, floor_factor * threshold)``.

    ``S`` is the usage total of the look-back window in cents and ``n`` its
    row count; with no rows the rate is 0.  The maximum is compared by
    cross-multiplication and rounded half away from zero, so it is exact.
    """
    days = cover_days + lead_days
    t_cents = cents(threshold)
    nz = F.coalesce(n, F.lit(0)).cast(WIDE)
    s = F.coalesce(sum_cents, F.lit(0)).cast(WIDE)
    num = F.when(nz > 0, F.greatest(s * days, t_cents * floor_factor * nz)).otherwise(
        F.greatest(F.lit(0).cast(WIDE), t_cents * floor_factor))
    den = F.when(nz > 0, nz * 100).otherwise(F.lit(100).cast(WIDE))
    return round_ratio(num, den)
