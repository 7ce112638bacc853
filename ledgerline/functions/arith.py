"""Division and rounding that stay exact on decimals.

Reports round money and percentages half away from zero to two places. Spark's
decimal division keeps only as many fractional digits as the operand precisions
allow, so operands are first narrowed to ``decimal(20, s)``: that leaves 18 or more
fractional digits in the quotient, far more than needed to round correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column, default: Column | None = None) -> Column:
    """``numerator / denominator``, or ``default`` (NULL) when the denominator is NULL or 0.

    A NULL numerator over a usable denominator stays NULL.
    """
    n, d = _as_col(numerator), _as_col(denominator)
    fallback = default if default is not None else F.lit(None)
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def exact_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2, digits: int = 20) -> Column:
    """Decimal quotient of values with ``digits`` digits; NULL on a zero or NULL denominator.

    Values of 20 digits leave at least 18 fractional digits, those of 28 leave 10. A value that
    does not fit gives NULL.
    """
    n = _as_col(numerator).try_cast(f"decimal({digits},{scale})")
    d = _as_col(denominator).try_cast(f"decimal({digits},{scale})")
    return safe_divide(n, d)


def rounded_ratio(numerator: str | Column, denominator: str | Column, factor: int, places: int) -> Column:
    """The quotient times ``factor``, rounded; sums too large for the exact form use wider operands."""
    exact, wide = (exact_ratio(numerator, denominator, digits=digits) for digits in (20, 28))
    return F.coalesce(*(F.round(x * factor, places).cast(f"decimal(38,{places})") for x in (exact, wide)))


def pct(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``100 × numerator ÷ denominator`` rounded half away from zero, as ``decimal(38, places)``."""
    return rounded_ratio(numerator, denominator, 100, places)


def rounded_mean(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """``total ÷ count`` rounded to ``places``: a mean computed from an exact sum and count."""
    return rounded_ratio(total, count, 1, places)


def money(c: str | Column) -> Column:
    """Round to cents and widen to the report money type ``decimal(38,2)``."""
    return F.round(_as_col(c), 2).cast("decimal(38,2)")
