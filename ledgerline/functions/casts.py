"""Lenient reading of raw text into typed values.

Raw exports are text. A value that cannot be read becomes NULL instead of failing
the job, which is what ``try_cast`` gives. Dates and timestamps are additionally
required to look like ISO text, because Spark's cast also accepts partial forms such
as ``2024`` or ``2024-05`` that a data producer never means as a full date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a time of day after a space or a 'T'.
ISO_DATE_OR_TIMESTAMP = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*$"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: str | Column) -> Column:
    """``yyyy-mm-dd`` (a time part is ignored) as a date; anything else, including impossible days, is NULL."""
    c = _as_col(c)
    return F.when(c.rlike(ISO_DATE_OR_TIMESTAMP), c.try_cast("date"))


def lenient_timestamp(c: str | Column) -> Column:
    """``yyyy-mm-dd hh:mm:ss`` with a space or ``T`` as a ``timestamp_ntz``; anything else is NULL."""
    c = _as_col(c)
    return F.when(c.rlike(ISO_DATE_OR_TIMESTAMP), c.try_cast("timestamp_ntz"))


def lenient_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A decimal number (surrounding spaces ignored), rounded half away from zero to ``scale``."""
    return _as_col(c).try_cast(f"decimal({precision},{scale})")


def lenient_integer(c: str | Column) -> Column:
    """An integer as ``bigint``; decimal text such as ``2.0`` is read too, rounding half away from zero."""
    return _as_col(c).try_cast("decimal(38,0)").try_cast("bigint")
