"""Date windows and calendar periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validate_window(start_date: str, end_date: str) -> tuple[_dt.date, _dt.date]:
    """Parse an inclusive ``yyyy-mm-dd`` window, raising ``ValueError`` if it is reversed.

    This runs on the client before any plan is built, so a bad window never reads data.
    """
    start = _dt.date.fromisoformat(start_date)
    end = _dt.date.fromisoformat(end_date)
    if start > end:
        raise ValueError(f"date window start {start_date} is after its end {end_date}")
    return start, end


def date_range_filter(df: DataFrame, column: str, start_date: str, end_date: str) -> DataFrame:
    """Rows whose ``column`` lies in the inclusive window; NULL dates are excluded."""
    start, end = validate_window(start_date, end_date)
    c = F.col(column).cast("date")
    return df.where(c.between(F.lit(start), F.lit(end)))


_PERIODS = {"day", "week", "month", "quarter", "year"}


def period_start(c: str | Column, part: str) -> Column:
    """First day of the calendar ``part`` (day, week, month, quarter, year) containing the date."""
    part = part.lower()
    if part not in _PERIODS:
        raise ValueError(f"unsupported date part {part!r}; expected one of {sorted(_PERIODS)}")
    col = F.col(c) if isinstance(c, str) else c
    if part == "day":
        return col.cast("date")
    return F.trunc(col.cast("date"), part)
