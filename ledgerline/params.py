"""Run parameters shared by every layer."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def _utc_now() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime(TS_FORMAT)


@dataclass(frozen=True)
class RunParams:
    """Everything a run needs besides its input tables.

    ``run_ts`` is the run's wall-clock time in UTC as ``yyyy-mm-dd hh:mm:ss``. It is
    fixed once per run so every table written by the run carries the same ``load_ts``,
    and checks that compare against "now" are reproducible.
    """

    run_ts: str = field(default_factory=_utc_now)
    start_date: str = "2024-01-01"
    end_date: str = "2024-12-31"
    tier_high_value: Decimal = Decimal("1000")
    tier_medium_value: Decimal = Decimal("500")
    flag_discount_threshold: Decimal = Decimal("0.30")
    flag_shipping_pct: Decimal = Decimal("0.10")
    sk_delimiter: str = "||"

    def __post_init__(self) -> None:
        _dt.datetime.strptime(self.run_ts, TS_FORMAT)
        for name in ("tier_high_value", "tier_medium_value", "flag_discount_threshold", "flag_shipping_pct"):
            value = getattr(self, name)
            if not isinstance(value, Decimal):
                object.__setattr__(self, name, Decimal(str(value)))

    def at(self, run_ts: str) -> "RunParams":
        """The same parameters at another run time."""
        return replace(self, run_ts=run_ts)

    def with_window(self, start_date: str, end_date: str) -> "RunParams":
        return replace(self, start_date=start_date, end_date=end_date)

    @property
    def run_date(self) -> _dt.date:
        return _dt.datetime.strptime(self.run_ts, TS_FORMAT).date()

    def load_ts(self) -> Column:
        """The run time as a ``timestamp_ntz`` literal, independent of the session time zone."""
        return F.lit(self.run_ts).cast("timestamp_ntz")


DEFAULT_RUN_TS = "2025-01-06 06:00:00"
