"""The report screen's filter choices.

``None`` means "no choice made" for every field: all merchants, both
directions, either merchant status (active or inactive) and any non-null
transaction status. Periods are turned into half-open date ranges so that
they can be pushed down to the Parquet scans as raw timestamp ranges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pixledger.functions.dates import month_range, year_range
from pixledger.schemas import DIRECTIONS, MERCHANT_STATUSES


@dataclass(frozen=True)
class Filters:
    """Filter choices; see each report for which of them it applies."""

    year: int
    month: int
    as_of: dt.date
    merchant_name: str | None = None
    direction: str | None = None
    statuses: tuple[str, ...] | None = None
    merchant_status: str | None = None

    @classmethod
    def for_day(cls, as_of: dt.date, **choices) -> "Filters":
        """Filters whose period defaults to the month of ``as_of``.

        A year or month of 0 (or None) also means "the current one", taken
        from ``as_of`` rather than the clock.
        """
        if not choices.get("year"):
            choices["year"] = as_of.year
        if not choices.get("month"):
            choices["month"] = as_of.month
        return cls(as_of=as_of, **choices)

    def directions(self) -> tuple[str, ...]:
        """One direction when one is chosen; both for any other value."""
        return (self.direction,) if self.direction in DIRECTIONS else DIRECTIONS

    def merchant_statuses(self) -> tuple[str, ...]:
        """Active or inactive when chosen; otherwise either of the two."""
        if self.merchant_status in MERCHANT_STATUSES:
            return (self.merchant_status,)
        return MERCHANT_STATUSES

    def status_choice(self) -> tuple[str, ...] | None:
        """Chosen transaction statuses, or None for any non-null status."""
        if self.statuses is None:
            return None
        if isinstance(self.statuses, str):
            return (self.statuses,)
        return tuple(self.statuses)

    def event_month(self) -> tuple[dt.date, dt.date]:
        return month_range(self.year, self.month)

    def event_year(self) -> tuple[dt.date, dt.date]:
        return year_range(self.year)
