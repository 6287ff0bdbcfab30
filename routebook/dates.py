"""Run dates and date ranges. Jobs never read the clock directly, so runs are reproducible."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col, to_date

from routebook.functions.clock import timestamp_ntz_literal

BUSINESS_ZONE = "America/Mexico_City"
RUN_TIME = time(7)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, plus individual dates in ``further``.

    A bound of ``None`` leaves that end unbounded.
    """

    first: date | None = None
    last: date | None = None
    further: frozenset[date] = frozenset()

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def of(cls, day: date) -> DayRange:
        return cls(day, day)

    @property
    def is_one_day(self) -> bool:
        return self.first is not None and {self.last, *self.further} == {self.first}

    def plus(self, days: Iterable[date]) -> DayRange:
        return replace(self, further=self.further.union(days))

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (
            self.last or date.max
        ) or day in self.further

    def between_midnights(self, column: str) -> Column:
        """Return a predicate for timestamps from 00:00 on ``first`` through 00:00 on ``last``."""
        in_range = col(column) <= timestamp_ntz_literal(self.last)
        return (
            in_range & (col(column) >= timestamp_ntz_literal(self.first))
            if self.first
            else in_range
        )

    def covers(self, column: str) -> Column:
        """Return a predicate for timestamps on any day in the range; nulls never match.

        The column is compared directly with the bounds to allow predicate pushdown.
        """
        timestamp = col(column)
        in_range = timestamp.isNotNull()
        if self.first:
            in_range &= timestamp >= timestamp_ntz_literal(self.first)
        if self.last:
            in_range &= timestamp < timestamp_ntz_literal(self.last + timedelta(days=1))
        if self.further:
            bounding_range = DayRange(min(self.further), max(self.further))
            in_range |= bounding_range.covers(column) & to_date(column).isin(
                sorted(self.further)
            )
        return in_range


ALL_DAYS = DayRange()


@dataclass(frozen=True)
class RunDates:
    """A job's run date and the business days it loads.

    ``days`` is the load window for daily facts. ``refresh_days`` is a longer lookback window
    for facts whose rows often arrive a day late.
    """

    today: date
    days: DayRange
    refresh_days: DayRange

    @classmethod
    def on(
        cls,
        today: date | None = None,
        *,
        business_day: date | None = None,
        refresh_from: date | None = None,
    ) -> RunDates:
        """Build daily run dates, by default for today (business time zone), loading yesterday."""
        today = today or datetime.now(ZoneInfo(BUSINESS_ZONE)).date()
        business_day = business_day or today - timedelta(days=1)
        refresh_from = refresh_from or business_day - timedelta(days=1)
        return cls(
            today, DayRange.of(business_day), DayRange(refresh_from, business_day)
        )

    def loading(self, days: DayRange) -> RunDates:
        """Return a copy configured to backfill ``days``."""
        return replace(self, days=days, refresh_days=days)

    def days_ago(self, num_days: int) -> date:
        return self.today - timedelta(days=num_days)

    @property
    def business_day(self) -> date:
        """The last day the run loads, used as the snapshot and archive date."""
        return self.days.last or self.days_ago(1)

    @property
    def cutoff(self) -> datetime:
        """The scheduled run time; documents that arrive later belong to the next run."""
        return datetime.combine(self.today, RUN_TIME)
