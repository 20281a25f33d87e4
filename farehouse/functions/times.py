"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``timestampdiff``, ``date_trunc`` and ``date_format`` pass their input through the session time
zone and shift timestamps that fall into a daylight-saving gap. These expressions use intervals
instead, so they give the same result in every session.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import ColumnOrName, as_column, int_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp(value: date | str) -> Column:
    """Build a timestamp literal; a date is interpreted as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def interval(length: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL '{length.total_seconds():f}' SECOND")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return minutes from ``start`` to ``end``, truncated toward zero: 59 s is 0, -110 s is -1."""
    return int_div(seconds_between(start, end), 60)


def to_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(to_date(ts), "month")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Truncate a timestamp or date to midnight."""
    return to_date(ts).cast("timestamp_ntz")


def floor_to_period(ts: ColumnOrName, period: timedelta) -> Column:
    """Floor ``ts`` to the start of its period, whose length in seconds must evenly divide a day."""
    day_start = truncate_to_day(ts)
    return day_start + interval(period) * int_div(
        seconds_between(day_start, ts), period // SECOND
    )


def format_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as 'YYYY-MM-DD hh:mm:ss', dropping fractional seconds."""
    return floor_to_period(ts, SECOND).cast("string")


@dataclass(frozen=True)
class TimeGrid:
    """Timestamps (ticks) spaced ``step`` apart from ``first`` through ``last``, indexed from 0.

    Jobs that replay many past runs assign each row to the first tick at which it is visible, and
    then aggregate cumulatively over the ticks, instead of scanning the rows once per run.
    """

    first: date | datetime
    last: date | datetime
    step: timedelta

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(
                f"the end, {self.last}, lies before the start, {self.first}"
            )

    @property
    def count(self) -> int:
        return (self.last - self.first) // self.step + 1

    def time_of(self, tick: ColumnOrName) -> Column:
        """Return the timestamp for a tick index."""
        return timestamp(self.first) + interval(self.step) * as_column(tick)

    def first_to_see(self, ts: ColumnOrName) -> Column:
        """Return the index of the earliest tick at or after ``ts``."""
        ts, start = as_column(ts), timestamp(self.first)
        elapsed = seconds_between(start, ts - interval(MICROSECOND))
        return F.when(ts <= start, 0).otherwise(
            int_div(elapsed, self.step // SECOND) + 1
        )
