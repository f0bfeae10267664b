"""Date expressions. Timestamps are naive store-local time, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_TIME_ZONE = "+05:30"


def as_datetime(moment: date) -> datetime:
    """Convert `moment` to a naive datetime, treating a date as midnight."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    if moment.tzinfo is not None:
        raise ValueError(
            f"{moment} has a time zone; give times in store time, without one"
        )
    return moment


def month_start_before(day: date, months: int) -> date:
    """Return the first day of the month `months` months before `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(moment: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. Comparing it to a plain column allows row group pruning."""
    return F.lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def day_of(column: str) -> Column:
    """Cast a timestamp to a date."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")


def in_days_before(column: str, today: date, days: int) -> Column:
    """Check whether `column` falls in the `days` full days before `today` (exclusive)."""
    return (F.col(column) >= F.lit(today - timedelta(days))) & (
        F.col(column) < F.lit(today)
    )


def within_days_from(column: str, today: date, days: int) -> Column:
    """Check whether a date falls between `today` and `days` days later, inclusive."""
    return F.col(column).between(F.lit(today), F.lit(today + timedelta(days)))


@dataclass(frozen=True)
class Period:
    """A reporting period with inclusive bounds. A date-only end means 00:00 on that date."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if as_datetime(self.start) > as_datetime(self.end):
            raise ValueError(
                f"the period starts ({self.start}) after it ends ({self.end})"
            )

    def has_begun_at(self, column: str) -> Column:
        """Check whether a date or timestamp is at or after the start."""
        return F.col(column) >= timestamp_ntz_literal(self.start)

    def has_not_ended_at(self, column: str) -> Column:
        """Check whether a date or timestamp is at or before the end."""
        return F.col(column) <= timestamp_ntz_literal(self.end)

    def contains(self, column: str) -> Column:
        """Check whether a date or timestamp falls within the period."""
        return self.has_begun_at(column) & self.has_not_ended_at(column)
