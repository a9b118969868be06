"""Helpers for calendar quarters and UTC timestamps, independent of the session time zone."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    lit,
    lpad,
    make_date,
    replace,
    translate,
    when,
)

QUARTER_PATTERN = "([0-9]{4}|[0-9]{2})[qQ]([1-4])"


def utc_now() -> datetime:
    """Return the current time as naive UTC, the storage convention for all timestamps."""
    return as_utc(datetime.now(UTC))


def as_utc(moment: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive input is assumed to be UTC."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the local time zone shift of plain ``F.lit``."""
    return lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Quarter:
    """A calendar quarter used as a job parameter."""

    year: int
    number: int

    @classmethod
    def parse(cls, label: str) -> "Quarter":
        """Parse a quarter label such as ``2024q4`` or ``24Q4``."""
        match = re.fullmatch(QUARTER_PATTERN, label)
        if match is None:
            raise ValueError(
                f"Expected a quarter such as 2024q4 or 24q4, got {label!r}"
            )
        year, number = match.groups()
        return cls(int(year if len(year) == 4 else f"20{year}"), int(number))

    @property
    def first_day(self) -> date:
        return date(self.year, 3 * self.number - 2, 1)

    @property
    def last_day(self) -> date:
        next_quarter = Quarter(self.year + self.number // 4, self.number % 4 + 1)
        return next_quarter.first_day - timedelta(days=1)

    def holds(self, compact_date: Column) -> Column:
        """Check whether a yyyyMMdd string falls within this quarter."""
        start, end = (lit(f"{day:%Y%m%d}") for day in (self.first_day, self.last_day))
        return compact_date_between(compact_date, start, end)


def compact_date_between(value: Column, start: Column, end: Column) -> Column:
    """Check whether ``value`` is eight digits and lexicographically within ``[start, end]``."""
    return value.between(start, end) & value.rlike(r"\A\d{8}\z")


def normalize_quarter(label: Column) -> Column:
    """Normalize labels such as ``24Q4`` to ``2024q4``. Invalid labels become null."""
    is_quarter = label.rlike(rf"\A{QUARTER_PATTERN}\z")
    return when(is_quarter, lpad(translate(label, "Q", "q"), 6, "20"))


def quarter_bounds(quarter: Column) -> tuple[Column, Column]:
    """Return the first and last day of a normalized quarter as yyyyMMdd strings."""
    year = quarter.substr(1, 4)
    number = quarter.substr(6, 1).cast("int")
    first_day = make_date(year.cast("int"), 3 * number - 2, lit(1))
    last_day = F.last_day(add_months(first_day, 2))
    return _format_compact_date(first_day), _format_compact_date(last_day)


def _format_compact_date(day: Column) -> Column:
    return replace(day.cast("string"), lit("-"))
