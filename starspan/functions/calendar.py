"""Calendar expressions: date and time keys, weeks, financial periods and working time."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from starspan.functions.clock import (
    SECONDS_PER_DAY,
    start_of_day,
    seconds_between,
    to_seconds,
)
from starspan.functions.numbers import clamp, int_div

# The date dimension's range, and the key and date of the unknown member used for dates outside it.
CALENDAR_START_DATE = date(1970, 1, 1)
CALENDAR_END_DATE = date(2050, 12, 30)
UNKNOWN_KEY = -1
UNKNOWN_DATE = date(2050, 12, 31)

FINANCIAL_YEAR_START_MONTH = 6
SUNDAY, SATURDAY = 1, 7

_GREGORIAN_CYCLE_YEARS = 400
_WORKING_DAYS_PER_WEEK = 5


@dataclass(frozen=True)
class AnnualDay:
    """A named day that falls on the same date every year."""

    month: int
    day: int
    name: str

    def falls_on(self, day: Column) -> Column:
        """Check whether a date matches this month and day."""
        return (F.month(day) == self.month) & (F.dayofmonth(day) == self.day)


# Holidays are non-working days. Special days are labelled in reports but are not days off.
HOLIDAYS = (AnnualDay(12, 25, "Christmas"),)
SPECIAL_DAYS = (AnnualDay(2, 14, "Valentines Day"),)


def yyyymmdd(day: Column) -> Column:
    """Encode a date as a yyyymmdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_key(time: Column) -> Column:
    """Return the date dimension key, or `UNKNOWN_KEY` for a null or out-of-range date."""
    day = time.cast("date")
    return F.when(
        day.between(CALENDAR_START_DATE, CALENDAR_END_DATE), yyyymmdd(day)
    ).otherwise(UNKNOWN_KEY)


def time_key(time: Column) -> Column:
    """Return the time dimension key (hhmmss), or `UNKNOWN_KEY` for null."""
    hhmmss = F.hour(time) * 10_000 + F.minute(time) * 100 + F.second(time)
    return F.coalesce(hhmmss, F.lit(UNKNOWN_KEY))


def keys_to_timestamp(day: Column, time: Column) -> Column:
    """Convert a date key and a time key to a timestamp, or null if the date is unknown."""
    fields = (
        field.cast("int")
        for key in (day, F.greatest(time, F.lit(0)))
        for field in (int_div(key, 10_000), int_div(key, 100) % 100, key % 100)
    )
    return F.when(day != UNKNOWN_KEY, F.make_timestamp_ntz(*fields))


def week_start(day: Column) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def weeks_between(earlier: Column, later: Column) -> Column:
    """Return the difference between two dates in calendar weeks (Sunday to Saturday)."""
    return int_div(F.datediff(week_start(later), week_start(earlier)), 7).cast("int")


def week_number(day: Column, period: str) -> Column:
    """Return the week of the ``"year"`` or ``"month"``. Week 1 contains day 1, unlike ISO weeks."""
    return weeks_between(F.trunc(day, period), day) + 1


def financial_month(
    day: Column, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Column:
    """Return the month of the financial year, from 1 to 12."""
    return F.pmod(F.month(day) - start_month, F.lit(12)) + 1


def financial_quarter(
    day: Column, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Column:
    """Return the quarter of the financial year, from 1 to 4."""
    return int_div(financial_month(day, start_month) + 2, 3).cast("int")


def financial_year(
    day: Column, start_month: int = FINANCIAL_YEAR_START_MONTH
) -> Column:
    """Return the financial year, identified by the calendar year in which it ends."""
    return F.year(F.add_months(day, (13 - start_month) % 12))


def working_seconds(
    start: Column, end: Column, holidays: Sequence[AnnualDay] = HOLIDAYS
) -> Column:
    """Return the seconds between two whole-second timestamps, excluding weekends and holidays.

    Subtracts two cumulative totals, so the cost does not depend on the length of the interval.
    """
    return _cumulative_working_seconds(end, holidays) - _cumulative_working_seconds(
        start, holidays
    )


def _cumulative_working_seconds(time: Column, holidays: Sequence[AnnualDay]) -> Column:
    """Return the working seconds from the epoch (Monday 0001-01-01) to the timestamp."""
    week_secs = 7 * SECONDS_PER_DAY
    workweek_secs = _WORKING_DAYS_PER_WEEK * SECONDS_PER_DAY
    elapsed = to_seconds(time)
    total = int_div(elapsed, week_secs) * workweek_secs + F.least(
        elapsed % week_secs, F.lit(workweek_secs)
    )
    for holiday in holidays:
        total -= _cumulative_holiday_seconds(holiday, time)
    return total


def _cumulative_holiday_seconds(holiday: AnnualDay, time: Column) -> Column:
    """Return the weekday seconds that fall on a holiday, from year 1 to the timestamp."""
    weekday_flags = (
        date(year, holiday.month, holiday.day).weekday() < _WORKING_DAYS_PER_WEEK
        for year in range(1, _GREGORIAN_CYCLE_YEARS + 1)
    )
    cumulative_days = list(accumulate(weekday_flags, initial=0))
    past_years = F.year(time) - 1
    past_cycle_days = int_div(past_years, _GREGORIAN_CYCLE_YEARS) * cumulative_days[-1]
    current_cycle_days = F.expr(f"array{tuple(cumulative_days)}")[
        past_years % _GREGORIAN_CYCLE_YEARS
    ]

    holiday_date = F.make_date(F.year(time), F.lit(holiday.month), F.lit(holiday.day))
    elapsed = clamp(
        seconds_between(start_of_day(holiday_date), time), 0, SECONDS_PER_DAY
    )
    current_year_secs = F.when(
        F.weekday(holiday_date) < _WORKING_DAYS_PER_WEEK, elapsed
    ).otherwise(0)
    return (past_cycle_days + current_cycle_days) * SECONDS_PER_DAY + current_year_secs
