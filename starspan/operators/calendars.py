"""The date and time dimensions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions import calendar
from starspan.functions.calendar import AnnualDay
from starspan.functions.clock import SECONDS_PER_DAY, from_seconds
from starspan.functions.numbers import int_div
from starspan.sources.tables import union_all

# English ordinal suffixes by day of month; all remaining days use "th".
_DAY_SUFFIXES = {"st": (1, 21, 31), "nd": (2, 22), "rd": (3, 23)}

# Quarter names, and their spelling in legacy warehouses.
_QUARTER_NAMES = ("First", "Second", "Third", "Fourth")
_LEGACY_QUARTER_NAMES = ("First", "second", "third", "fourth")

# These dimensions are small, so the file count is fixed regardless of cluster size.
_NUM_FILES = 4


def date_dimension(
    spark: SparkSession,
    as_of: date,
    start_date: date = calendar.CALENDAR_START_DATE,
    end_date: date = calendar.CALENDAR_END_DATE,
    *,
    financial_year_start: int = calendar.FINANCIAL_YEAR_START_MONTH,
    holidays: Sequence[AnnualDay] = calendar.HOLIDAYS,
    special_days: Sequence[AnnualDay] = calendar.SPECIAL_DAYS,
    legacy: bool = False,
) -> DataFrame:
    """Build one row per day, keyed by yyyymmdd, plus the unknown member for open-ended intervals.

    Args:
        as_of: Reference date for the ``*_offset`` columns; past periods have negative offsets.
        legacy: Reproduce legacy warehouse quirks: the quarter bounds of ``as_of`` on
            every row, ``month_year`` truncated to four characters, the day of the month as
            ``weekday_in_month``, and lowercase quarter names.
    """
    day, reference_date = F.col("date"), F.lit(as_of)
    columns = {
        "date_key": calendar.yyyymmdd(day),
        "date": day,
        **_day_columns(day),
        **_month_and_year_columns(day),
        "is_weekend": F.dayofweek(day).isin(calendar.SATURDAY, calendar.SUNDAY),
        "is_holiday": _lookup_day_name(day, holidays).isNotNull(),
        "holiday_name": _lookup_day_name(day, holidays),
        "special_day": _lookup_day_name(day, special_days),
        "financial_year": calendar.financial_year(day, financial_year_start),
        "financial_quarter": calendar.financial_quarter(day, financial_year_start),
        "financial_month": calendar.financial_month(day, financial_year_start),
        **_period_bounds(day, "year", months=12),
        **_period_bounds(day, "quarter", months=3),
        **_period_bounds(day, "month", months=1),
        "first_date_of_week": calendar.week_start(day),
        "last_date_of_week": F.date_add(calendar.week_start(day), 6),
        **_period_offsets(reference_date, day),
    }
    if legacy:
        columns |= {
            **_period_bounds(reference_date, "quarter", months=3),
            "month_year": F.rpad(F.substring(columns["month_year"], 1, 4), 7, " "),
            "weekday_in_month": F.dayofmonth(day),
            "quarter_name": F.element_at(
                F.lit([*_LEGACY_QUARTER_NAMES]), F.quarter(day)
            ),
        }
    days = (
        spark.range(0, (end_date - start_date).days + 1, numPartitions=_NUM_FILES)
        .select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date"))
        .select(*(value.alias(name) for name, value in columns.items()))
    )
    return with_unknown_member(
        days, date_key=calendar.UNKNOWN_KEY, date=calendar.UNKNOWN_DATE
    )


def time_dimension(spark: SparkSession, *, legacy: bool = False) -> DataFrame:
    """Build one row per second of the day, keyed by hhmmss, plus the unknown member.

    Args:
        legacy: Reproduce legacy warehouse quirks: elapsed time is measured from 01:00, and
            12:00 to 12:59 is labeled AM.
    """
    time = F.col("time")
    hour = F.hour(time)
    minute = F.minute(time)
    second = F.second(time)
    elapsed_hours = hour - 1 if legacy else hour
    formatted_time = F.format_string("%02d:%02d:%02d", hour, minute, second)
    columns = {
        "time_key": calendar.time_key(time),
        "time": formatted_time,
        "hour12": (hour + 11) % 12 + 1,
        "hour24": hour,
        "minute_of_hour": minute,
        "second_of_minute": second,
        "elapsed_minutes": elapsed_hours * 60 + minute,
        "elapsed_seconds": elapsed_hours * 3_600 + minute * 60 + second,
        "am_pm": F.when(elapsed_hours < 12, "AM").otherwise("PM"),
        "hhmmss": formatted_time,
    }
    seconds = (
        spark.range(0, SECONDS_PER_DAY, numPartitions=_NUM_FILES)
        .select(from_seconds(F.col("id")).alias("time"))
        .select(*(value.alias(name) for name, value in columns.items()))
    )
    return with_unknown_member(seconds, time_key=calendar.UNKNOWN_KEY)


def with_unknown_member(dimension: DataFrame, **values) -> DataFrame:
    """Add one row with the given values and nulls in all other columns."""
    member = dimension.sparkSession.range(0, 1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return union_all([dimension, member])


def _day_columns(day: Column) -> dict[str, Column]:
    day_of_month = F.dayofmonth(day)
    suffixes = (
        F.when(day_of_month.isin(*days), suffix)
        for suffix, days in _DAY_SUFFIXES.items()
    )
    return {
        "day": day_of_month,
        "day_suffix": F.coalesce(*suffixes, F.lit("th")),
        "weekday": F.dayofweek(day),
        **_name_columns("weekday_name", F.date_format(day, "EEEE")),
        "weekday_in_month": int_div(day_of_month + 6, 7).cast("int"),
        "day_of_year": F.dayofyear(day),
        "week_of_month": calendar.week_number(day, "month"),
        "week_of_year": calendar.week_number(day, "year"),
    }


def _month_and_year_columns(day: Column) -> dict[str, Column]:
    return {
        "month": F.month(day),
        **_name_columns("month_name", F.date_format(day, "MMMM")),
        "quarter": F.quarter(day),
        "quarter_name": F.element_at(F.lit([*_QUARTER_NAMES]), F.quarter(day)),
        "year": F.year(day),
        "mmyyyy": F.date_format(day, "MMyyyy"),
        "month_year": F.upper(F.date_format(day, "MMMyyyy")),
    }


def _name_columns(column: str, name: Column) -> dict[str, Column]:
    return {
        column: name,
        f"{column}_short": F.upper(F.substring(name, 1, 3)),
        f"{column}_first_letter": F.substring(name, 1, 1),
    }


def _lookup_day_name(day: Column, annual_days: Sequence[AnnualDay]) -> Column:
    names = (
        F.when(annual_day.falls_on(day), annual_day.name) for annual_day in annual_days
    )
    return F.coalesce(*names, F.lit(None).cast("string"))


def _period_bounds(day: Column, period: str, months: int) -> dict[str, Column]:
    start_date = F.trunc(day, period)
    end_date = F.date_sub(F.add_months(start_date, months), 1)
    return {f"first_date_of_{period}": start_date, f"last_date_of_{period}": end_date}


def _period_offsets(reference_date: Column, day: Column) -> dict[str, Column]:
    """Return the signed number of period boundaries between ``reference_date`` and ``day``."""
    years = F.year(day) - F.year(reference_date)
    return {
        "year_offset": years,
        "quarter_offset": years * 4 + F.quarter(day) - F.quarter(reference_date),
        "month_offset": years * 12 + F.month(day) - F.month(reference_date),
        "week_offset": calendar.weeks_between(reference_date, day),
        "day_offset": F.datediff(day, reference_date),
    }
