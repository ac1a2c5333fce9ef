"""Tests for the date and time dimensions."""

from datetime import date

from pyspark.sql import functions as F

from starspan.defaults import REPORT_DATE
from starspan.functions.calendar import AnnualDay
from starspan.operators.calendars import date_dimension, time_dimension
from starspan.sql_text import load_sql
from tests.support import assert_rows, run_sql

TODAY = date(2020, 6, 15)


def test_date_dimension_matches_reference_sql(spark):
    dates_df = date_dimension(spark, REPORT_DATE)
    assert (dates_df.count(), len(dates_df.columns)) == (29_585, 41)
    assert_rows(dates_df, run_sql(load_sql("date_dimension")))


def test_time_dimension_matches_reference_sql(spark):
    assert_rows(time_dimension(spark), run_sql(load_sql("time_dimension")))


def test_weeks_start_on_sunday_and_financial_years_in_june(spark):
    expected = [
        (date(1970, 1, 1), 5, 1, 1, date(1969, 12, 28), 8, 3, 1970, -2633),
        (date(2000, 12, 31), 1, 54, 6, date(2000, 12, 31), 7, 3, 2001, -1015),
        (date(2020, 5, 31), 1, 23, 6, date(2020, 5, 31), 12, 4, 2020, -2),
        (date(2020, 6, 1), 2, 23, 1, date(2020, 5, 31), 1, 1, 2021, -2),
        (date(2020, 6, 13), 7, 24, 2, date(2020, 6, 7), 1, 1, 2021, -1),
        (date(2021, 1, 1), 6, 1, 1, date(2020, 12, 27), 8, 3, 2021, 28),
    ]
    dates_df = date_dimension(spark, TODAY).where(
        F.col("date").isin([row[0] for row in expected])
    )
    week_cols = ("weekday", "week_of_year", "week_of_month", "first_date_of_week")
    financial_cols = ("financial_month", "financial_quarter", "financial_year")
    assert_rows(
        dates_df.select("date", *week_cols, *financial_cols, "week_offset"), expected
    )


def test_holidays_and_financial_year_are_configurable(spark):
    dates_df = date_dimension(
        spark,
        TODAY,
        date(2020, 3, 31),
        date(2020, 4, 1),
        financial_year_start=4,
        holidays=[AnnualDay(4, 1, "Founding Day")],
    )
    assert_rows(
        dates_df.select("date_key", "is_holiday", "holiday_name", "financial_year"),
        [
            (20200331, False, None, 2020),
            (20200401, True, "Founding Day", 2021),
            (-1, None, None, None),
        ],
    )


def test_date_dimension_preserves_legacy_quirks(spark):
    day = date(2019, 8, 20)
    dates_df = date_dimension(spark, TODAY, day, day, legacy=True).where("date_key > 0")
    quarter_cols = ("quarter_name", "first_date_of_quarter", "last_date_of_quarter")
    assert_rows(
        dates_df.select("month_year", "weekday_in_month", *quarter_cols),
        [("AUG2   ", 20, "third", date(2020, 4, 1), date(2020, 6, 30))],
    )


def test_time_dimension_preserves_legacy_quirks(spark):
    expected = [(0, "AM", -3_600), (95959, "AM", 32_399), (120000, "AM", 39_600)]
    times_df = time_dimension(spark, legacy=True).where(
        "time_key IN (0, 95959, 120000, 130000)"
    )
    assert_rows(
        times_df.select("time_key", "am_pm", "elapsed_seconds"),
        [*expected, (130000, "PM", 43_200)],
    )
