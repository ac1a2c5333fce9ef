"""Edge case tests for column functions."""

from datetime import date, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from starspan.functions import calendar, clock, numbers, text
from starspan.functions.rows import fingerprint
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows


def assert_column_function(spark, function, types: str, cases: dict) -> None:
    """Assert that a column function returns the expected result for each case's arguments."""
    expected_by_args = {
        args if isinstance(args, tuple) else (args,): expected
        for args, expected in cases.items()
    }
    schema = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(types.split())
    )
    df = create_literal_df(spark, expected_by_args, schema)
    results = df.withColumn("result", function(*map(F.col, df.columns))).collect()
    assert {row[:-1]: row.result for row in results} == expected_by_args


def test_round_to_second_rounds_half_up_and_rolls_over_date(spark):
    cases = {
        datetime(2023, 12, 31, 23, 59, 59, 499_999): datetime(2023, 12, 31, 23, 59, 59),
        datetime(2023, 12, 31, 23, 59, 59, 500_000): datetime(2024, 1, 1),
        datetime(1960, 5, 5, 0, 0, 0, 500_000): datetime(1960, 5, 5, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30, 0, 700_000): datetime(2024, 3, 10, 2, 30, 1),
        None: None,
    }
    assert_column_function(spark, clock.round_to_second, "timestamp_ntz", cases)


def test_timestamp_differences_ignore_daylight_saving(spark):
    dst_interval = (datetime(2024, 3, 10), datetime(2024, 3, 11, 12))
    assert_column_function(
        spark,
        clock.seconds_between,
        "timestamp_ntz timestamp_ntz",
        {dst_interval: 129_600},
    )
    assert_column_function(
        spark, clock.days_between, "timestamp_ntz timestamp_ntz", {dst_interval: 1.5}
    )


def test_floor_timestamp_rounds_down_before_epoch(spark):
    cases = {datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23)}
    assert_column_function(
        spark, lambda ts: clock.floor_timestamp(ts, 3_600), "timestamp_ntz", cases
    )


def test_date_and_time_keys_fall_back_to_unknown_member(spark):
    cases = {
        datetime(1970, 1, 1): [19700101, 0],
        datetime(2050, 12, 30, 9, 59, 59): [20501230, 95959],
        datetime(2050, 12, 31, 23, 0, 1): [-1, 230001],
        datetime(1969, 12, 31): [-1, 0],
        None: [-1, -1],
    }
    key_funcs = (calendar.date_key, calendar.time_key)
    assert_column_function(
        spark,
        lambda ts: F.array(*(func(ts) for func in key_funcs)),
        "timestamp_ntz",
        cases,
    )


def test_financial_year_starting_in_january_matches_calendar_year(spark):
    period_funcs = (
        calendar.financial_year,
        calendar.financial_quarter,
        calendar.financial_month,
    )
    cases = {date(2020, 1, 31): [2020, 1, 1], date(2020, 12, 31): [2020, 4, 12]}
    assert_column_function(
        spark,
        lambda day: F.array(*(func(day, 1) for func in period_funcs)),
        "date",
        cases,
    )


def test_working_seconds_matches_day_by_day_reference(spark):
    def reference_working_seconds(start: datetime, end: datetime) -> int:
        seconds = 0
        for ordinal in range(start.toordinal(), end.toordinal() + 1):
            day = datetime.fromordinal(ordinal)
            if day.weekday() < 5 and (day.month, day.day) != (12, 25):
                seconds += (
                    min(end, day + timedelta(days=1)) - max(start, day)
                ).total_seconds()
        return int(seconds)

    rng = Random(0)

    def sample_timestamp_near_christmas() -> datetime:
        christmas = datetime(rng.randint(1995, 2006), 12, 25)
        return christmas + timedelta(seconds=rng.randint(-200_000, 200_000))

    periods = [
        tuple(
            sorted(
                (sample_timestamp_near_christmas(), sample_timestamp_near_christmas())
            )
        )
        for _ in range(200)
    ]
    cases = {period: reference_working_seconds(*period) for period in periods}
    assert_column_function(
        spark, calendar.working_seconds, "timestamp_ntz timestamp_ntz", cases
    )


def test_full_name_and_initials_handle_missing_parts(spark):
    assert_column_function(
        spark, text.full_name, "string string", {("A", None): "A ", (None, None): " "}
    )
    assert_column_function(
        spark, text.initials, "string string", {("  éa", "Bo"): "éB", (None, " "): ""}
    )


def test_has_latin_letter_accepts_accents_and_rejects_other_scripts(spark):
    cases = {"é": True, "1a": True, "Иван": False, "Ⅳ": False, "- .": False, "": False}
    assert_column_function(spark, text.has_latin_letter, "string", cases)


def test_split_tags_treats_separator_as_literal(spark):
    cases = {" B |a|b|| a\t": ["b", "a", "a\t"], "": []}
    assert_column_function(
        spark, lambda tags: text.split_tags(tags, "|"), "string", cases
    )


def test_first_digit_ignores_sign(spark):
    assert_column_function(
        spark, numbers.first_digit, "bigint", {0: 0, 472: 4, -(2**63): 9, None: None}
    )


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    df = create_literal_df(spark, rows, "x string, y string")
    assert_rows(df.agg(F.count_distinct(fingerprint(df, ["x", "y"]))), [(len(rows),)])
