from datetime import date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from tallyhouse.functions import clock, dates, numbers, packed, text
from tests.frames import make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, input_type, cases):
        actual = (
            make_df(spark, f"x {input_type}", cases)
            .select(column_fn(col("x")))
            .collect()
        )
        assert [row[0] for row in actual] == list(cases.values())

    return assert_cases


def test_packed_date_parses_only_valid_dates(check):
    valid = {
        20240229: date(2024, 2, 29),
        17530101: date(1753, 1, 1),
        99991231: date(9999, 12, 31),
    }
    invalid = [
        0,
        None,
        -20240101,
        240311,
        20230229,
        20241301,
        20240100,
        17521231,
        2**31 - 1,
    ]
    check(packed.packed_date, "int", valid | dict.fromkeys(invalid))


def test_packed_time_parses_zero_as_midnight(check):
    invalid = [-1, 60, 6000, 240000, None]
    check(
        packed.packed_time,
        "int",
        {0: 0, 130: 90, 235959: 86399} | dict.fromkeys(invalid),
    )


def test_packed_duration_can_exceed_99_hours(check):
    cases = {
        59: 59,
        99: 99,
        130: 90,
        13000: 5400,
        1000000: 360000,
        2**31 - 1: 773095007,
        -1: None,
    }
    check(packed.packed_duration, "int", cases)


def test_packed_timestamp_preserves_time_in_dst_gap(check):
    cases = {23000: datetime(2024, 3, 10, 2, 30), 0: datetime(2024, 3, 10), 99: None}
    check(
        lambda time_col: packed.parse_packed_timestamp(lit(20240310), time_col),
        "int",
        cases,
    )


def test_duration_text_includes_days(check):
    cases = {
        0: "00:00:00",
        86399: "23:59:59",
        90061: "1 day 01:01:01",
        172800: "2 days 00:00:00",
    }
    check(clock.duration_text, "bigint", cases | {None: None})


def test_shift_number_changes_at_exact_boundary(check):
    check(
        clock.shift_number, "int", {25199: 3, 25200: 1, 55799: 1, 55800: 2, None: None}
    )


def test_last_shift_wraps_past_midnight(check):
    shifts = [clock.Shift(2, time(22)), clock.Shift(1, time(6))]
    check(
        lambda second: clock.shift_number(second, shifts),
        "int",
        {0: 2, 21600: 1, 79200: 2},
    )


def test_subtract_months_preserves_month_end(check):
    previous_month_cases = {
        date(2019, 2, 28): date(2019, 1, 31),
        date(2019, 3, 30): date(2019, 2, 28),
        date(2019, 4, 30): date(2019, 3, 31),
        date(2020, 2, 28): date(2020, 1, 28),
    }
    check(lambda day: dates.subtract_months(day, 1), "date", previous_month_cases)
    check(
        lambda day: dates.subtract_months(day, 12),
        "date",
        {date(2021, 2, 28): date(2020, 2, 29)},
    )


@pytest.mark.parametrize("unit", dates.UNITS)
def test_period_index_round_trips_to_period_start(spark, unit):
    day = date_from_unix_date(col("id").cast("int"))
    round_tripped = dates.period_start_from_index(dates.period_index(day, unit), unit)
    assert (
        spark.range(-800, 800)
        .filter(round_tripped != dates.period_start(day, unit))
        .isEmpty()
    )


def test_money_rounds_half_up_and_returns_null_on_overflow_or_nan(check):
    cases = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        1e16: None,
        float("nan"): None,
    }
    check(numbers.money, "double", cases)


def test_growth_treats_single_null_operand_as_zero(spark):
    pairs_df = make_df(
        spark, "now int, before int", [(10, None), (None, 10), (None, None), (5, 0)]
    )
    growth = numbers.null_safe_subtract(col("now"), col("before"))
    actual = pairs_df.select(growth, numbers.safe_divide(growth, "before")).collect()
    assert actual == [(10, None), (-10, -1.0), (None, None), (5, None)]


def test_magnitude_bucket_preserves_sort_order(spark):
    positive = [5e-324, 1e-9, 0.01, 1.0, 1.001, 2.0, 1e18, 1.7e308, float("inf")]
    values = [*(-v for v in reversed(positive)), 0.0, *positive, float("nan")]
    buckets = (
        make_df(spark, "x double", values)
        .select(numbers.magnitude_bucket("x"))
        .collect()
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > len(values) - 4


def test_names_are_quoted_and_split(check):
    check(text.quoted_name, "string", {"a]b": "[a]]b]", "[x": "[[x]", None: None})
    check(
        lambda name: text.substring_after_last(name, "_"),
        "string",
        {"a_b_c": "c", "a_": "", "a": None},
    )
    check(
        lambda name: text.substring_before_last(name, "_"),
        "string",
        {"a_b_c": "a_b", "_a": "", "a": None},
    )
