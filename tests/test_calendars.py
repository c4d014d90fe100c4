from datetime import date, datetime

import pytest

from tallyhouse.operators import calendars
from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange
from tallyhouse.plans.calendars.dimensions import calendar_local_names
from tallyhouse.plans.directory import PLANS
from tallyhouse.sources.sinks import read_stored
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def days(spark, *iso_dates):
    return make_df(
        spark,
        f"{CALENDAR_DATE} date",
        [date.fromisoformat(iso_date) for iso_date in iso_dates],
    )


def test_date_spine_excludes_end_date(spark):
    spine = collect_sorted_rows(
        calendars.build_date_spine(spark, date(2020, 1, 1), date(2021, 1, 1))
    )
    assert (spine[0], spine[-1]) == ((date(2020, 1, 1), 1), (date(2020, 12, 31), 366))
    assert calendars.build_date_spine(
        spark, date(2020, 1, 5), date(2020, 1, 1)
    ).isEmpty()


def test_fact_calendar_covers_all_date_columns(spark):
    fact_df = make_df(
        spark, "a date, b timestamp_ntz", [(date(2020, 1, 3), datetime(2020, 1, 1, 23))]
    )
    assert calendars.build_calendar_for_fact(fact_df, "a", "b").count() == 3
    assert calendars.build_calendar_for_fact(fact_df.limit(0), "a").isEmpty()


@pytest.mark.parametrize(
    ("unit", "last"),
    [
        ("month", date(2020, 2, 29)),
        ("quarter", date(2020, 3, 31)),
        ("year", date(2020, 12, 31)),
    ],
)
def test_date_range_extends_to_period_end(unit, last):
    assert (
        DateRange(date(2019, 5, 1), date(2020, 2, 3)).through_end_of(unit).last == last
    )


def test_week_one_contains_january_first(spark):
    dates_df = days(spark, "2000-12-31", "2016-01-01", "2016-01-03", "2016-01-04")

    def get_week_numbers(first_weekday):
        weeks_df = calendars.add_weeks(dates_df, first_weekday=first_weekday)
        return [
            week
            for _, week in collect_sorted_rows(weeks_df, CALENDAR_DATE, "week_number")
        ]

    assert get_week_numbers("Sunday") == [54, 1, 2, 2]
    assert get_week_numbers("Monday") == [53, 1, 1, 2]


def test_adds_date_parts_as_strings(spark):
    parts_df = calendars.add_text_parts(days(spark, "2019-05-14")).drop(CALENDAR_DATE)
    assert collect_sorted_rows(parts_df) == [("2019", "2", "20", "134", "14")]


def test_dst_transition_days_have_23_or_25_hours(spark):
    dates_df = days(spark, "2015-03-07", "2015-03-08", "2015-11-01", "2015-11-02")
    bounds_df = calendars.add_utc_bounds(
        calendars.add_dst(dates_df, standard_hours=-6), zone="America/Chicago"
    )
    actual = collect_sorted_rows(
        bounds_df, CALENDAR_DATE, "effective_offset", "day_hours"
    )
    assert [row[1:] for row in actual] == [
        ("-06:00", 24),
        ("-05:00", 23),
        ("-05:00", 25),
        ("-06:00", 24),
    ]


@pytest.mark.parametrize(
    ("start_month", "expected"), [(1, (2020, 7)), (7, (2021, 1)), (8, (2020, 12))]
)
def test_fiscal_year_is_labelled_by_end_year(spark, start_month, expected):
    fiscal_df = calendars.add_fiscal(days(spark, "2020-07-31"), start_month=start_month)
    assert collect_sorted_rows(fiscal_df, "fiscal_year", "fiscal_month") == [expected]


def test_month_and_day_names_match_locale(spark, tiny):
    names_df = calendar_local_names(spark, tiny)
    saturday_df = names_df.filter(names_df[CALENDAR_DATE] == date(2020, 3, 7))
    assert collect_sorted_rows(saturday_df, "culture", "month_name", "day_name") == [
        ("de-DE", "März", "Samstag"),
        ("en-US", "March", "Saturday"),
        ("fr-FR", "mars", "samedi"),
    ]
    for unit, names_per_locale in (("month", 12), ("day", 7)):
        rows = collect_sorted_rows(
            names_df.select("culture", f"{unit}_name", f"{unit}_abbr").distinct()
        )
        assert (
            len(rows)
            == len({(locale, abbr) for locale, _, abbr in rows if abbr})
            == 3 * names_per_locale
        )
        assert all(
            abbr == full_name[:3]
            for locale, full_name, abbr in rows
            if locale == "en-US"
        )


def test_full_calendar_includes_all_calendar_columns_and_overwrites_target(
    spark, tiny, tmp_path
):
    for today in (date(2024, 3, 1), date(2010, 5, 5)):
        PLANS["full_calendar_publish"](spark, tiny, target=str(tmp_path), today=today)
    stored_df = read_stored(spark, f"{tmp_path}/full_calendar")
    for name in (
        "warehouse_calendar_publish",
        "calendar_dst_utc_bounds",
        "calendar_dimension",
    ):
        assert set(PLANS[name](spark, tiny).columns) <= set(stored_df.columns)
    assert stored_df.count() == (date(2020, 1, 1) - date(2007, 1, 1)).days
    period_columns = (
        "year_start",
        "prior_year",
        "prior_quarter_key",
        "fiscal_year_start",
    )
    today = collect_sorted_rows(stored_df.filter("day_offset = 0"), *period_columns)
    assert today == [(date(2010, 1, 1), 2009, 20101, date(2009, 7, 1))]
