import math
from collections import defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, isnull, month

from tallyhouse.operators.calendars import DateRange
from tallyhouse.operators.time_intelligence import (
    CALCULATIONS,
    Aggregate,
    DistinctCount,
    Maximum,
    Mean,
    Percentile,
    Sum,
    hierarchy_totals,
    measure_by_role,
    measure_pack,
    spans,
)
from tallyhouse.operators.time_intelligence.calculations import (
    average_of_days,
    average_of_months,
    over,
)
from tallyhouse.plans.revenue.periods import revenue_measure_template
from tallyhouse.sources.tables import read_table
from tests.brute_force_time import calculate_cell, date_range, group_by_period
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def python_aggregate(column, agg_func):
    def aggregate(rows):
        values = [row[column] for row in rows if row[column] is not None]
        return agg_func(values) if values else None

    return aggregate


MEASURES = {
    "sum": (lambda: Sum("m", "amount"), python_aggregate("amount", sum)),
    "float sum": (
        lambda: Sum("m", col("quantity") / 4),
        python_aggregate("quantity", lambda values: sum(values) / 4),
    ),
    "mean": (lambda: Mean("m", "amount"), python_aggregate("amount", fmean)),
    "max": (lambda: Aggregate("m", F.max("amount")), python_aggregate("amount", max)),
    "min": (
        lambda: Aggregate("m", F.min("amount"), F.min),
        python_aggregate("amount", min),
    ),
    "highest": (lambda: Maximum("m", "amount"), python_aggregate("amount", max)),
    "p30": (
        lambda: Percentile("m", "amount", 0.3),
        python_aggregate(
            "amount", lambda values: float(np.quantile(np.float64(values), 0.3))
        ),
    ),
    "distinct": (
        lambda: DistinctCount("m", "customer_key"),
        python_aggregate("customer_key", lambda keys: len(set(keys))),
    ),
}

# Date filters as (Spark, Python) predicate pairs. "ragged" excludes whole months, month ends
# and mid-month days.
SELECTIONS = {
    "all": (None, lambda day: True),
    "ragged": (
        lambda day: (month(day) % 4 != 0) & ((month(day) < 7) | (F.day(day) % 10 > 1)),
        lambda day: day.month % 4 != 0 and (day.month < 7 or day.day % 10 > 1),
    ),
}


def compute_expected_cells(order_lines, aggregate, grain, is_selected, end_date=None):
    days = [line["order_date"] for line in order_lines]
    calendar = date_range(min(days), end_date or max(days))
    groups = defaultdict(dict)
    for line in order_lines:
        groups[line["channel"]].setdefault(line["order_date"], []).append(line)
    return {
        (start, channel): calculate_cell(
            cell, grain, rows, aggregate, min(days), max(days)
        )
        for start, cell in group_by_period(filter(is_selected, calendar), grain).items()
        for channel, rows in groups.items()
    }


def assert_cells(report_df, expected):
    actual = {
        tuple(row[:2]): dict(zip(CALCULATIONS, row[2:])) for row in report_df.collect()
    }
    assert actual.keys() == expected.keys()
    for cell, expected_values in expected.items():
        assert actual[cell] == pytest.approx(expected_values), cell


@pytest.mark.parametrize(
    ("kind", "grain", "selection"),
    [
        ("sum", "day", "ragged"),
        ("sum", "week", "all"),
        ("sum", "year", "all"),
        ("sum", "quarter", "ragged"),
        ("distinct", "week", "ragged"),
        ("distinct", "month", "ragged"),
        ("distinct", "quarter", "all"),
        ("mean", "quarter", "all"),
        ("float sum", "month", "ragged"),
        ("max", "month", "all"),
        ("min", "quarter", "ragged"),
        ("highest", "day", "ragged"),
        ("p30", "week", "ragged"),
    ],
)
def test_all_calculations_match_brute_force(
    spark, awkward, awkward_rows, kind, grain, selection
):
    make_measure, aggregate = MEASURES[kind]
    date_filter, is_selected = SELECTIONS[selection]
    result_df = measure_pack(
        read_table(spark, awkward, "order_facts"),
        "order_date",
        [make_measure()],
        list(CALCULATIONS),
        grain=grain,
        by=["channel"],
        dates=date_filter,
        through_end_of="year",
    )
    order_lines = awkward_rows["order_facts"]
    expected = compute_expected_cells(
        order_lines, aggregate, grain, is_selected, date(2022, 12, 31)
    )
    assert_cells(result_df.drop("anchor_date"), expected)


def test_revenue_measure_template_matches_brute_force(spark, awkward, awkward_rows):
    expected = compute_expected_cells(
        awkward_rows["order_facts"], MEASURES["sum"][1], "month", bool
    )
    assert_cells(revenue_measure_template(spark, awkward), expected)


@pytest.fixture
def one_a_day(spark):
    days = date_range(date(2018, 1, 1), date(2020, 12, 31))
    return make_df(spark, "day date, n int", [(day, 1) for day in days])


def collect_by_period(df):
    return {row[0].isoformat(): tuple(row[2:]) for row in df.collect()}


def test_pm_and_pmtd_handle_month_ends_differently(one_a_day):
    actual = collect_by_period(
        measure_pack(one_a_day, "day", [Sum("n", "n")], ["pm", "pmtd"], grain="day")
    )
    assert actual["2019-02-27"] == (1, 27)
    assert actual["2019-02-28"] == (1, 31)
    assert actual["2019-03-30"] == (None, 28)


def test_supports_custom_calculations(one_a_day):
    calculations = {"fytd": over(spans.fiscal_year_to_date(7))}
    result_df = measure_pack(
        one_a_day, "day", [Sum("n", "n")], calculations, grain="quarter"
    )
    actual = collect_by_period(result_df)
    assert (actual["2019-04-01"], actual["2019-07-01"]) == ((365,), (92,))


def test_row_filter_does_not_truncate_calendar_or_history(one_a_day):
    result_df = measure_pack(
        one_a_day,
        "day",
        [Sum("n", "n")],
        ["cumulative"],
        grain="year",
        where=F.year("day") == 2018,
    )
    assert collect_by_period(result_df) == {
        f"{year}-01-01": (365,) for year in (2018, 2019, 2020)
    }


def test_excludes_facts_outside_explicit_calendar(one_a_day):
    calendar = DateRange(date(2019, 12, 30), date(2020, 1, 2))
    result_df = measure_pack(
        one_a_day, "day", [Sum("n", "n")], ["mat"], grain="year", calendar=calendar
    )
    assert collect_by_period(result_df) == {"2019-01-01": (2,), "2020-01-01": (4,)}


def test_empty_date_selection_returns_no_rows(one_a_day):
    result_df = measure_pack(
        one_a_day, "day", [Sum("n", "n")], ["py"], grain="month", dates=isnull
    )
    assert result_df.isEmpty()


def test_distinct_counts_are_non_additive_in_hierarchy_totals(one_a_day):
    totals_df = hierarchy_totals(
        one_a_day, "day", DistinctCount("n", month("day")), levels=["year"]
    )
    assert collect_sorted_rows(totals_df, "period_level", "n") == [
        ("total", 12),
        *[("year", 12)] * 3,
    ]


def test_each_role_aggregates_by_its_date_column(spark):
    january = date(2020, 1, 5)
    february = date(2020, 2, 5)
    fact_df = make_df(
        spark, "a date, b date, k int", [(january, february, 1), (january, None, 2)]
    )
    date_cols = {"by_a": "a", "by_b": "b"}
    result_df = measure_by_role(
        fact_df, date_cols, "k", grain="month", kind=DistinctCount
    )
    assert collect_by_period(result_df) == {
        "2020-01-01": (2, None),
        "2020-02-01": (None, 1),
    }


@pytest.mark.parametrize(
    ("measures", "calculations", "grain", "complaint"),
    [
        ([Sum("n", "n")], ["ytdd"], "day", "unknown calculations"),
        ([Sum("n", "n")], ["ytd"], "decade", "unknown grain"),
        ([Sum("n", "n"), Mean("n", "n")], ["ytd"], "day", "names must differ"),
        ([], ["ytd"], "day", "at least one"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(
    one_a_day, measures, calculations, grain, complaint
):
    with pytest.raises(ValueError, match=complaint):
        measure_pack(one_a_day, "day", measures, calculations, grain=grain)


def test_extreme_floats_only_affect_windows_containing_them(spark):
    extremes = {"nan": math.nan, "infinite": math.inf, "huge": 1e17}
    rows = [
        (name, date(2024, 1, day), value)
        for name, extreme in extremes.items()
        for day, value in ((1, extreme), (2, 1.0), (3, 2.0), (6, 4.0))
    ]
    measures = [Sum("sum", "x"), Mean("mean", "x"), Aggregate("max", F.max("x"))]
    calculations = {"value": CALCULATIONS["value"], "2d": over(spans.last_days(2))}
    fact_df = make_df(spark, "name string, day date, x double", rows)
    result_df = measure_pack(
        fact_df, "day", measures, calculations, grain="day", by=["name"]
    )
    actual = result_df.toArrow().sort_by("period_start")
    for name, extreme in extremes.items():
        columns = actual.filter(
            [row_name == name for row_name in actual["name"].to_pylist()]
        ).to_pydict()
        expected = {
            **dict.fromkeys(
                ("sum", "mean", "max"), [extreme, 1.0, 2.0, None, None, 4.0]
            ),
            "sum_2d": [extreme, extreme + 1, 3.0, 2.0, None, 4.0],
            "mean_2d": [extreme, (extreme + 1) / 2, 1.5, 2.0, None, 4.0],
            "max_2d": [extreme, extreme, 2.0, 2.0, None, 4.0],
        }
        assert repr({column: columns[column] for column in expected}) == repr(expected)


def test_previous_year_uses_week_start_at_year_boundary(spark):
    rows = [(date(2022, 6, 1), 22), (date(2023, 6, 1), 23), (date(2024, 1, 9), 24)]
    fact_df = make_df(spark, "day date, x int", rows)
    result_df = measure_pack(
        fact_df, "day", [Sum("x", "x")], ["previous_year"], grain="week"
    )
    last_weeks = collect_sorted_rows(result_df, "period_start", "x_previous_year")[-2:]
    assert last_weeks == [(date(2023, 12, 31), 22), (date(2024, 1, 7), 23)]


def test_hierarchy_totals_supports_percentiles(one_a_day):
    median_day = Percentile("n", dayofyear("day"))
    totals_df = hierarchy_totals(one_a_day, "day", median_day, levels=["year"])
    assert [n for _, n in collect_sorted_rows(totals_df, "period_start", "n")] == [
        183,
        183,
        183,
        183.5,
    ]


def test_cumulative_over_long_history_is_not_quadratic(spark):
    """Exploding each day into every window containing it would yield 800 million rows per measure."""
    values = np.random.default_rng(0).permutation(40_000) + 0.5
    days = date_range(date(1950, 1, 1), date(2070, 1, 1))
    fact_df = make_df(spark, "day date, x double", zip(days, values.tolist()))
    measures = [Sum("sum", "x"), Maximum("max", "x"), Percentile("median", "x")]
    result_df = measure_pack(
        fact_df, "day", measures, ["cumulative", "mat"], grain="day"
    )
    actual = result_df.toArrow().sort_by("period_start").to_pydict()
    for name, aggregate in (("sum", np.sum), ("max", np.max), ("median", np.median)):
        for end in range(1, len(values), 91):
            assert actual[f"{name}_cumulative"][end - 1] == aggregate(values[:end])
            assert actual[f"{name}_mat"][end - 1] == aggregate(
                values[max(end - 365, 0) : end]
            )


def test_averages_of_daily_and_monthly_medians_avoid_percentile_aggregate(spark):
    amounts = {
        date(2020, 1, 30): [1, 2, 9],
        date(2020, 1, 31): [4, 8],
        date(2020, 2, 1): [None, 7],
    }
    fact_df = make_df(
        spark, "day date, x int", [(day, x) for day in amounts for x in amounts[day]]
    )
    averages = {"daily": average_of_days(30), "monthly": average_of_months(3)}
    result_df = measure_pack(
        fact_df, "day", [Percentile("median", "x")], averages, grain="month"
    )
    assert collect_by_period(result_df) == {
        "2020-01-01": (4.0, 4.0),
        "2020-02-01": (5.0, 5.5),
    }
    assert (
        "percentile(" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )
