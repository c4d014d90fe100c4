"""Test that estimates stay within error bounds and models beat baselines on held-out data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_from_unix_date
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange
from tallyhouse.operators.forecasting import add_after_failure, forecast_daily
from tallyhouse.operators.job_log import job_runs, log_entries
from tallyhouse.operators.sketches import approx_trailing_distinct
from tallyhouse.plans.monitoring.predictions import (
    run_duration_forecast,
    run_failure_risk,
)
from tallyhouse.plans.monitoring.runs import (
    DURATION_PERCENTILES,
    approx_duration_percentiles,
)
from tallyhouse.plans.revenue.forecast import daily_revenue_forecast
from tallyhouse.plans.revenue.moving import approx_trailing_customers
from tallyhouse.sources.schemas import get_table_schema
from tallyhouse.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.brute_force_time import date_range
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.frames import make_df, make_runs_df

CUTOFF = "2024-03-06"
PLANS = [
    approx_duration_percentiles,
    approx_trailing_customers,
    daily_revenue_forecast,
    run_duration_forecast,
    run_failure_risk,
]


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def training_runs(spark, large):
    runs_pdf = to_pandas(job_runs(read_table(spark, large, "job_history")))
    return runs_pdf[runs_pdf.ended_at < CUTOFF]


@pytest.mark.parametrize("plan", PLANS)
def test_empty_input_returns_no_rows(spark, empty, plan):
    assert plan(spark, empty).isEmpty()


def test_approx_customer_count_is_exact_at_low_cardinality(
    spark, awkward, awkward_rows
):
    order_lines = awkward_rows["order_facts"]
    days = date_range(
        min(x["order_date"] for x in order_lines),
        max(x["order_date"] for x in order_lines),
    )
    expected = set()
    for territory in {line["territory"] for line in order_lines}:
        territory_orders = [
            (x["order_date"], x["customer_key"])
            for x in order_lines
            if x["territory"] == territory
        ]
        for day in days:
            window_starts = (
                day - timedelta(days=29),
                day - timedelta(days=364),
                date(day.year, 1, 1),
            )
            key_sets = (
                {key for d, key in territory_orders if start <= d <= day} - {None}
                for start in window_starts
            )
            expected.add((day, territory, *(len(keys) or None for keys in key_sets)))
    assert (
        set(collect_sorted_rows(approx_trailing_customers(spark, awkward))) == expected
    )


def test_approx_distinct_is_within_three_percent_at_high_cardinality(spark):
    """Use 40 days of 10,000 keys each, with a 50% overlap between consecutive days."""
    day = (col("id") / 10_000).cast("int")
    visits_df = spark.range(400_000).select(
        date_from_unix_date(day).alias("day"), (col("id") - day * 5_000).alias("key")
    )
    actual = collect_sorted_rows(
        approx_trailing_distinct(visits_df, "day", "key", {"week": 7, "ytd": None})
    )
    expected = [((min(n, 7) + 1) * 5_000, (n + 1) * 5_000) for n in range(1, 41)]
    assert np.array([row[1:] for row in actual]) == pytest.approx(
        np.array(expected), rel=0.03
    )


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    history_df = read_table(spark, source, "job_history").where("step_id >= 0")
    entries_pdf = to_pandas(log_entries(history_df, ["server_name", "step_id"]))
    groups = entries_pdf.groupby(
        ["server_name", np.where(entries_pdf.step_id == 0, "job", "step")]
    )
    actual = approx_duration_percentiles(spark, source).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        durations = groups.get_group(
            (row.server_name, row.row_kind)
        ).duration_seconds.to_numpy()
        assert (row.row_count, row.max_seconds) == (len(durations), durations.max())
        for col_name, quantile in DURATION_PERCENTILES.items():
            assert row[col_name] in durations
            assert (durations <= row[col_name]).mean() >= quantile - 0.002
            assert (durations < row[col_name]).mean() <= quantile + 0.002


def compute_error_ratio_to_baseline(spark, source):
    forecast_pdf = to_pandas(daily_revenue_forecast(spark, source))
    actual = forecast_pdf.actual_revenue.astype(float)
    forecast_rmse, baseline_rmse = (
        np.sqrt(((forecast_pdf[col_name] - actual) ** 2).mean())
        for col_name in ("predicted_revenue", "baseline_revenue")
    )
    assert len(forecast_pdf) == 90 * forecast_pdf.channel.nunique()
    return forecast_rmse / baseline_rmse


def test_revenue_forecast_beats_moving_average(spark, ordinary, large):
    assert compute_error_ratio_to_baseline(spark, ordinary) < 1.1
    assert compute_error_ratio_to_baseline(spark, large) < 0.92


def write_synthetic_order_lines(output_dir):
    """Write independent order lines with 12% annual growth, 20% seasonality and a weekend dip."""
    rng = np.random.default_rng(1)
    num_rows = 1_000_000
    days = np.arange("2019-08-19", "2024-03-20", dtype="datetime64[D]")
    years = np.arange(len(days)) / 365.25
    seasonal_factor = 1 + 0.2 * np.sin(2 * np.pi * years)
    weekday_factor = np.where(np.is_busday(days), 1, 0.6)
    rate = 1.12**years * seasonal_factor * weekday_factor
    columns = {
        "order_date": rng.choice(days, num_rows, p=rate / rate.sum()),
        "channel": rng.choice(["shop", "web", "phone"], num_rows, p=[0.6, 0.3, 0.1]),
        "amount": pa.array(rng.lognormal(4, 1, num_rows).round(2)).cast(
            pa.decimal128(18, 2)
        ),
    }
    arrow_schema = to_arrow_schema(get_table_schema("order_facts"))
    columns = {
        field.name: pa.nulls(num_rows, field.type) for field in arrow_schema
    } | columns
    pq.write_table(pa.table(columns), output_dir / "order_facts.parquet")
    return str(output_dir)


def test_revenue_forecast_cuts_baseline_rmse_by_15_percent_on_million_rows(
    spark, tmp_path
):
    assert (
        compute_error_ratio_to_baseline(spark, write_synthetic_order_lines(tmp_path))
        <= 0.85
    )


def forecast_from_history(spark, values):
    """Return a 60-day forecast from the given history of daily values."""
    horizon = DateRange(date(2024, 1, 1), date(2024, 2, 29))
    history = [
        (horizon.first - timedelta(days=n), v)
        for n, v in enumerate(reversed(values), 1)
    ]
    daily_df = make_df(spark, f"{CALENDAR_DATE} date, value double", history)
    return np.array(
        [
            prediction
            for _, prediction in collect_sorted_rows(
                forecast_daily(daily_df, [], horizon)
            )
        ]
    )


def test_intermittent_series_forecast_is_near_historical_mean(spark):
    assert forecast_from_history(
        spark, [3000.0, *[0.0] * 29] * 24
    ).mean() == pytest.approx(100, rel=0.1)


@pytest.mark.parametrize("days", [56, 400])
def test_forecast_is_stable_with_one_extra_day_of_history(spark, days):
    values = [(100 + n / 4) * (0.5 if n % 7 < 2 else 1) for n in range(days)]
    trimmed_forecast = forecast_from_history(spark, values[1:])
    full_forecast = forecast_from_history(spark, values)
    assert trimmed_forecast == pytest.approx(full_forecast, rel=0.03)
    assert trimmed_forecast.min() < 0.7 * trimmed_forecast.max()


def test_forecast_captures_trend_seasonality_and_weekday_effects(spark):
    def compute_true_value(day):
        years = (day - date(2020, 1, 1)).days / 365.25
        seasonal_factor = 1.5 if day.month == 11 else 1
        weekday_factor = 0.4 if day.weekday() > 4 else 1
        return 100 * 1.2**years * seasonal_factor * weekday_factor

    horizon = DateRange(date(2023, 10, 1), date(2023, 12, 31))
    history = [
        (day, compute_true_value(day))
        for day in date_range(date(2020, 1, 1), date(2023, 9, 30))
    ]
    daily_df = make_df(spark, f"{CALENDAR_DATE} date, value double", history)
    predicted = [
        prediction
        for _, prediction in collect_sorted_rows(forecast_daily(daily_df, [], horizon))
    ]
    assert predicted == pytest.approx(
        [compute_true_value(day) for day in date_range(*horizon)], rel=0.1
    )


def test_held_out_revenue_does_not_leak_into_forecast(
    spark, tmp_path, awkward, awkward_rows
):
    order_lines = awkward_rows["order_facts"]
    holdout_start = max(line["order_date"] for line in order_lines) - timedelta(days=89)
    inflated_lines = [
        line | {"amount": Decimal(999)} if line["order_date"] >= holdout_start else line
        for line in order_lines
    ]
    original_df = daily_revenue_forecast(spark, awkward)
    inflated_df = daily_revenue_forecast(
        spark, write_tables(tmp_path, {"order_facts": inflated_lines})
    )
    assert_same_rows(
        *(df.drop("actual_revenue").toArrow() for df in (original_df, inflated_df))
    )

    def sum_revenue(channel, start, end):
        channel_lines = [
            x
            for x in order_lines
            if x["channel"] == channel and start <= x["order_date"] <= end
        ]
        return sum(line["amount"] or 0 for line in channel_lines)

    baseline_window = (
        holdout_start - timedelta(days=30),
        holdout_start - timedelta(days=1),
    )
    for day, channel, actual, baseline, predicted in original_df.collect():
        assert actual == sum_revenue(channel, day, day)
        assert baseline == pytest.approx(
            float(sum_revenue(channel, *baseline_window)) / 30
        )
        assert np.isfinite(predicted)


def test_revenue_forecast_is_zero_without_history(spark, awkward):
    forecast_df = daily_revenue_forecast(spark, awkward, held_out_days=1000)
    assert collect_sorted_rows(
        forecast_df.select("baseline_revenue", "predicted_revenue").distinct()
    ) == [(0.0, 0.0)]


def test_duration_forecast_beats_global_median(spark, large, training_runs):
    successful_pdf = training_runs[training_runs.run_status == 1]
    forecast_pdf = to_pandas(run_duration_forecast(spark, large))
    assert (
        np.isfinite(forecast_pdf.predicted_seconds).all()
        and (forecast_pdf.predicted_seconds >= 0).all()
    )
    eval_pdf = forecast_pdf[
        forecast_pdf.job_id.map(successful_pdf.job_id.value_counts()) >= 5
    ]

    def compute_log_mae(predicted):
        return (np.log1p(predicted) - np.log1p(eval_pdf.actual_seconds)).abs().mean()

    assert compute_log_mae(eval_pdf.predicted_seconds) < 0.25 * compute_log_mae(
        successful_pdf.duration_seconds.median()
    )


def test_failure_risk_ranks_failures_above_successes(spark, large, training_runs):
    risk_pdf = to_pandas(run_failure_risk(spark, large))
    assert risk_pdf.risk.between(0, 1).all()
    eval_pdf = risk_pdf[risk_pdf.job_id.map(training_runs.job_id.value_counts()) >= 20]
    num_failures = eval_pdf.failed.sum()
    num_successes = (~eval_pdf.failed).sum()
    roc_auc = (
        eval_pdf.risk.rank()[eval_pdf.failed].mean() - (num_failures + 1) / 2
    ) / num_successes
    assert roc_auc > 0.72


def test_after_failure_flag_uses_only_completed_runs(spark):
    runs_df = make_runs_df(
        spark,
        [
            ("a", "2024-01-01 10:00:00", 60, 0),
            ("a", "2024-01-01 10:01:00", 600, 1),
            ("a", "2024-01-01 10:01:01", 5, 0),
            ("a", "2024-03-01 00:00:00", 5, 1),
            ("b", "2024-03-01 00:00:00", 5, 0),
        ],
    )
    actual = collect_sorted_rows(
        add_after_failure(runs_df, ["job_id"]), "instance_id", "after_failure"
    )
    assert [flag for _, flag in actual] == [False, False, True, False, False]


@pytest.mark.parametrize("plan", [run_duration_forecast, run_failure_risk])
def test_predictions_are_null_without_training_runs(spark, awkward, plan):
    predictions_df = plan(spark, awkward, cutoff=date(2000, 1, 1))
    assert collect_sorted_rows(
        predictions_df.select(predictions_df.columns[-1]).distinct()
    ) == [(None,)]
