from datetime import date, datetime

from tallyhouse.operators import concurrency, run_statistics
from tallyhouse.plans.monitoring.clashes import compute_concurrency_for_day
from tests.comparing import collect_sorted_rows
from tests.frames import make_df, make_runs_df

MAY_14 = date(2019, 5, 14)
MAY_15 = date(2019, 5, 15)


def pieces(spark, *runs):
    return concurrency.split_runs_by_day(
        make_runs_df(spark, [(*run, 1) for run in runs])
    )


def test_run_interval_includes_start_and_end(spark):
    segments_df = pieces(
        spark, ("a", "2019-05-14 10:00:00", 2), ("b", "2019-05-14 10:00:02", 0)
    )
    assert collect_sorted_rows(
        concurrency.compute_concurrency_per_second(segments_df, [])
    ) == [
        (MAY_14, 100000, 1),
        (MAY_14, 100001, 1),
        (MAY_14, 100002, 2),
    ]


def test_run_is_split_at_midnight(spark):
    concurrency_df = concurrency.compute_concurrency_per_second(
        pieces(spark, ("a", "2019-05-14 23:59:59", 2)), []
    )
    assert collect_sorted_rows(concurrency_df) == [
        (MAY_14, 235959, 1),
        (MAY_15, 0, 1),
        (MAY_15, 1, 1),
    ]


def test_daily_concurrency_includes_runs_ending_at_start_of_day(spark):
    entries = [
        (20190514, 235959, 1),
        (20190513, 235959, 235961),
        (20190501, 0, 3360000),
    ]
    entries += [(20190514, 235959, 0), (20190513, 235959, 235960), (20190516, 0, 5)]
    history_df = make_df(
        spark,
        "instance_id int, run_date int, run_time int, run_duration int",
        [(instance_id, *entry) for instance_id, entry in enumerate(entries)],
    ).selectExpr("*", "0 AS step_id", "'server' AS server_name")
    assert collect_sorted_rows(compute_concurrency_for_day(history_df, MAY_15)) == [
        ("server", MAY_15, 0, 3)
    ]


def test_concurrency_is_aggregated_by_minute_or_shift(spark):
    segments_df = pieces(
        spark, ("a", "2019-05-14 15:28:50", 79), ("b", "2019-05-14 15:30:00", 4)
    )
    columns = ("slot", "shift_number", "busy_seconds", "job_seconds", "peak_running")
    assert collect_sorted_rows(
        concurrency.summarize_concurrency(segments_df, [], 60), *columns
    ) == [
        (928, 1, 10, 10, 1),
        (929, 1, 60, 60, 1),
        (930, 2, 10, 15, 2),
    ]
    assert collect_sorted_rows(
        concurrency.summarize_concurrency(segments_df, [], 86_400), *columns
    ) == [
        (0, 1, 70, 70, 1),
        (0, 2, 10, 15, 2),
    ]


def test_multi_day_overlap_is_counted_once_per_run_pair(spark):
    runs = [("a", "2019-05-14 23:00:00", 90_000)] * 300
    runs += [("b", "2019-05-14 23:59:59", 86_401)] * 200
    overlaps_df = concurrency.find_overlapping_job_pairs(pieces(spark, *runs), [])
    assert collect_sorted_rows(overlaps_df) == [
        ("a", "b", 60_000, 60_000 * 86_402, datetime(2019, 5, 16))
    ]


def test_non_success_statuses_count_as_failures(spark):
    runs_df = make_runs_df(
        spark, [("a", "2019-05-14", 0, status) for status in range(5)]
    )
    stats_df = run_statistics.compute_duration_stats(runs_df, [])
    assert collect_sorted_rows(stats_df, "run_count", "failed_runs", "total_text") == [
        (5, 4, None)
    ]


def test_mean_duration_is_rounded_up_before_formatting(spark):
    runs_df = make_runs_df(
        spark, [("a", "2019-05-14", seconds, 1) for seconds in (59, 60)]
    )
    stats_df = run_statistics.compute_duration_stats(runs_df, [])
    assert collect_sorted_rows(stats_df, "mean_seconds", "mean_text") == [
        (59.5, "00:01:00")
    ]
