"""Test schedules, jobs, steps and alerts against hand-computed results. All data is synthetic."""

from datetime import datetime

from tallyhouse.operators import job_definitions, run_statistics, schedules
from tallyhouse.operators.job_log import job_runs, get_step_attempts
from tests.comparing import collect_sorted_rows
from tests.frames import make_source_df


def test_formats_frequency_descriptions(spark):
    cases = {
        (1, 0, 0, 0): "Once",
        (64, 0, 0, 0): "StartUp",
        (4, 1, 0, 0): "Daily",
        (4, 3, 0, 0): "Every 3 days",
        (8, 2 + 32, 0, 1): "Monday, Friday; weekly",
        (8, 1 + 64, 0, 2): "Sunday, Saturday; every 2 weeks",
        (8, 2, 0, 0): None,
        (16, 15, 0, 2): "On day 15 of every second month",
        (16, 1, 0, 6): "On day 1 of every 6th month",
        (32, 9, 16, 1): "Last Weekday; monthly",
        (32, 3, 4, 3): "Third Tuesday; every 3 months",
        (2, 1, 0, 1): None,
    }
    columns = "freq_type freq_interval freq_relative_interval freq_recurrence_factor"
    result_df = schedules.add_frequency_text(
        make_source_df(spark, "agent_schedules", columns, cases)
    )
    assert {
        row[:4]: row[4]
        for row in collect_sorted_rows(result_df, *columns.split(), "frequency")
    } == cases


def test_once_daily_window_lasts_one_minute_and_wraps_at_midnight(spark):
    columns = "freq_subday_type freq_subday_interval active_start_time active_end_time"
    windows = [(4, 15, 70000, 180000), (1, 0, 235930, 0)]
    schedules_df = make_source_df(spark, "agent_schedules", columns, windows)
    result_df = schedules.build_schedule_dimension(schedules_df)
    assert collect_sorted_rows(
        result_df, "window_start", "window_end", "sub_frequency", "shift_number"
    ) == [
        ("07:00:00", "18:00:00", "Every 15 minutes", 1),
        ("23:59:30", "00:00:30", "Once", 2),
    ]


def test_next_run_parses_zero_time_as_midnight_and_zero_date_as_null(spark):
    attached_jobs = [("j", 20240321, 0), ("k", 0, 120000), ("j", 20240322, 1)]
    schedules_df = make_source_df(
        spark, "agent_schedules", "server_name attached_jobs", [("s", attached_jobs)]
    )
    bridge_df = schedules.job_schedules(schedules_df)
    next_runs = collect_sorted_rows(bridge_df, "entry_number", "next_run_at")
    assert next_runs[:2] == [(1, datetime(2024, 3, 21)), (2, None)]
    job_counts_df = schedules.add_server_job_count(
        schedules.build_schedule_dimension(schedules_df), bridge_df
    )
    assert collect_sorted_rows(
        job_counts_df, "dependent_jobs", "server_scheduled_jobs"
    ) == [(3, 2)]


def test_parses_package_commands_with_plain_and_escaped_quotes(spark):
    commands = [
        r'/ISSERVER "\"\DB\Fin\Load.dtsx\"" /SERVER etl01 /X',
        r'/SQL "\"\Fin\Load\"" /SERVER "\"etl02\""',
        r'/SQL "\Load" /SERVER last',
        r'/FILE "c:\Load.dtsx"',
    ]
    rows = [(n, "SSIS", command) for n, command in enumerate(commands)] + [
        (9, "TSQL", commands[0])
    ]
    steps_df = make_source_df(spark, "job_steps", "step_id subsystem command", rows)
    assert [
        row[3:]
        for row in collect_sorted_rows(
            job_definitions.build_package_inventory(steps_df)
        )
    ] == [
        (r"\DB\Fin", "Load.dtsx", "ETL01"),
        (r"\Fin", "Load", "ETL02"),
        ("", "Load", "LAST"),
        (None, None, None),
    ]


def test_step_dimension_sorts_numerically_and_converts_duration_to_minutes(spark):
    jobs_df = make_source_df(
        spark, "agent_jobs", "job_id job_name", [("j", "B"), ("k", "A")]
    )
    rows = [
        ("j", 1, "x", 13000),
        ("j", 10, "y", 29),
        ("j", 2, "z", 28),
        ("k", 1, "w", 129),
    ]
    columns = "job_id step_id step_name last_run_duration"
    steps_df = make_source_df(
        spark, "job_steps", columns, [*rows, ("deleted", 1, "v", 0)]
    )
    result_df = job_definitions.build_step_dimension(
        steps_df, job_definitions.add_job_order(jobs_df)
    )
    assert collect_sorted_rows(
        result_df, "step_order", "step_label", "last_run_minutes"
    ) == [
        (1, "w (1)", 2),
        (2, "x (2)", 90),
        (3, "z (2)", 0),
        (4, "y (2)", 1),
    ]


def test_enrich_jobs_keeps_ownerless_jobs_and_derives_name_prefix(spark):
    rows = [
        ("ETL_Sales-1", 1, None),
        ("Backup-Full_2", 99, "ops"),
        ("0A1B-77", 2, "ops"),
    ]
    jobs_df = make_source_df(
        spark, "agent_jobs", "job_name category_id owner_name", rows
    )
    category_rows = [(1, "Loads"), (2, "Report Server")]
    categories_df = make_source_df(
        spark, "job_categories", "category_id category_name", category_rows
    )
    result_df = job_definitions.enrich_jobs(jobs_df, categories_df)
    assert collect_sorted_rows(
        result_df, "job_prefix", "job_owner", "category_name"
    ) == [
        ("Backup", "ops", None),
        ("ETL", "Unknown", "Loads"),
        ("Report Server", "ops", "Report Server"),
    ]


def test_canceled_last_run_keeps_outcome_code_and_is_not_successful(spark):
    targets = [("a", 20240301, 0, 130, 3, ""), ("b", 20240301, 0, 10000, 1, "")]
    jobs_df = make_source_df(
        spark, "agent_jobs", "job_id targets", [("j", targets), ("k", [])]
    )
    targets_df = job_definitions.job_targets(jobs_df)
    assert collect_sorted_rows(
        targets_df, "target_number", "last_run_outcome", "succeeded"
    ) == [
        (0, 0, False),
        (1, 3, False),
        (2, 1, True),
    ]
    summary_df = job_definitions.summarize_jobs(
        jobs_df, jobs_df.filter("job_id = 'k'"), []
    )
    assert collect_sorted_rows(summary_df) == [(2, 1, 3690, "01:01:30")]


def test_category_summary_adds_labels_and_reports_zero_for_unused_categories(spark):
    rows = [
        (1, "REPL-Merge", 1, 1),
        (2, "Report Server", 1, 2),
        (3, "Replication", 2, 3),
    ]
    columns = "category_id category_name category_class category_type"
    categories_df = make_source_df(spark, "job_categories", columns, rows)
    jobs_df = make_source_df(spark, "agent_jobs", "category_id", [(1,), (1,), (77,)])
    alert_rows = [(3, 2**31 - 1)] * 2
    alerts_df = make_source_df(
        spark, "agent_alerts", "category_id occurrence_count", alert_rows
    )
    summary_df = job_definitions.summarize_categories(categories_df, jobs_df, alerts_df)
    assert [row[2:] for row in collect_sorted_rows(summary_df)] == [
        (None, None, 1, 0, 0),
        ("Replication", "Local", 2, 0, 0),
        ("Reports", "Multiserver", 0, 0, 0),
        ("Alert", "None", 0, 2, 2**32 - 2),
    ]


def test_last_occurrence_is_null_when_alert_never_fired(spark):
    columns = (
        "last_occurrence_date last_occurrence_time count_reset_date count_reset_time"
    )
    alerts_df = make_source_df(
        spark, "agent_alerts", columns, [(0, 0, 20240229, 90705)]
    )
    result_df = job_definitions.build_alert_dimension(alerts_df)
    reset_at = datetime(2024, 2, 29, 9, 7, 5)
    assert collect_sorted_rows(result_df, "last_occurrence_at", "count_reset_at") == [
        (None, reset_at)
    ]


def test_step_failure_count_uses_step_status_not_job_status(spark):
    entries = [(0, 1, 100), (0, 1, 230), (1, 2, 5), (1, 0, 7), (1, 1, 9), (2, 0, 4)]
    rows = [(n, "j", 20240101, n * 10000, *entry) for n, entry in enumerate(entries)]
    columns = "instance_id job_id run_date run_time step_id run_status run_duration"
    history_df = make_source_df(spark, "job_history", columns, rows)
    steps_df = make_source_df(spark, "job_steps", "job_id step_id", [("j", 1)])
    stats_df = run_statistics.compute_step_stats(
        get_step_attempts(history_df), steps_df
    ).filter("step_id = 1")
    metric_columns = "execution_count failed_executions total_text first_seconds last_seconds".split()
    assert collect_sorted_rows(stats_df, *metric_columns) == [(3, 2, "00:00:21", 5, 9)]
    drift_df = run_statistics.compute_duration_drift(job_runs(history_df), ["job_id"])
    assert collect_sorted_rows(drift_df, "first_seconds", "last_seconds") == [(60, 150)]
