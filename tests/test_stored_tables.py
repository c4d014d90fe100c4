"""Tests for the tables that batch jobs write, including reruns and recovery from mid-run failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from tallyhouse.plans.calendars.dimensions import warehouse_calendar_publish
from tallyhouse.plans.equivalents import get_equivalent_sql
from tallyhouse.plans.monitoring import loads
from tallyhouse.plans.monitoring.clashes import job_clash_prior_day
from tallyhouse.plans.monitoring.ingest import ingest_history_extract
from tallyhouse.plans.monitoring.model import monitoring_model_refresh
from tallyhouse.plans.revenue import balances
from tallyhouse.plans.revenue.model import time_intelligence_model_refresh
from tallyhouse.plans.revenue.order_lines import UNITS
from tallyhouse.plans.schema.catalog import schema_report_refresh
from tallyhouse.plans.schema.dependencies import dependency_hierarchy
from tallyhouse.plans.schema.graph_store import publish_graph_extracts
from tallyhouse.sources.sinks import read_stored
from tallyhouse.sources.tables import MissingColumnsError
from tests.comparing import assert_matches_sql, collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the job's process."""


def stop(*_):
    raise SimulatedCrash


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def stored(spark, target):
    return lambda table: read_stored(spark, f"{target}/{table}")


def test_refresh_overwrites_entire_monitoring_model(
    spark, tiny, awkward, target, stored
):
    clash_count = job_clash_prior_day(
        spark, tiny, target=target, today=date(2024, 3, 1)
    ).count()
    monitoring_model_refresh(spark, tiny, target=target)
    totals_df = monitoring_model_refresh(spark, awkward, target=target, culture="de-DE")
    assert_matches_sql(totals_df, get_equivalent_sql(monitoring_model_refresh), awkward)
    assert_matches_sql(
        stored("job_clash"), get_equivalent_sql(job_clash_prior_day), awkward
    )
    days = collect_sorted_rows(stored("calendar"), "calendar_date", "month_name")
    assert (days[0], days[-1]) == (
        (date(2024, 1, 31), "Januar"),
        (date(2024, 3, 31), "März"),
    )
    assert (stored("time_of_day").count(), stored("statuses").count()) == (86_400, 5)
    refresh_times = (datetime(2024, 3, 20, 12), datetime(2024, 3, 20, 6))
    assert collect_sorted_rows(stored("refresh_time")) == [refresh_times]
    reject_reasons = collect_sorted_rows(
        stored("quarantine").select("verdict").distinct()
    )
    assert reject_reasons == [("bad_date",), ("bad_duration",), ("bad_time",)]
    assert stored("job_clash_by_day").count() == clash_count > 0


def test_clash_table_write_preserves_other_dates(spark, awkward, target, stored):
    def run_for_day(day):
        return job_clash_prior_day(
            spark, awkward, target=target, today=date(2024, 3, day + 1)
        )

    expected_counts = {day: run_for_day(day).count() for day in (18, 19, 18)}
    stored_counts = collect_sorted_rows(
        stored("job_clash_by_day").groupBy("clash_date").count()
    )
    assert stored_counts == [
        (date(2024, 3, day), count) for day, count in expected_counts.items()
    ]


def test_balance_upsert_handles_out_of_order_batches_crashes_and_reruns(
    spark, monkeypatch, awkward, target
):
    upsert = balances.balance_snapshot_upsert
    upsert(spark, awkward, target=target, deliveries=[3])
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(balances, "replace_partitions", stop)
        upsert(spark, awkward, target=target, deliveries=[1])
    merged_df = upsert(spark, awkward, target=target, deliveries=[1, 2])
    assert_matches_sql(merged_df, get_equivalent_sql(upsert), awkward)

    mtimes_before_rerun = get_parquet_mtimes(target)
    upsert(spark, awkward, target=target, deliveries=[3])
    assert get_parquet_mtimes(target) == mtimes_before_rerun


# Synthetic extract with intentionally duplicated and malformed rows.
RAW_EXTRACT = """\
Entry,server_name,job_id,step_id,run_status,run_date,run_time,run_duration,message,unwanted
1,s,j,0,1,20240229,0,130,"fine, really",
1,s,j,0,1,20240229,0,130,"fine, really",
1,s,j,0,1,20240229,000000,000130,"fine, really",
2,s,j,0,1,yesterday,250000,-1,,
3,s,j,0,1,20240229,250000,-1,,
4,s,j,0,1,20240229,1,-1,,
five,s,j,0,1,20240229,0,0,,
"""


def test_ingest_accepts_valid_and_quarantines_invalid_entries(
    spark, tmp_path, target, stored
):
    extract_path = tmp_path / "extract.csv"
    extract_path.write_text(RAW_EXTRACT)
    with pytest.raises(MissingColumnsError, match="instance_id"):
        ingest_history_extract(spark, str(extract_path), target=target)
    actual_df = ingest_history_extract(
        spark, str(extract_path), target=target, taken_from={"instance_id": "Entry"}
    )
    assert collect_sorted_rows(
        actual_df, "instance_id", "copies", "verdict", "start_time", "duration_seconds"
    ) == [
        (None, 1, "bad_identity", "00:00:00", 0),
        (1, 3, "ok", "00:00:00", 90),
        (2, 1, "bad_date", None, None),
        (3, 1, "bad_time", None, None),
        (4, 1, "bad_duration", "00:00:01", None),
    ]
    assert collect_sorted_rows(stored("accepted_entries"), "message") == [
        ("fine, really",)
    ]
    raw_values = collect_sorted_rows(
        stored("quarantined_entries"), "raw_instance_id", "raw_run_date"
    )
    assert raw_values[0] == ("2", "yesterday")


def test_measure_table_reflects_refresh_options(spark, tiny, target, stored):
    refresh = time_intelligence_model_refresh
    refresh(spark, tiny, target=target, calculations=["value"], measures=[UNITS])
    options = {
        "date_col": "due_date",
        "grain": "year",
        "by": [],
        "calculations": ["value", "py"],
    }
    refresh(spark, tiny, target=target, measures=[UNITS], **options)
    assert stored("measures").columns == ["year_start", "units", "units_py"]
    years_df = stored("fact_calendar").select("year_number").distinct()
    assert stored("measures").count() == years_df.count()


def test_warehouse_calendar_publish_overwrites_table_and_registers_view(
    spark, tiny, awkward, target
):
    warehouse_calendar_publish(spark, tiny, target=target)
    warehouse_calendar_publish(spark, awkward, target=target)
    bounds_df = spark.sql("SELECT min(date_key), max(date_key) FROM warehouse_calendar")
    assert collect_sorted_rows(bounds_df) == [(20070101, 20311231)]


def test_schema_report_filters_to_single_database(spark, awkward, target, stored):
    full_df = schema_report_refresh(spark, awkward, target=target)
    expected = collect_sorted_rows(
        full_df.filter("server_name = '' AND database_name = 'Sales'")
    )
    filtered_df = schema_report_refresh(
        spark, awkward, target=target, server="", database="Sales"
    )
    assert collect_sorted_rows(filtered_df) == expected != []
    ids = set(collect_sorted_rows(filtered_df, "object_id"))
    assert set(collect_sorted_rows(stored("child_tables"), "object_id")) == ids
    assert set() < set(collect_sorted_rows(stored("columns"), "object_id")) <= ids
    assert "column_definition" in stored("columns").columns
    assert (
        not stored("table_relationships")
        .filter("constraint_columns LIKE '[%] = [%]'")
        .isEmpty()
    )


def test_graph_extracts_have_referential_integrity(spark, awkward, target, stored):
    publish_graph_extracts(spark, awkward, target=target)
    ids = collect_sorted_rows(spark.table("graph_all_nodes"), "node_id")
    assert (
        len(ids) == len(set(ids)) == stored("nodes").count() + stored("reports").count()
    )
    for edges_df in (spark.table("graph_relationships"), spark.table("graph_uses")):
        assert (
            set()
            < {
                *collect_sorted_rows(edges_df, "from_id"),
                *collect_sorted_rows(edges_df, "to_id"),
            }
            <= set(ids)
        )
    assert all(name.startswith("parent_") for name in stored("parent_objects").columns)
    problems = collect_sorted_rows(
        stored("unresolved_uses").select("problem").distinct()
    )
    assert problems == [("ambiguous_table",), ("unknown_table",)]
    hierarchy_df = stored("hierarchy").drop("node_id")
    assert_matches_sql(hierarchy_df, get_equivalent_sql(dependency_hierarchy), awkward)


def test_hierarchy_logs_databases_exceeding_max_depth(
    spark, caplog, awkward, target, stored
):
    dependency_hierarchy(spark, awkward, target=target, max_depth=1)
    assert (
        f"{stored('databases_too_deep').count()} databases exceed 1 levels"
        in caplog.text
    )
