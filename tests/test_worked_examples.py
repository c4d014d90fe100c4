"""Test operators against hand-computed results, independent of any SQL. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import calendars, catalog, graph, statistics
from tallyhouse.operators.job_log import step_runs
from tallyhouse.operators.run_statistics import summarize_runs_by_status
from tallyhouse.operators.star import Link, count_distinct_attributes
from tallyhouse.operators.time_intelligence import (
    Sum,
    guarded_moving_average,
    measure_pack,
)
from tallyhouse.operators.time_of_day import time_of_day
from tests.comparing import collect_sorted_rows
from tests.frames import make_df, make_runs_df, make_source_df


def assert_row_has(rows, **expected):
    assert rows.select(*expected).first().asDict() == expected


class TestCalendars:
    @pytest.fixture
    def leap_day(self, spark):
        return make_df(spark, "calendar_date date", [date(2024, 2, 29)])

    def test_date_parts(self, leap_day):
        assert_row_has(
            calendars.add_date_parts(leap_day),
            year_quarter="2024 Q1",
            quarter_sort="202401",
            year_month="2024-02",
            month_days=29,
            day_name="Thursday",
            weekday_number=5,
        )

    def test_month_key_is_yyyymm_and_month_index_is_sequential(self, leap_day):
        numbered_df = calendars.add_sequence_numbers(leap_day, start=date(2022, 8, 19))
        assert_row_has(
            calendars.add_date_parts(numbered_df),
            month_key=202402,
            month_index=26,
            quarter_index=9,
            year_day_number=60,
        )

    def test_period_bounds_and_same_weekday_prior_year(self, leap_day):
        assert_row_has(
            calendars.add_same_weekday_py(calendars.add_period_bounds(leap_day)),
            same_weekday_py_key=20230302,
            prior_month_ends=datetime(2024, 1, 31, 23, 59, 59),
            first_day_yn="N",
            last_day_yn="Y",
        )

    def test_relative_flags_offsets_and_age_buckets(self, leap_day):
        for transform in (
            calendars.add_relative_flags,
            calendars.add_offsets,
            calendars.add_age_buckets,
        ):
            leap_day = transform(leap_day, today=date(2024, 3, 30))
        assert_row_has(
            leap_day, is_this_month=False, is_this_year=True, is_future=False
        )
        assert_row_has(
            leap_day, day_offset=-30, week_offset=-4, quarter_offset=0, age_bucket=60
        )

    def test_timezone_conversion_crosses_date_boundary(self, spark):
        fact_df = make_df(
            spark, "at timestamp_ntz, ahead int", [(datetime(2024, 7, 2, 13, 59), 540)]
        )
        zone = "America/Chicago"
        localized_df = calendars.assign_local_day(
            fact_df, "at", zone=zone, offset_minutes_col="ahead"
        )
        assert_row_has(localized_df, base_date=date(2024, 7, 1))

    def test_time_of_day_attributes_just_after_noon(self, spark):
        assert_row_has(
            time_of_day(spark).filter("time_key = 120705"),
            minute_key=727,
            second_key=43626,
            minute_label="12:07 PM",
            military_hour="12:00:00",
            shift_name="Shift 1",
        )


class TestTimeCalculations:
    @pytest.fixture
    def facts(self, spark):
        values_by_day = {
            (2023, 2, 28): 1,
            (2023, 3, 1): 10,
            (2023, 12, 5): 100,
            (2024, 2, 29): 1000,
        }
        return make_df(
            spark,
            "day date, x int",
            [(date(*day), x) for day, x in values_by_day.items()],
        )

    def test_rolling_and_prior_year_calculations_read_outside_date_filter(self, facts):
        expected = {"mat": 1100, "mat_calendar": 1110, "py": 1, "previous_year": 111}
        expected["active_average_3m"] = 550
        result_df = measure_pack(
            facts,
            "day",
            [Sum("x", "x")],
            list(expected),
            grain="month",
            dates=lambda day: day >= "2024-02-01",
        )
        assert_row_has(
            result_df, **{f"x_{name}": value for name, value in expected.items()}
        )

    def test_guarded_moving_average_requires_as_many_rows_as_window_days(self, facts):
        with_duplicate_df = facts.union(facts.filter("x = 10"))
        result_df = guarded_moving_average(with_duplicate_df, "day", "x", days=3)
        assert [row[1:] for row in collect_sorted_rows(result_df)] == [
            (1, None),
            (3, 7.0),
            (1, None),
            (1, None),
        ]


class TestSegments:
    @pytest.fixture
    def sales(self, spark):
        rows = [("a", 1, 60), ("b", 1, 5), ("b", 2, 25), ("c", 2, 10)]
        return make_df(spark, "item string, quarter int, x int", rows)

    @pytest.fixture
    def bands(self, spark):
        rows = [
            ("top", Decimal(0), Decimal("0.8")),
            ("rest", Decimal("0.8"), Decimal(1)),
        ]
        schema = "abc_class string, lower_share decimal(3,2), upper_share decimal(3,2)"
        return make_df(spark, schema, rows)

    def test_statistics_of_daily_totals(self, spark):
        rows = [
            (date(2024, 1, day), x)
            for day, x in [(1, 1), (1, 1), (2, 4), (3, None), (9, 12)]
        ]
        fact_df = make_df(spark, "day date, x int", rows)
        count, median, *dispersion = statistics.compute_daily_statistics(
            fact_df, "day", F.sum("x")
        ).first()
        assert (count, median) == (3, 4)
        assert sorted(dispersion) == pytest.approx(
            [(56 / 3) ** 0.5, 28**0.5, 56 / 3, 28]
        )

    def test_distinct_attribute_count_includes_null(self, spark, sales):
        items_df = make_df(
            spark, "id string, brand string", list(zip("abcd", ["X", None, "X", "Y"]))
        )
        result_df = count_distinct_attributes(
            sales, Link("item", items_df, "id"), {"brands": "brand"}
        )
        assert collect_sorted_rows(result_df) == [(3, 2)]


class TestGraph:
    """Sale has two foreign keys to Store, Store has one to Region, and the last key is dangling."""

    @pytest.fixture
    def objects(self, spark):
        names = enumerate(["Region", "Store", "Sale"], start=1)
        rows = [
            (n, name, "USER_TABLE", "s", "d", "dbo", [(1, 1, 10**n)])
            for n, name in names
        ]
        columns = (
            "object_id object_name type_desc server_name database_name schema_name"
        )
        rows.append((4, "Tidy", "SQL_STORED_PROCEDURE"))
        return make_source_df(
            spark, "catalog_objects", f"{columns} partition_list", rows
        )

    @pytest.fixture
    def pairs(self, spark):
        rows = [(8, 1, 3, 1, 2, 2), (7, 2, 3, 2, 2, 1), (7, 1, 3, 1, 2, 2)]
        rows += [(5, 1, 2, 1, 1, 1), (9, 1, 3, 1, 4, 1)]
        endpoint_cols = (
            f"{side}_{part}_id"
            for side in catalog.KEY_SIDES
            for part in ("object", "column")
        )
        columns = " ".join(["constraint_id", "key_position", *endpoint_cols])
        return make_source_df(spark, "fk_columns", columns, rows)

    @pytest.fixture
    def edges(self, objects, pairs):
        return graph.build_triplets(
            graph.build_object_nodes(objects), catalog.foreign_keys(pairs)
        )

    def test_fk_edges_reference_counts_and_two_hop_paths(self, objects, pairs, edges):
        nodes_df = graph.build_object_nodes(objects)
        foreign_keys_df = catalog.foreign_keys(pairs)
        assert collect_sorted_rows(
            graph.build_fk_edges(foreign_keys_df, nodes_df), "constraint_id"
        ) == [(5,), (7,), (8,)]
        counts_df = graph.count_references(nodes_df, foreign_keys_df)
        ranked = collect_sorted_rows(
            counts_df, "reference_rank", "object_name", "reference_count"
        )
        assert ranked == [(1, "Store", 2), (2, "Region", 1)]
        paths = collect_sorted_rows(
            graph.find_two_hop_paths(edges),
            "parent_name",
            "child_name",
            "grandchild_name",
        )
        assert paths == [("Region", "Store", "Sale")] * 2

    def test_column_lists_are_ordered_by_constraint_then_position(
        self, spark, pairs, edges
    ):
        rows = [
            (table, *column) for table in (2, 3) for column in [(1, "a"), (2, "b]")]
        ]
        columns_df = make_source_df(
            spark, "catalog_columns", "object_id column_id column_name", rows
        )
        referenced_df = catalog.get_referenced_columns(pairs, columns_df).filter(
            "referenced_object_id = 2"
        )
        assert_row_has(
            referenced_df, constraint_count=2, column_names="[b]]], [a], [b]]]"
        )
        assert_row_has(
            catalog.add_column_pairs(edges, pairs, columns_df).filter(
                "constraint_id = 7"
            ),
            constraint_columns="[Sale].[a] = [Store].[b]]], [Sale].[b]]] = [Store].[a]",
        )

    def test_relationship_report_includes_dangling_foreign_keys(self, objects, pairs):
        inventory_df = catalog.build_table_inventory(objects)
        result_df = catalog.build_relationship_report(
            catalog.foreign_keys(pairs), inventory_df
        )
        actual = collect_sorted_rows(
            result_df, "constraint_id", "referencing_table", "referenced_rows"
        )
        assert (actual[0], actual[-1]) == (
            (5, "[dbo].[Store]", 10),
            (9, "[dbo].[Sale]", None),
        )

    def test_parent_table_impacts_reports_using_child_table(
        self, spark, objects, edges
    ):
        columns = "report_id report_name server_name database_name uses"
        report = (1, "Map", "s", "d", [("STORE", "pins"), ("Gone", "")])
        registry_df = make_source_df(spark, "report_registry", columns, [report])
        assert_row_has(graph.build_report_nodes(registry_df), report_type="SSRS")
        usage_df = graph.build_usage_edges(
            graph.resolve_report_uses(registry_df, graph.build_object_nodes(objects))
        )
        result_df = graph.compute_report_impact(edges, usage_df)
        assert collect_sorted_rows(result_df, "parent_name", "report_name") == [
            ("Region", "Map")
        ]


def test_summarizes_runs_by_status_with_labels(spark):
    job_statuses = [("a", 0), ("a", 0), ("b", 0), ("a", 3), ("b", 4)]
    runs_df = make_runs_df(
        spark, [(job, "2024-01-01", 5, status) for job, status in job_statuses]
    )
    result_df = summarize_runs_by_status(
        runs_df, make_df(spark, "job_id string", ["a"]), by=[]
    )
    assert collect_sorted_rows(result_df) == [
        (0, "Failed", 3, 2, 15),
        (3, "Canceled", 1, 1, 5),
        (4, "Running", 1, 1, 5),
    ]


def test_step_runs_excludes_deleted_steps(spark):
    rows = [(step, "j", step, 20240228, 235930, 1000045) for step in (0, 1, 2)]
    columns = "instance_id job_id step_id run_date run_time run_duration"
    steps_df = make_source_df(
        spark, "job_steps", "job_id step_id step_uid", [("j", 1, "u")]
    )
    result_df = step_runs(make_source_df(spark, "job_history", columns, rows), steps_df)
    assert collect_sorted_rows(result_df, "step_uid", "ended_at") == [
        ("u", datetime(2024, 3, 4, 4, 0, 15))
    ]
