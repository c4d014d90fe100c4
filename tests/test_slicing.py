"""Tests for dimension filter propagation and the resulting pruning of fact table scans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import slicing
from tallyhouse.operators.slicing import Relation, slice_model
from tallyhouse.operators.star import Link, star_query
from tallyhouse.plans.monitoring.slices import monitoring_filtered_report
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.scans import WITHOUT_ADAPTIVE_EXECUTION, count_scanned_rows

SALES_DAY_RELATIONS = [Relation("sales", "day", "days", "day_key")]


@pytest.fixture
def days(spark, configure):
    configure(WITHOUT_ADAPTIVE_EXECUTION)
    return spark.range(28).selectExpr(
        "int(id) AS day_key", "id % 7 AS weekday", "id div 7 AS week"
    )


def create_sales_table(spark, base_dir, *partition_by):
    sales_df = spark.range(2_800, numPartitions=4).selectExpr(
        "id AS amount", "int(id div 100) AS day"
    )
    sales_df.write.partitionBy(*partition_by).parquet(f"{base_dir}/sales")
    return spark.read.parquet(f"{base_dir}/sales")


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_filters_propagate_only_from_parent_to_child(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(slicing, "MAX_BROADCAST_KEYS", broadcast_keys)
    tables = {
        "sales": make_df(
            spark, "shop string, item int", [*zip([*"abcz", None], range(5))]
        ),
        "shops": make_df(
            spark, "shop string, town int", [("a", 1), ("b", 2), ("c", 3)]
        ),
        "towns": make_df(
            spark, "town int, land string", [(1, "north"), (2, "south"), (3, "north")]
        ),
        "items": make_df(spark, "item int", [0, 1]),
        "stock": make_df(spark, "item int", [None, 1, 9]),
    }
    foreign_keys = [
        ("sales", "shop"),
        ("shops", "town"),
        ("sales", "item"),
        ("stock", "item"),
    ]
    relations = [Relation(table, key, f"{key}s", key) for table, key in foreign_keys]
    sliced = slice_model(tables, relations, {"towns": "land = 'north'"})
    assert collect_sorted_rows(sliced["sales"]) == [("a", 0), ("c", 2)]
    assert (sliced["items"].count(), sliced["stock"].count()) == (2, 3)
    assert slice_model(tables, relations, {"towns": lit(False)})["sales"].isEmpty()
    with pytest.raises(ValueError, match="no table lands"):
        slice_model(tables, relations, {"lands": "true"})


def test_key_range_skips_files_in_unpartitioned_fact_table(spark, tmp_path, days):
    model = {"sales": create_sales_table(spark, tmp_path), "days": days}
    sales_df = slice_model(
        model, SALES_DAY_RELATIONS, {"days": "week = 2 AND weekday < 5"}
    )["sales"]
    assert (count_scanned_rows(sales_df, "amount"), sales_df.count()) == (700, 500)


def test_non_contiguous_keys_prune_fact_partitions(spark, tmp_path, days):
    sales_df = create_sales_table(spark, tmp_path, "day")
    sliced = slice_model(
        {"sales": sales_df, "days": days}, SALES_DAY_RELATIONS, {"days": "weekday = 3"}
    )
    measures = {"total": F.sum("amount")}
    link = Link("day", days, "day_key")
    report_df = star_query(
        sales_df, [link], measures, by=["week"], where=col("weekday") == 3
    )
    assert (
        count_scanned_rows(sliced["sales"], "amount")
        == count_scanned_rows(report_df, "amount")
        == 400
    )


def test_monitoring_report_filters_apply_only_to_related_facts(spark, tmp_path):
    def make_records(columns, rows, **common_fields):
        return [dict(zip(columns.split(), row), **common_fields) for row in rows]

    friday, saturday = 20240301, 20240302
    log = [
        (1, "load", 0, 1, friday, 65959, 130),
        (1, "load", 0, 1, friday, 65959, 130),
        (2, "load", 0, 3, friday, 0, 5),
        (3, "load", 0, 1, friday, 70000, 5),
        (4, "load", 0, 1, saturday, 0, 5),
        (5, "other", 0, 1, friday, 0, 5),
        (6, "load", 1, 0, friday, 0, 5),
        (7, "load", 2, 0, friday, 0, 5),
    ]
    next_runs = [("load", friday, 230000), ("load", saturday, 0), ("gone", friday, 0)]
    log_columns = "instance_id job_id step_id run_status run_date run_time run_duration"
    attached_jobs = make_records("job_id next_run_date next_run_time", next_runs)
    tables = {
        "job_history": make_records(log_columns, log, server_name="s"),
        "job_categories": make_records(
            "category_id category_name", [(1, "Unsorted"), (2, "Backups")]
        ),
        "agent_jobs": make_records("job_id category_id", [("load", 1), ("other", 2)]),
        "job_steps": make_records("job_id step_id", [("load", 1)]),
        "agent_schedules": [{"server_name": "s", "attached_jobs": attached_jobs}],
        "agent_alerts": make_records(
            "category_id job_id", [(1, "other"), (2, "load")], server_name="t"
        ),
    }
    assert collect_sorted_rows(
        monitoring_filtered_report(spark, write_tables(tmp_path, tables))
    ) == [
        ("s", "Unsorted", 2, 1, 95, 1, 1, 1, 0),
        ("t", "Unsorted", 0, 0, None, 0, 0, 0, 1),
    ]
