"""Test versioned models under failed, interrupted, concurrent and rolled-back refreshes."""

import sys
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, coalesce, col, lit

from tallyhouse.plans.revenue.sales_model import (
    extend_sales_model,
    sales_model_refresh,
    read_monthly_summary,
)
from tallyhouse.sources import sinks, versions
from tallyhouse.sources.sinks import publish, publish_all, read_stored
from tallyhouse.sources.versions import open_model, atomic_refresh
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "model")


def sizes(model):
    return {name: model[name].count() for name in model.entries}


def make_failing_df(spark):
    return spark.range(100).filter(assert_true(col("id") != 77, "a bad row").isNull())


def test_failed_overwrite_preserves_existing_table(spark, target):
    schema = publish(spark.range(10), target).schema
    with pytest.raises(PySparkException, match="a bad row"):
        publish(make_failing_df(spark), target)
    assert read_stored(spark, target, schema).count() == 10


def test_overwrite_and_append_can_read_from_target_table(spark, target):
    initial_df = publish(
        spark.range(4).withColumn("odd", col("id") % 2), target, partition_by=["odd"]
    )
    publish(initial_df.filter("id > 1"), target, partition_by=["odd"])
    publish(initial_df.filter("id = 0"), target, mode="append", partition_by=["odd"])
    assert collect_sorted_rows(read_stored(spark, target)) == [(0, 0), (2, 0), (3, 1)]
    assert initial_df.count() == 4


def test_multi_table_refresh_is_atomic(spark, target, monkeypatch):
    publish_all({"a": spark.range(1), "b": spark.range(2), "c": spark.range(3)}, target)
    snapshot = open_model(spark, target)
    initial_counts = {"a": 1, "b": 2, "c": 3}
    with pytest.raises(PySparkException, match="a bad row"):
        publish_all({"a": spark.range(10), "b": make_failing_df(spark)}, target)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(versions.Location, "create", lambda *_: sys.exit())
        publish_all({"a": spark.range(10), "b": spark.range(20)}, target)
    with atomic_refresh(spark, target, reason="third try") as refresh:
        refresh.write({"a": spark.range(5), "b": spark.range(0).toDF("renamed")})
        assert sizes(open_model(spark, target)) == initial_counts

    latest = open_model(spark, target)
    assert (latest.version, latest.notes) == (2, {"reason": "third try"})
    assert (sizes(latest), latest["b"].columns) == (
        {"a": 5, "b": 0, "c": 3},
        ["renamed"],
    )
    assert sizes(snapshot) == initial_counts


def test_refresh_is_not_committed_after_concurrent_write(spark, target):
    with pytest.raises(versions.ConcurrentRefreshError), atomic_refresh(
        spark, target
    ) as stale_refresh:
        stale_refresh.write({"a": spark.range(1)})
        publish_all({"a": spark.range(2)}, target)
    assert sizes(open_model(spark, target)) == {"a": 2}


def test_rejects_refresh_based_on_stale_version(spark, target):
    snapshot = open_model(spark, target)
    with atomic_refresh(spark, target, by="another job"):
        pass
    with pytest.raises(versions.ConcurrentRefreshError), versions.following(
        snapshot, by="this job"
    ):
        pass
    assert open_model(spark, target).notes == {"by": "another job"}


def test_restore_version_and_find_unreferenced_folders(spark, target):
    publish_all({"a": spark.range(1)}, target)
    publish_all({"a": spark.range(2), "b": spark.range(3)}, target)
    rolled_back_folder = str(Path(open_model(spark, target).folder("a")).parent)
    versions.restore_version(spark, target, 1)
    assert sizes(open_model(spark, target)) == {"a": 1}
    with atomic_refresh(spark, target) as active_refresh:
        active_refresh.write({"b": spark.range(4)})
        assert versions.find_unreferenced_folders(spark, target, keep=2) == []
        assert versions.find_unreferenced_folders(spark, target, keep=1) == [
            rolled_back_folder
        ]


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).selectExpr("id % 2 AS odd", "id")


def test_append_creates_version_that_supports_rollback_and_compaction(spark, target):
    publish(numbers(spark, 2), target, partition_by=["odd"])
    combined_df = publish(
        numbers(spark, 2, 4).select("id", "odd"), target, mode="append"
    )
    assert collect_sorted_rows(combined_df) == [(0, 0), (0, 2), (1, 1), (1, 3)]
    assert collect_sorted_rows(open_model(spark, target, 1)["table"]) == [
        (0, 0),
        (1, 1),
    ]
    assert versions.find_unreferenced_folders(spark, target, keep=1) == []

    uncompacted_folders = [
        str(Path(folder).parent)
        for folder in open_model(spark, target).folders("table")
    ]
    compacted = versions.compact(spark, target)
    assert collect_sorted_rows(
        spark.read.parquet(f"{compacted.folder('table')}/odd=1")
    ) == [(1,), (3,)]
    assert (
        versions.find_unreferenced_folders(spark, target, keep=1) == uncompacted_folders
    )
    assert versions.compact(spark, target).version == compacted.version == 3
    assert sizes(versions.restore_version(spark, target, 1)) == {"table": 2}


def test_appended_rows_and_totals_commit_atomically(spark, target):
    def load_batch(batch_df):
        with atomic_refresh(spark, target) as refresh:
            refresh.append({"lines": batch_df})
            total_df = refresh.model["lines"].agg(F.sum("id").alias("total"))
            refresh.write({"total": total_df}, rules={"total": col("total") < 100})

    publish_all({"lines": numbers(spark, 0)}, target, partition_by={"lines": ["odd"]})
    with pytest.raises(PySparkException, match="a row of total breaks"):
        load_batch(numbers(spark, 100, 102))
    load_batch(numbers(spark, 3, 5))
    model = open_model(spark, target)
    assert (
        collect_sorted_rows(model["lines"]),
        collect_sorted_rows(model["total"]),
    ) == ([(0, 4), (1, 3)], [(7,)])


def test_rejects_incompatible_writes_to_versioned_table(spark, target):
    published_df = publish(numbers(spark, 2), target, partition_by=["odd"])
    for mismatched_df in (
        published_df.drop("id"),
        published_df.withColumn("id", lit("text")),
    ):
        with pytest.raises(ValueError, match="has the columns"):
            publish(mismatched_df, target, mode="append")
    with pytest.raises(ValueError, match="has versions"):
        sinks.replace_partitions(published_df, target, ["odd"])
    with pytest.raises(ValueError, match="has versions"):
        sinks.replace_partition(published_df, target, {"odd": 1})
    with pytest.raises(PySparkException, match="already exists"):
        publish(published_df, target, mode="errorifexists")
    assert versions.list_published_versions(spark, target) == [1]


def test_interrupted_first_overwrite_preserves_unversioned_table(
    spark, target, monkeypatch
):
    publish(numbers(spark, 2), target, mode="append", partition_by=["odd"])
    monkeypatch.setattr(versions.Location, "create", lambda *_: sys.exit())
    with pytest.raises(SystemExit):
        publish(numbers(spark, 9), target, partition_by=["odd"])
    assert collect_sorted_rows(read_stored(spark, target)) == [(0, 0), (1, 1)]


def test_failed_validation_preserves_sales_model(spark, tmp_path, target):
    order_lines = [
        {
            "order_date": day,
            "channel": channel,
            "amount": amount,
            "loaded_at": datetime(year, 6, 1),
        }
        for day, channel, amount, year in [
            (date(2022, 1, 30), "shop", Decimal(5), 2022),
            (date(2022, 1, 31), "web", Decimal(7), 2022),
            (date(2022, 3, 2), "web", None, 2022),
            (date(2022, 3, 9), "web", Decimal(-4), 2023),
        ]
    ]
    source = write_tables(tmp_path / "source", {"order_facts": order_lines})
    sales_model_refresh(spark, source, target=target, cutoff=datetime(2023, 1, 1))
    non_negative_revenue = {"revenue": coalesce("revenue", lit(0)) >= 0}
    with pytest.raises(PySparkException, match="a row of revenue breaks"):
        sales_model_refresh(
            spark, source, target=target, attempt=2, rules=non_negative_revenue
        )
    assert collect_sorted_rows(read_monthly_summary(spark, target)) == [
        (date(2022, 1, 1), 1, 2, 2, 12),
        (date(2022, 2, 1), 1, 0, 28, None),
        (date(2022, 3, 1), 1, 1, 2, None),
    ]
    refreshed_df = sales_model_refresh(spark, source, target=target, attempt=3)
    assert collect_sorted_rows(refreshed_df)[-1] == (date(2022, 3, 1), 3, 2, 9, -4)


def test_incremental_sales_load_counts_each_line_once(spark, tmp_path, target):
    def write_source(name, *order_lines):
        rows = [
            dict(zip(("order_date", "amount", "loaded_at"), line))
            for line in order_lines
        ]
        return write_tables(tmp_path / name, {"order_facts": rows})

    first_cutoff = datetime(2022, 2, 1)
    second_cutoff = datetime(2022, 4, 1)
    old_source = write_source(
        "old", (date(2022, 1, 30), Decimal(5), datetime(2022, 1, 31))
    )
    # The new source no longer has the earlier order line and adds a late-arriving one for January.
    new_source = write_source(
        "new",
        (date(2022, 1, 31), Decimal(-7), first_cutoff),
        (date(2022, 2, 2), None, datetime(2022, 2, 3)),
        (date(2022, 3, 31), Decimal(9), second_cutoff),
    )
    extend_sales_model(spark, old_source, target, first_cutoff)
    with pytest.raises(PySparkException, match="a row of revenue breaks"):
        extend_sales_model(
            spark, new_source, target, second_cutoff, {"revenue": lit(False)}
        )
    for cutoff in (second_cutoff, second_cutoff, first_cutoff):
        extend_sales_model(spark, new_source, target, cutoff)
    expected = [(date(2022, 1, 1), 2, 2, 2, -2), (date(2022, 2, 1), 2, 1, 2, None)]
    assert collect_sorted_rows(read_monthly_summary(spark, target)) == expected
    assert versions.compact(spark, target).notes["cutoff"] == str(second_cutoff)
