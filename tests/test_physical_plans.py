"""Test physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from tallyhouse.operators.joins import lookup, spread_join
from tallyhouse.operators.time_intelligence import DistinctCount, hierarchy_totals
from tallyhouse.plans.directory import PLANS
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import read_table

JIT_METHOD_LIMIT = 8_000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_execution(df):
    df.collect()
    return df._jdf.queryExecution()


def get_final_plan(df):
    return (
        get_query_execution(df).executedPlan().toString().split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "to_date_growth",
        "distinct_customers_to_date",
        "moving_average_months",
        "moving_price_extremes",
        "revenue_by_date_role",
    ],
)
def test_time_calculations_use_single_scan_and_no_join(spark, tiny, name):
    plan = get_final_plan(PLANS[name](spark, tiny))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan


def test_log_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scan = re.search(
        "FileScan.*", get_final_plan(PLANS["run_duration_stats"](spark, tiny))
    )[0]
    assert "EqualTo(step_id,0)" in scan
    assert "message" not in scan and "server_name" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "time_of_day_dimension",
        "job_runtime_trend",
        "run_duration_forecast",
        "step_runs",
    ],
)
def test_decoding_codegen_stays_below_jit_method_limit(spark, tiny, name):
    stages = get_query_execution(PLANS[name](spark, tiny)).debug().codegenToSeq()
    method_sizes = [
        stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
    ]
    assert 0 < max(method_sizes) < JIT_METHOD_LIMIT


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 999).alias("key")
    skewed_df = spark.range(40_000, numPartitions=8).select("id", join_key)
    assert "skew=true" in get_final_plan(
        lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_spread_join_distributes_single_key_across_partitions(spark):
    left_df = spark.range(300).select((col("id") < 0).alias("key"), "id")
    pairs_df = spread_join(
        left_df, left_df.toDF("key", "other"), ["key"], rows_per_block=30
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_table_neighbours_pushes_down_name_filter(spark, tiny, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(PLANS["table_neighbours"](spark, tiny))
    assert re.search(r"PushedFilters: .*In\(object_name", plan)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the optimized plan of every DataFrame that is written or collected."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    return plans


def test_monitoring_model_scans_log_once(spark, tiny, plans_run):
    PLANS["monitoring_model_refresh"](spark, tiny).collect()
    assert len(re.findall("Relation .*collected_at", "\n".join(plans_run))) == 1


def test_csv_extract_is_parsed_once(spark, tiny, tmp_path, plans_run):
    write_csv(read_table(spark, tiny, "job_history"), f"{tmp_path}/files")
    PLANS["ingest_history_extract"](
        spark, f"{tmp_path}/files", target=str(tmp_path)
    ).collect()
    assert len(re.findall("Relation .* csv", "\n".join(plans_run))) == 1


@pytest.mark.parametrize("key", ["customer_key", "territory"])
def test_distinct_counts_use_single_scan_for_all_hierarchy_levels(
    spark, tiny, plans_run, key
):
    order_lines_df = read_table(spark, tiny, "order_facts")
    totals = hierarchy_totals(
        order_lines_df, "order_date", DistinctCount("keys", key)
    ).collect()
    assert len(re.findall("Relation .*loaded_at", "\n".join(plans_run))) == 1
    assert (
        max(row["keys"] or 0 for row in totals)
        == order_lines_df.agg(count_distinct(key)).first()[0]
    )
