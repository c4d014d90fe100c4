"""Incremental exact distinct counts of customers, items and orders at every calendar level."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.types import StructType

from tallyhouse.operators import bitmaps
from tallyhouse.sources.arrivals import arrived_between, batches_between
from tallyhouse.sources.scratch import materialize_with_count, new_scratch_path
from tallyhouse.sources.sinks import publish, read_stored, build_partition_filter
from tallyhouse.sources.tables import read_table

BATCH_CUTOFFS = (datetime(2022, 1, 1), datetime(2024, 3, 1))
COUNTED_KEYS = {"customers": "customer_key", "items": "item_key", "orders": "order_id"}
SUMMARY_SCHEMA = """
    channel string, order_date date, key_name string, word bigint, bits bigint, order_month date
"""


def read_stored_summary(spark: SparkSession, target: str) -> DataFrame:
    """Read the bitmaps in ``<target>/daily_keys``, which hold each key once per day and channel."""
    return read_stored(
        spark, f"{target}/daily_keys", StructType.fromDDL(SUMMARY_SCHEMA)
    )


def merge_batch(
    spark: SparkSession,
    source: str,
    target: str,
    since: datetime | None,
    until: datetime | None,
) -> int:
    """Merge the order lines loaded in ``[since, until)`` into the stored summary.

    Reads only those lines and the affected month partitions of the summary. Only bits that are not
    already set are appended, so the merge is idempotent and safe for redelivered, overlapping or
    interrupted batches. Returns the number of rows appended.
    """
    is_in_batch = arrived_between("loaded_at", since, until)
    lines = read_table(spark, source, "order_facts").filter(is_in_batch)
    daily_bitmaps = bitmaps.build_daily_bitmaps(
        lines, "order_date", COUNTED_KEYS, by=["channel"]
    )
    incoming, _ = materialize_with_count(
        daily_bitmaps.withColumn("order_month", trunc("order_date", "month")),
        "batch-keys",
    )
    existing = read_stored_summary(spark, target).filter(
        build_partition_filter(incoming, "order_month")
    )
    new_keys = materialize_with_count(
        bitmaps.subtract_bitmaps(incoming, existing), "new-keys"
    )
    if new_keys.size:
        publish(
            new_keys.rows,
            f"{target}/daily_keys",
            mode="append",
            partition_by=["order_month"],
        )
    return new_keys.size


def distinct_counts(spark: SparkSession, target: str) -> DataFrame:
    """Compute distinct counts per channel using only the stored summary.

    Rows with a null channel hold the rollup across all channels.
    """
    summary = read_stored_summary(spark, target)
    counts = bitmaps.count_distinct_by_level(
        summary, "order_date", [*COUNTED_KEYS], by=["channel"]
    )
    return counts.drop("rolled_up")


def distinct_counts_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
    deliveries: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Load order lines incrementally and count distinct keys from day level to grand total.

    ``cuts`` splits the lines into numbered batches by ``loaded_at``, and ``deliveries`` lists the
    batches to merge, in any order. Counts come from the summary without rescanning the lines.
    Late-arriving lines are counted under their order date.
    """
    target = target or new_scratch_path(spark, "distinct-counts")
    for batch in batches_between(cuts, deliveries):
        merge_batch(spark, source, target, batch.since, batch.until)
    return distinct_counts(spark, target)
