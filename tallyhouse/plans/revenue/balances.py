"""Account balances: a snapshot fact that is restated by revisions and not additive over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, trunc

from tallyhouse.operators.calendars import get_date_range
from tallyhouse.operators.snapshots import get_latest_revisions, filter_newer_revisions
from tallyhouse.operators.time_intelligence import Sum, measure_pack
from tallyhouse.sources.arrivals import Batch, batches_between
from tallyhouse.sources.scratch import materialize_with_count, new_scratch_path
from tallyhouse.sources.sinks import (
    publish,
    read_stored,
    replace_partitions,
    build_partition_filter,
)
from tallyhouse.sources.tables import read_table

BALANCE_KEY = ("account_id", "balance_date")
BALANCE_MONTH = "balance_month"
BATCH_CUTOFFS = (datetime(2023, 4, 1), datetime(2024, 1, 1))


def closing_balances(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly closing balances per ledger, with prior-quarter and prior-year comparisons.

    Uses only the latest revision of balances reported for the exact closing date.
    """
    balances = read_table(spark, source, "account_balances")
    report = measure_pack(
        get_latest_revisions(balances.drop("loaded_at"), BALANCE_KEY, "revision"),
        "balance_date",
        [Sum("amount", "balance"), Sum("accounts", isnotnull("balance").cast("int"))],
        ["balance", "balance_pq", "balance_py"],
        grain="month",
        by=["ledger"],
        calendar=get_date_range(balances, "balance_date"),
    )
    return report.select(
        col("period_start").alias("month_start"),
        "ledger",
        col("anchor_date").alias("closing_date"),
        coalesce("accounts_balance", lit(0)).alias("accounts"),
        col("amount_balance").alias("balance"),
        col("amount_balance_pq").alias("balance_pq"),
        col("amount_balance_py").alias("balance_py"),
    )


def upsert_balances(
    spark: SparkSession, source: str, target: str, batch: Batch
) -> DataFrame:
    """Upsert one batch into ``<target>/balances``: insert new keys, update on a higher revision.

    Changes are first appended to ``<target>/revisions``, then the affected month partitions are
    rebuilt from that change log. Rerunning the batch therefore recovers from a failure at any
    point, and a batch with no changes writes nothing. Returns the stored balances.
    """
    path = f"{target}/balances"
    incoming = (
        read_table(spark, source, "account_balances")
        .filter(batch.holds("loaded_at"))
        .withColumn(BALANCE_MONTH, trunc("balance_date", "month"))
    )
    existing = read_stored(spark, path, incoming.schema)
    existing = existing.filter(build_partition_filter(incoming, BALANCE_MONTH))
    deduplicated = get_latest_revisions(incoming, BALANCE_KEY, "revision")
    changes = materialize_with_count(
        filter_newer_revisions(deduplicated, existing, BALANCE_KEY, "revision"),
        "balance-changes",
    )
    if changes.size:
        change_log = publish(
            changes.rows,
            f"{target}/revisions",
            mode="append",
            partition_by=[BALANCE_MONTH],
        )
        affected_revisions = change_log.filter(
            build_partition_filter(changes.rows, BALANCE_MONTH)
        )
        rebuilt = get_latest_revisions(affected_revisions, BALANCE_KEY, "revision")
        replace_partitions(rebuilt, path, [BALANCE_MONTH])
    return read_stored(spark, path, incoming.schema).drop(BALANCE_MONTH)


def balance_snapshot_upsert(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
    deliveries: Sequence[int] = (1, 2, 3, 1),
) -> DataFrame:
    """Upsert balances from batches that may arrive out of order or be redelivered.

    ``cuts`` splits the source into numbered batches by ``loaded_at``, and ``deliveries`` lists the
    batches to merge. The resulting table holds the latest revision per account and date.
    """
    target = target or new_scratch_path(spark, "balances")
    merged = [
        upsert_balances(spark, source, target, b)
        for b in batches_between(cuts, deliveries)
    ]
    return merged[-1]
