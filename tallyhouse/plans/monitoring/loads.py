"""Incrementally load batches of the job log into a table of decoded runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.job_log import job_runs, get_rejected_entries
from tallyhouse.sources.arrivals import Batch, batches_between, load_once
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import (
    BATCH_COLUMN,
    insert_new_rows,
    read_stored,
    replace_partition,
)
from tallyhouse.sources.tables import read_table

BATCH_CUTOFFS = (datetime(2024, 2, 15), datetime(2024, 3, 15))

RUNS_SCHEMA = f"""
    instance_id bigint, server_name string, job_id string, run_status int, run_day date,
    started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds bigint, {BATCH_COLUMN} int
"""


def load_run_batch(spark: SparkSession, source: str, target: str, batch: Batch) -> None:
    """Merge the runs collected in one batch into ``<target>/loaded_runs``, partitioned by run day.

    Invalid entries go to ``load_quarantine``. The batch is recorded in ``load_progress`` last, so
    an interrupted batch can be safely retried and a completed batch is skipped.
    """

    def load() -> None:
        batch_entries = read_table(spark, source, "job_history").filter(
            batch.holds("collected_at")
        )
        batch_partition = {BATCH_COLUMN: batch.number}
        replace_partition(
            get_rejected_entries(batch_entries),
            f"{target}/load_quarantine",
            batch_partition,
        )
        insert_new_rows(
            job_runs(batch_entries),
            f"{target}/loaded_runs",
            key=["instance_id"],
            partition="run_day",
            batch=batch.number,
        )

    load_once(spark, f"{target}/load_progress", batch, load)


def job_history_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
    deliveries: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Load the job log incrementally and return the stored runs with their batch numbers.

    ``cuts`` splits the log into numbered batches by ``collected_at``, and ``deliveries`` lists the
    batches to load. A batch may be redelivered, for example after a restart. Late-arriving runs
    are written to the partition for their run day.
    """
    target = target or new_scratch_path(spark, "run-load")
    for batch in batches_between(cuts, deliveries):
        load_run_batch(spark, source, target, batch)
    return read_stored(spark, f"{target}/loaded_runs", StructType.fromDDL(RUNS_SCHEMA))
