"""Shared logic for streaming jobs: file ingestion, checkpointing, and reading the result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import get_table_schema
from tallyhouse.sources.sinks import BATCH_COLUMN, read_stored
from tallyhouse.streaming.deltas import DeltaTable


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that is reused within a batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class FileStreamJob(ABC):
    """A job that streams Parquet files from ``inbox`` and maintains its tables under ``target``.

    On restart, Spark replays the unfinished batch with the same ID and files.
    :meth:`apply_batch` must therefore be idempotent, even after a partially completed attempt.

    Spark tracks each file's name for ``max_file_age`` and ignores files older than that. Moved
    files keep their modification time, so the default is effectively unlimited. If files are always
    newly written, a limit such as ``30d`` bounds the list of tracked files.
    """

    source_table: ClassVar[str]
    result_table: ClassVar[str]
    result_schema: ClassVar[str]
    result_key: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, inbox: str, target: str, max_file_age: str = "36500d"
    ):
        self.spark = spark
        self.inbox = inbox
        self.target = target
        self.max_file_age = max_file_age

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of source rows."""

    def start(
        self, files_per_batch: int = 1_000, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``), or run it once."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.spark.readStream.schema(get_table_schema(self.source_table))
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", self.max_file_age)
            .parquet(self.inbox)
            .writeStream.foreachBatch(self.apply_batch)
            .option(
                "checkpointLocation", f"{self.target}/{self.result_table}_checkpoint"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int = 1_000) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(files_per_batch).awaitTermination()
        return self.result()

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*versioned_df.columns), BATCH_COLUMN).alias("latest")
        return versioned_df.groupBy(*self.result_key).agg(latest).select("latest.*")

    def _result_deltas(self, *key_cols: str) -> DeltaTable:
        path = f"{self.target}/{self.result_table}"
        return DeltaTable(path, key_cols or self.result_key, self._latest)

    def result(self) -> DataFrame:
        """Return the result table, with the most recently written row for each key."""
        schema = StructType.fromDDL(self.result_schema).add(BATCH_COLUMN, "long")
        return self._latest(
            read_stored(self.spark, self._result_deltas().path, schema)
        ).drop(BATCH_COLUMN)

    def earlier_results(
        self, rows: DataFrame, batch_id: int, *key_cols: str
    ) -> DataFrame:
        """Return the result before ``batch_id``, limited to the keys and columns of ``rows``."""
        versioned_df = rows.withColumn(BATCH_COLUMN, lit(batch_id).cast("long"))
        return self._latest(
            self._result_deltas(*key_cols).matching(versioned_df, batch_id)
        ).drop(BATCH_COLUMN)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` into the result table by key, leaving other keys unchanged."""
        self._result_deltas().add(
            rows.withColumn(BATCH_COLUMN, lit(batch_id).cast("long")), batch_id
        )
