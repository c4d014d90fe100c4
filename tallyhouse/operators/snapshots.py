"""Revision-based deduplication and refresh timestamps for snapshots."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tallyhouse.functions.clock import timestamp_literal


def get_latest_revisions(
    df: DataFrame, key_cols: Sequence[str], revision_col: str
) -> DataFrame:
    """Deduplicate to the row with the highest revision per key, preserving its null values."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), revision_col).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "latest.*")
        .select(*df.columns)
    )


def filter_newer_revisions(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str], revision_col: str
) -> DataFrame:
    """Return incoming rows that have a new key or a higher revision than the stored row."""
    stored_revisions = stored.select(
        *key_cols, col(revision_col).alias("_stored_revision")
    )
    is_newer = col("_stored_revision").isNull() | (
        col(revision_col) > col("_stored_revision")
    )
    return (
        incoming.join(stored_revisions, list(key_cols), "left")
        .filter(is_newer)
        .select(*incoming.columns)
    )


def add_refresh_timestamps(
    df: DataFrame, as_of: datetime, offset_hours: int
) -> DataFrame:
    """Add the refresh time in UTC and at a fixed UTC offset, ignoring daylight saving time."""
    local_time = as_of + timedelta(hours=offset_hours)
    return df.withColumns(
        {
            "refreshed_utc": timestamp_literal(as_of),
            "refreshed_local": timestamp_literal(local_time),
        }
    )
