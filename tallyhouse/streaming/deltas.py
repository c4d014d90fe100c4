"""Log-structured Parquet tables to which each micro-batch writes only its changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tallyhouse.operators.joins import min_max_bounds, lookup, within_bounds

# Part of the storage layout: these can't change once a table has been written.
DELTAS_PER_MERGE = 8
NUM_HASH_BUCKETS = 4_096

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}
HASH_BUCKET_COLUMN = "key_part"

MergeFunction = Callable[[DataFrame], DataFrame]


def get_active_folders(num_batches: int) -> set[str]:
    """Return the folders that hold the first ``num_batches`` batches.

    Each base-8 digit of ``num_batches`` is the folder count of one level. A level 0 folder holds
    one batch. The batch that would fill a level's eighth slot is compacted with the other seven
    into a folder of the next level. A million batches thus need at most 49 folders. No batch
    writes to a folder that it reads, so its input is unchanged on retry.
    """
    folders, level = set(), 0
    while num_batches:
        num_batches, num_slots = divmod(num_batches, DELTAS_PER_MERGE)
        folders |= {f"level={level}/slot={slot}" for slot in range(num_slots)}
        level += 1
    return folders


@dataclass(frozen=True)
class DeltaTable:
    """A table of per-batch deltas, compacted with ``merge``.

    ``merge`` must be associative: merging partial results must equal merging all rows at once.
    Files are sorted by ``key``, so a lookup skips data outside its min/max range on the first key
    column, which must not be null. That suits keys that begin with a date. If a batch's keys span
    the whole range, set ``hashed``. Rows are then sorted into ``NUM_HASH_BUCKETS`` buckets by a
    hash of the key, and a lookup reads only the files and pages of the matching buckets.
    """

    path: str
    key: Sequence[str]
    merge: MergeFunction = lambda df: df
    hashed: bool = False

    def _laid_out(self, df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(*self.key), lit(NUM_HASH_BUCKETS))
        return df.withColumn(HASH_BUCKET_COLUMN, bucket) if self.hashed else df

    def _read(
        self, template_df: DataFrame, folders: set[str], predicate: Column
    ) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in sorted(folders))
        reader = template_df.sparkSession.read.schema(
            self._laid_out(template_df).schema
        )
        return reader.parquet(*paths).filter(predicate).drop(HASH_BUCKET_COLUMN)

    def _could_match(self, df: DataFrame) -> Column:
        if self.hashed:
            buckets = self._laid_out(df).select(HASH_BUCKET_COLUMN).distinct().collect()
            return expr(
                f"{HASH_BUCKET_COLUMN} IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
            )
        leading_key = self.key[0]
        bounds = df.agg(
            *(bound.alias(name) for name, bound in min_max_bounds(leading_key).items())
        ).first()
        return within_bounds(leading_key, bounds, df.schema[leading_key].dataType)

    def matching(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return unmerged rows from earlier batches for the keys in ``df``, using its schema."""
        if not batch_id:
            return df.limit(0)
        stored_df = self._read(df, get_active_folders(batch_id), self._could_match(df))
        return lookup(stored_df, df.select(*self.key).distinct(), self.key, "left_semi")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write the delta for ``batch_id``. Must be called for every batch, even an empty one."""
        active_before = get_active_folders(batch_id)
        active_after = get_active_folders(batch_id + 1)
        (output_folder,), folders_to_compact = (
            active_after - active_before,
            active_before - active_after,
        )
        if folders_to_compact:
            df = self.merge(
                df.unionByName(self._read(df, folders_to_compact, lit(True)))
            )
        df = self._laid_out(df)
        sort_cols = [HASH_BUCKET_COLUMN, *self.key] if self.hashed else self.key
        if folders_to_compact:
            df = df.repartitionByRange(*sort_cols, xxhash64(*df.columns))
        writer = df.sortWithinPartitions(*sort_cols).write.options(**SMALL_PAGE_OPTIONS)
        writer.parquet(f"{self.path}/{output_folder}", "overwrite")
