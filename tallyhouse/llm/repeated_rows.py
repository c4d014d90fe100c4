"""Deduplicate rows by id and text, and restore the duplicates after processing.

Hash partitioning can't separate identical rows, so many duplicates would otherwise overload a
single task.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from tallyhouse.llm.tasks import null_to_empty
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import repartition_for_fan_out, lookup

_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_BATCH = 100_000


class DistinctTexts(NamedTuple):
    """Deduplicated rows (``doc_id``, ``text``, ``copies``) and their estimated size in bytes."""

    rows: DataFrame
    bytes: int


def deduplicate_texts(docs: DataFrame) -> DistinctTexts:
    """Deduplicate by id and text, counting occurrences in ``copies``. Null text becomes empty.

    Duplicates are detected by hash, so texts aren't shuffled when the input has none.
    """
    texts = docs.select(col("doc_id").cast("bigint"), null_to_empty().alias("text"))
    hashed = texts.withColumn("variant", xxhash64("text"))
    keys = ["doc_id", "variant"]
    row_bytes = F.max(octet_length("text")).cast("bigint") + _ROW_OVERHEAD_BYTES
    counts = hashed.groupBy(*keys).agg(
        count("*").alias("copies"), row_bytes.alias("bytes")
    )
    total_bytes, n_duplicate_keys = counts.agg(
        F.sum("bytes"), count_if(col("copies") > 1)
    ).first()
    single_copy = lit(1).cast("bigint").alias("copies")
    if not n_duplicate_keys:
        return DistinctTexts(texts.select("*", single_copy), total_bytes or 0)
    with_counts = lookup(
        hashed, store(counts.filter("copies > 1"), "repeated-rows").rows, keys
    )
    deduplicated = with_counts.filter("copies > 1").groupBy(*texts.columns).count()
    unique_rows = with_counts.filter(isnull("copies")).select(
        *texts.columns, single_copy
    )
    return DistinctTexts(unique_rows.union(deduplicated), total_bytes)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column, distributing the work across tasks."""
    output_columns = df.drop("copies").columns
    copies = col("copies")
    batch_start = col("_first")
    batches = df.withColumn(
        "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_BATCH)))
    )
    copy_numbers = sequence(
        batch_start, least(batch_start + _COPIES_PER_BATCH - 1, copies)
    )
    return (
        repartition_for_fan_out(batches, batches.columns)
        .select(*output_columns, explode(copy_numbers))
        .select(*output_columns)
    )
