"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

import tallyhouse

SLICE_BYTES = 4 << 20

_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to all executors, including those that replace lost executors."""
    sc = spark.sparkContext
    package_dir = Path(tallyhouse.__file__).parent
    archive_name = f"tallyhouse-{tallyhouse.__version__}.zip"
    with _ship_lock:
        loaded_from_archive = not package_dir.is_dir()
        if loaded_from_archive or any(
            path.endswith(archive_name) for path in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", archive_name)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(str(archive_path))


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def _iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` bytes without splitting any text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))


def map_texts(
    spark: SparkSession,
    column: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF.

    ``batch_fn`` receives size-bounded slices with no nulls and must return one result per text.
    """
    ship_library(spark)

    @arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, _iter_text_slices(texts))
            pa.default_memory_pool().release_unused()

    return map_batches(null_to_empty(column))
