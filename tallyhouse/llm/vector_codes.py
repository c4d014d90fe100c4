"""Compress vectors to one byte per subvector using product quantization with integer arithmetic.

Components are scaled and floored, and each vector is split into equal-length subvectors (parts).
Each subspace has a codebook trained on *all* vectors with Lloyd's algorithm: tasks find the nearest
centroids using a :class:`~tallyhouse.llm.gnat.Gnat` and emit only per-centroid sums. Integer sums
are order-independent, so codebooks and codes are deterministic across partitionings and reruns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lit,
    when,
)

from tallyhouse.llm.gnat import Gnat
from tallyhouse.llm.tasks import ship_library

MAX_ENTRIES = 256
SCALE = 1024


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids, stored in ``entries`` by (part, centroid, component) in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def dimension(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(codebook) for codebook in self.entries]

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return nearest centroid IDs by (part, vector) and total squared distance per vector."""
        matches = [
            tree.nearest(queries) for tree, queries in zip(self._trees, subvectors)
        ]
        return np.stack([m.entry for m in matches]), sum(m.squared for m in matches)


def _to_scaled_subvectors(vectors: pa.Array, num_parts: int, scale: int) -> np.ndarray:
    """Scale a non-empty batch of vectors to integers, indexed by (part, vector, component)."""
    scaled = np.floor(vectors.flatten().to_numpy() * scale).astype(np.int64)
    return np.ascontiguousarray(
        scaled.reshape(len(vectors), num_parts, -1).swapaxes(0, 1)
    )


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


def _is_within_limit(limit: float) -> Column:
    """Check that all components are numbers with magnitude below ``limit``. Never returns null."""
    # array_contains returns null if the value is missing and the array contains a null.
    is_numeric = array_contains(_embedding_as_doubles(), math.nan).eqNullSafe(False)
    max_abs = greatest(
        array_max(_embedding_as_doubles()), -array_min(_embedding_as_doubles()), lit(0)
    )
    return is_numeric & (max_abs < limit)


def _is_encodable(dimension: int, scale: int) -> Column:
    """Check a vector's dimension, and that its magnitude keeps squared distances within 2**62."""
    if not dimension:
        return lit(False)
    limit = math.isqrt(2**60 // dimension) / scale
    return _is_within_limit(limit) & (array_size(_embedding_as_doubles()) == dimension)


def _most_common_dimension(vectors: DataFrame, num_parts: int) -> int:
    length = array_size(_embedding_as_doubles())
    valid_df = vectors.filter(
        _is_within_limit(math.inf) & (length > 0) & (length % num_parts == 0)
    )
    length_counts = valid_df.groupBy(length.alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else 0


def _refine_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update each centroid to the floored mean of its cluster, unless the cluster is empty."""
    num_parts, num_centroids, sub_dim = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last axis holds a centroid's component sums followed by its count.
        totals = np.zeros((num_parts, num_centroids, sub_dim + 1), np.int64)
        for batch in filter(len, batches):
            subvectors = _to_scaled_subvectors(
                batch["vector"], num_parts, codebooks.scale
            )
            assignments = np.arange(num_parts)[:, None], codebooks.assign(subvectors)[0]
            np.add.at(totals, assignments, np.insert(subvectors, sub_dim, 1, axis=2))
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    totals_df = (
        vectors.mapInArrow(compute_partial_sums, "slot bigint, total bigint")
        .groupBy("slot")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    totals = np.zeros((num_parts, num_centroids, sub_dim + 1), np.int64)
    totals.flat[flat_indices] = values
    sums = totals[..., :sub_dim]
    counts = totals[..., sub_dim:]
    means = sums // np.maximum(counts, 1)
    return Codebooks(np.where(counts > 0, means, codebooks.entries), codebooks.scale)


def train_codebooks(
    vectors: DataFrame,
    *,
    parts: int = 4,
    entries: int = MAX_ENTRIES,
    iterations: int = 4,
    scale: int = SCALE,
) -> Codebooks:
    """Train a codebook per part on every ``embedding``, seeded from the lowest ``vec_id`` rows.

    Only the codebooks are collected to the driver. Their dimension is the most common vector length
    divisible by ``parts``, and vectors that :func:`encode_vectors` cannot encode are excluded. Null
    IDs sort last, ties on ID are broken by vector, and rows are not deduplicated. Fewer vectors
    than ``entries`` produce smaller codebooks, and no vectors produce empty ones. Other columns are
    ignored.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook has from 1 to {MAX_ENTRIES} entries")
    ship_library(vectors.sparkSession)
    is_valid = _is_encodable(_most_common_dimension(vectors, parts), scale)
    valid_df = vectors.filter(is_valid).select(
        "vec_id", _embedding_as_doubles().alias("vector")
    )
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    if not len(seeds):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    codebooks = Codebooks(
        _to_scaled_subvectors(seeds.combine_chunks(), parts, scale), scale
    )
    for _ in range(iterations):
        codebooks = _refine_codebooks(valid_df.select("vector"), codebooks)
    return codebooks


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write the codebooks to Parquet, one row per centroid, so later jobs can encode and decode.

    ``path`` must not exist, because overwriting codebooks would invalidate all stored codes.
    """
    entries = codebooks.entries
    rows = [
        (*idx, codebooks.scale, entries[idx].tolist())
        for idx in np.ndindex(entries.shape[:2])
    ]
    schema = "part int, entry int, scale bigint, components array<bigint>"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks written by :func:`save_codebooks`. Empty codebooks still encode nothing."""
    rows = sorted(
        spark.read.parquet(path)
        .select("part", "entry", "scale", "components")
        .collect()
    )
    if not rows:
        return Codebooks(np.zeros((0, 0, 0), np.int64))
    entries = np.array([row.components for row in rows], np.int64)
    last_row = rows[-1]
    return Codebooks(
        entries.reshape(last_row.part + 1, last_row.entry + 1, -1), last_row.scale
    )


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code`` (one byte per part) and the squared quantization ``error`` of ``embedding``.

    Ties go to the lowest centroid index. Rows whose vector is null or contains null or non-finite
    values are dropped. Vectors that don't match the codebook dimension, or whose error could
    overflow, are kept with a null code and error. Rows are encoded independently without
    deduplication. Other columns are preserved, and empty input returns an empty DataFrame.
    """
    ship_library(vectors.sparkSession)
    num_parts = len(codebooks.entries)

    @arrow_udf("struct<code: binary, error: bigint>")
    def encode(batch: pa.Array) -> pa.Array:
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        codes = np.zeros((len(batch), num_parts), np.uint8)
        errors = np.zeros(len(batch), np.int64)
        if not is_null.all():
            subvectors = _to_scaled_subvectors(
                batch.drop_null(), num_parts, codebooks.scale
            )
            assignments, errors[~is_null] = codebooks.assign(subvectors)
            codes[~is_null] = assignments.T
        fields = pa.array(map(bytes, codes), pa.binary()), pa.array(errors)
        return pa.StructArray.from_arrays(
            fields, ["code", "error"], mask=pa.array(is_null)
        )

    encoded = encode(
        when(
            _is_encodable(codebooks.dimension, codebooks.scale), _embedding_as_doubles()
        )
    )
    finite_df = vectors.filter(_is_within_limit(math.inf))
    return finite_df.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code``, or null if the code is null."""
    ship_library(encoded_df.sparkSession)
    part_indices = np.arange(len(codebooks.entries))

    def reconstruct_vector(code: bytes | None) -> np.ndarray | None:
        return (
            code and codebooks.entries[part_indices, [*code]].ravel() / codebooks.scale
        )

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        return pa.array(
            map(reconstruct_vector, codes.to_pylist()), pa.list_(pa.float64())
        )

    return encoded_df.withColumn("decoded", decode("code"))
