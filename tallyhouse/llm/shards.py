"""Assign vectors to overlapping cluster shards, each identified by a pair of centroids.

A *coarse* centroid approximates a vector's direction, and a *fine* centroid that of its residual.
Two codebooks of ``k`` centroids therefore define ``k * k`` shards, and each vector is assigned to
its ``overlap`` highest-scoring shards. The codebooks are fitted by k-means on at most
``MAX_SAMPLE_SIZE`` vectors and broadcast, so assignment takes one scan and no shuffle at any scale.

``MAX_CENTROIDS`` caps the shard count at about 16 million; beyond that, shards grow in size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhouse.llm.arrays import flatten_list_array, to_list_array

MAX_CENTROIDS = 4_096
MAX_SAMPLE_SIZE = 65_536
SAMPLE_PER_CENTROID = 256
_KMEANS_ITERATIONS = 6
_ROWS_PER_BATCH = 256


def to_normalized_matrix(rows: pa.Table) -> np.ndarray:
    """Return ``vector`` as L2-normalized float64 rows. Vectors must be nonzero and equal in length."""
    matrix = (
        flatten_list_array(rows["vector"])[0]
        .reshape(rows.num_rows, -1)
        .astype(np.float64)
    )
    # Scaling by a power of two is exact and avoids overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(dimension, rows)`` for each distinct ``vector`` dimension."""
    dimensions = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dimensions, dim)))
        for dim in pc.unique(dimensions).to_pylist()
    )


def iter_row_batches[Rows: (pa.Table, np.ndarray)](rows: Rows) -> Iterator[Rows]:
    """Yield small batches of rows to bound the size of intermediate matrix products."""
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )


def _centroid_std(centroids: np.ndarray) -> float:
    return math.sqrt(centroids.var(axis=0).sum()) or 1.0


@dataclass(frozen=True)
class Codebooks:
    """Coarse and fine unit centroids for vectors of a given dimension.

    A coarse centroid's *ball* contains the vectors whose cosine similarity to it exceeds
    ``ball_cosine``.
    """

    coarse: np.ndarray
    fine: np.ndarray
    ball_cosine: float = math.inf

    @cached_property
    def _between(self) -> np.ndarray:
        return self.coarse.astype(np.float32) @ self.fine.astype(np.float32).T

    def place(self, vectors: np.ndarray, overlap: int) -> tuple[np.ndarray, pa.Array]:
        """Return each unit vector's shard ids in ascending order, and its ball id or null."""
        coarse_sims = vectors @ self.coarse.T
        nearest = np.argsort(-coarse_sims, axis=1, kind="stable")[:, :overlap]
        coarse_sims = np.take_along_axis(coarse_sims, nearest, axis=1)[:, :, None]
        residual_sims = (vectors @ self.fine.T)[:, None] - coarse_sims * self._between[
            nearest
        ]
        scores = coarse_sims / _centroid_std(
            self.coarse
        ) + residual_sims / _centroid_std(self.fine)
        scores = scores.reshape(len(vectors), -1)
        top_idx = np.argpartition(-scores, min(overlap, scores.shape[1]) - 1, axis=1)[
            :, :overlap
        ]
        cell_ids = vectors.shape[1] * MAX_CENTROIDS + nearest
        cell_idx, fine_idx = np.divmod(top_idx, len(self.fine))
        shard_ids = (
            np.take_along_axis(cell_ids, cell_idx, axis=1) * MAX_CENTROIDS + fine_idx
        )
        return np.sort(shard_ids), pa.array(
            cell_ids[:, 0], mask=coarse_sims[:, 0, 0] <= self.ball_cosine
        )


def _select_separated_points(
    points: np.ndarray, max_similarity: float, limit: int
) -> np.ndarray:
    """Greedily select up to ``limit`` points with pairwise similarity below ``max_similarity``."""
    selected, count = points[:limit].copy(), 1
    for point in points[1:]:
        if count == limit:
            break
        if (selected[:count] @ point).max() < max_similarity:
            selected[count], count = point, count + 1
    return selected[:count]


def _fit_spherical_kmeans(
    points: np.ndarray, num_centroids: float, max_similarity: float
) -> np.ndarray:
    """Fit spherical k-means, keeping centroids apart to avoid splitting near-duplicate clusters."""
    limit = min(math.ceil(num_centroids), MAX_CENTROIDS)
    centroids = _select_separated_points(points, max_similarity, limit)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        for batch in iter_row_batches(points):
            np.add.at(sums, np.argmax(batch @ centroids.T, axis=1), batch)
        centroids = _select_separated_points(
            sums / np.linalg.norm(sums, axis=1, keepdims=True), max_similarity, limit
        )
    return centroids


def fit_codebooks(sample: np.ndarray, num_shards: float, threshold: float) -> Codebooks:
    """Fit codebooks that partition a sample of unit vectors into about ``num_shards`` shards.

    A ball's radius is half the angle for the cosine ``threshold``, and coarse centroids are more
    than twice that angle apart. So vectors in the same ball always match, and vectors in different
    balls never do.
    """
    max_similarity = 2 * threshold**2 - 1
    ball_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    coarse = _fit_spherical_kmeans(sample, math.sqrt(num_shards), max_similarity)
    nearest_centroids = coarse[
        np.concatenate(
            [(batch @ coarse.T).argmax(axis=1) for batch in iter_row_batches(sample)]
        )
    ]
    coarse_sims = np.einsum("ij,ij->i", sample, nearest_centroids)
    residuals = (sample - coarse_sims[:, None] * nearest_centroids)[
        np.abs(coarse_sims) < threshold
    ]
    if not len(residuals):
        return Codebooks(coarse, coarse[:1], ball_cosine)
    residuals /= np.linalg.norm(residuals, axis=1, keepdims=True)
    return Codebooks(
        coarse,
        _fit_spherical_kmeans(residuals, num_shards / len(coarse), max_similarity),
        ball_cosine,
    )


def fit_shard_codebooks(
    points: DataFrame, num_points: int, num_shards: float, threshold: float
) -> dict[int, Codebooks]:
    """Fit codebooks per ``vector`` dimension, sampling the ``num_points`` rows by ``vec_id`` hash."""
    sample_size = min(
        SAMPLE_PER_CENTROID * (math.isqrt(int(num_shards)) + 1), MAX_SAMPLE_SIZE
    )
    sample_hash = xxhash64("vec_id")
    downsampled = points.filter(
        pmod(sample_hash, lit(max(num_points // (2 * sample_size), 1))) == 0
    )
    sample = (
        downsampled.orderBy(sample_hash).limit(sample_size).select("vector").toArrow()
    )
    return {
        dim: fit_codebooks(
            to_normalized_matrix(rows), num_shards * len(rows) / len(sample), threshold
        )
        for dim, rows in group_by_dimension(sample)
    }


def assign_shards(
    points: DataFrame, codebooks: dict[int, Codebooks], overlap: int
) -> DataFrame:
    """Add each ``vector``'s ``shards``, in ascending order, and its ``ball`` or null.

    Vectors of different dimensions never share a shard. If a dimension is too rare to have
    codebooks, all its vectors go to a single shard.
    """
    broadcast_codebooks = points.sparkSession.sparkContext.broadcast(codebooks)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in group_by_dimension(pa.table(batch)):
                dim_codebooks = broadcast_codebooks.value.get(dim) or Codebooks(
                    np.eye(1, dim), np.eye(1, dim)
                )
                for row_batch in iter_row_batches(rows):
                    shard_ids, ball_ids = dim_codebooks.place(
                        to_normalized_matrix(row_batch), overlap
                    )
                    with_shards = row_batch.append_column(
                        "shards", matrix_to_list_array(shard_ids)
                    )
                    yield from with_shards.append_column("ball", ball_ids).to_batches()

    return points.mapInArrow(
        assign_batches, f"{points.schema.toDDL()}, shards array<bigint>, ball bigint"
    )
