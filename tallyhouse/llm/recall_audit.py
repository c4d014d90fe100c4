"""Measure vector search recall for a set of queries against brute-force ground truth."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.shards import (
    group_by_dimension,
    iter_row_batches,
    matrix_to_list_array,
    to_normalized_matrix,
)
from tallyhouse.operators.joins import repartition_for_fan_out, union_by_name

ROWS_PER_BLOCK = 16_384
_COUNTS_SCHEMA = pa.schema({"vec_id": pa.int64(), "links": pa.int64()})


def compute_exact_edge_counts(
    queries: DataFrame,
    n_queries: int,
    points: DataFrame,
    n_points: int,
    threshold: float,
) -> DataFrame:
    """Count each query's edges (``links``) by brute force, weighting points by their ``copies``.

    Each (query block, point block) pair is processed independently. Queries with no edges are
    omitted.
    """

    def assign_block_pairs(
        df: DataFrame, block_col: str, n_rows: int, other_col: str, n_other: int
    ) -> DataFrame:
        block = pmod(xxhash64("vec_id"), lit(n_rows // ROWS_PER_BLOCK + 1)).cast("int")
        other_blocks = explode(sequence(lit(0), lit(n_other // ROWS_PER_BLOCK)))
        return df.select(
            "vec_id",
            "vector",
            "copies",
            block.alias(block_col),
            other_blocks.alias(other_col),
        )

    def count_edges(block_pair: pa.Table) -> pa.Table:
        points_by_dim = dict(
            group_by_dimension(block_pair.filter(pc.is_null(block_pair["is_query"])))
        )
        count_tables = [_COUNTS_SCHEMA.empty_table()]
        for dim, query_rows in group_by_dimension(
            block_pair.filter(block_pair["is_query"])
        ):
            if dim in points_by_dim:
                vectors = to_normalized_matrix(points_by_dim[dim])
                ids = points_by_dim[dim]["vec_id"].to_numpy()
                for batch in iter_row_batches(query_rows):
                    is_match = to_normalized_matrix(batch) @ vectors.T >= threshold
                    is_match &= batch["vec_id"].to_numpy()[:, None] != ids
                    edge_counts = is_match @ points_by_dim[dim]["copies"].to_numpy()
                    count_tables.append(
                        pa.table([batch["vec_id"], edge_counts], schema=_COUNTS_SCHEMA)
                    )
        return pa.concat_tables(count_tables)

    block_keys = ["query_block", "point_block"]
    query_blocks = assign_block_pairs(
        queries, "query_block", n_queries, "point_block", n_points
    )
    point_blocks = assign_block_pairs(
        points, "point_block", n_points, "query_block", n_queries
    )
    return (
        repartition_for_fan_out(
            union_by_name(
                [query_blocks.withColumn("is_query", lit(True)), point_blocks]
            ),
            block_keys,
        )
        .groupBy(*block_keys)
        .applyInArrow(count_edges, "vec_id bigint, links bigint")
        .filter("links > 0")
        .groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
    )


def compute_edge_recall(ground_truth: DataFrame, results: DataFrame) -> float | None:
    """Return the lower of macro- and micro-averaged recall of ``n_links`` against true ``links``."""
    n_found = coalesce("n_links", lit(0))
    n_expected = col("links")
    recall = least(avg(n_found / n_expected), F.sum(n_found) / F.sum(n_expected))
    return ground_truth.join(results, "vec_id", "left").agg(recall).first()[0]


def _rotate_vector(vector: np.ndarray, vec_id: int, cosine: float) -> np.ndarray:
    """Return a unit vector with the given ``cosine`` similarity to ``vector``.

    One-dimensional vectors can't be rotated and are returned unchanged.
    """
    if len(vector) == 1:
        return vector
    orthogonal = np.random.default_rng([vec_id % 2**64, len(vector)]).normal(
        size=len(vector)
    )
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def generate_probes(queries: DataFrame, cosine: float) -> DataFrame:
    """Generate a probe ``vector`` per query at the given cosine similarity, seeded by ``vec_id``."""

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in group_by_dimension(pa.table(batch)):
                vector_id_pairs = zip(
                    to_normalized_matrix(rows), rows["vec_id"].to_pylist()
                )
                vectors = matrix_to_list_array(
                    np.array(
                        [_rotate_vector(*pair, cosine) for pair in vector_id_pairs]
                    )
                )
                yield from pa.table(
                    [rows["vec_id"], vectors], schema=rows.schema
                ).to_batches()

    query_vectors = queries.select("vec_id", "vector")
    return query_vectors.mapInArrow(rotate_batches, query_vectors.schema)
