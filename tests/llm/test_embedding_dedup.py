import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embedding_dedup, recall_audit, shards
from tallyhouse.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from tallyhouse.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    greedy_search,
    robust_prune,
)
from tallyhouse.llm.tasks import ship_library
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(rng, cluster_specs):
    """Return shuffled vectors with one randomly centred cluster per ``(size, noise)`` pair."""
    clusters = [
        rng.normal(size=32) + noise * rng.normal(size=(size, 32))
        for size, noise in cluster_specs
    ]
    return rng.permutation(np.vstack(clusters)).astype(np.float32)


def search_with_ground_truth(spark, vectors, settings):
    vectors_df = make_df(spark, SCHEMA, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(vectors_df, 0.95, settings)
    unit_vectors = unit(vectors.astype(float))
    ground_truth = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return collect_sorted_rows(result.rows), result, ground_truth


def test_edges_near_threshold_have_high_recall_and_no_false_positives(spark):
    cluster_specs = [(1, 0)] * 1500 + [(2, 0.21)] * 400 + [(60, 0.22)] * 5
    vectors = generate_clustered_vectors(np.random.default_rng(1), cluster_specs)
    rows, result, ground_truth = search_with_ground_truth(
        spark, vectors, IndexSettings(audit_every=1)
    )
    edge_counts = np.array([row[1] for row in rows])
    assert (edge_counts <= ground_truth.sum(axis=1)).all()
    assert 0.98 <= result.recall <= edge_counts.sum() / ground_truth.sum()


def test_finds_clusters_larger_than_block_size(spark):
    cluster_specs = [(1, 0)] * 600 + [(2, 0.05)] * 50 + [(500, 0.13), (200, 0), (40, 0)]
    vectors = generate_clustered_vectors(np.random.default_rng(2), cluster_specs)
    rows, _, ground_truth = search_with_ground_truth(
        spark, vectors, IndexSettings(shard_rows=128, block_rows=128)
    )
    edge_counts = np.array([row[1] for row in rows])
    component_ids = components(range(len(rows)), np.argwhere(ground_truth).tolist())
    assert (
        edge_counts <= ground_truth.sum(axis=1)
    ).all() and edge_counts.sum() >= 0.999 * ground_truth.sum()
    assert [row[2:] for row in rows] == [
        (min_id, min_id == vec_id) for vec_id, min_id in component_ids.items()
    ]


@pytest.mark.parametrize("n_shards", [16, 400, 450, 10_000])
def test_similar_pairs_share_a_shard_regardless_of_shard_count(n_shards):
    rng = np.random.default_rng(4)
    overlap = IndexSettings().overlap
    vectors = unit(rng.normal(size=(8_000, 64)))
    orthogonal = rng.normal(size=(8_000, 64))
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbours = 0.955 * vectors + math.sqrt(1 - 0.955**2) * orthogonal
    codebooks = shards.fit_codebooks(unit(rng.normal(size=(8_000, 64))), n_shards, 0.95)
    vector_shards, neighbour_shards = (
        codebooks.place(batch, overlap)[0] for batch in (vectors, neighbours)
    )
    assert (
        vector_shards.shape == (8_000, overlap) and (np.diff(vector_shards) > 0).all()
    )
    assert (vector_shards[:, :, None] == neighbour_shards[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.95


def test_dense_cluster_forms_one_ball_and_keeps_external_edges(spark):
    rng = np.random.default_rng(7)
    noise = np.repeat([0.02, 0.25, 50], [600, 60, 900])[:, None]
    vectors = (rng.normal(size=32) + noise * rng.normal(size=(len(noise), 32))).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[590:610]])
    unit_vectors = unit(vectors.astype(float))
    ball_ids = (
        shards.fit_codebooks(unit_vectors, 30, 0.95)
        .place(unit_vectors, 5)[1]
        .to_pylist()
    )
    assert len(set(ball_ids[:600]) - {None}) == 1 and None in ball_ids[600:660]
    rows, _, ground_truth = search_with_ground_truth(
        spark, vectors, IndexSettings(shard_rows=256, block_rows=256)
    )
    assert [row[1] for row in rows] == ground_truth.sum(axis=1).tolist()


def test_edge_counts_include_only_pairs_reached_by_search():
    block = {
        "vec_id": [1, 2, 3],
        "vector": [[math.cos(angle), math.sin(angle)] for angle in (0, 0.1, 0.2)],
    }
    block |= {"copies": [1, 1, 5], "shard": [7] * 3, "shards": [[4, 7], [4, 7], [5, 7]]}
    block |= {
        "is_host": [True] * 3,
        "is_alone": [True] * 3,
        "is_probe": pa.nulls(3, pa.bool_()),
    }
    adjacent_pairs_mask = np.eye(3, k=1, dtype=bool)
    with mock.patch.object(
        embedding_dedup, "_reached", return_value=adjacent_pairs_mask
    ):
        actual = embedding_dedup._search_block_pair(
            0.95, 4, pa.table(block)
        ).to_pydict()
    assert (actual["dst"], actual["n_found"], actual["n_first"]) == (
        [1, 1, 1],
        [1, 6, 1],
        [0, 5, 1],
    )


def test_recall_audit_counts_exact_edges_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(recall_audit, "ROWS_PER_BLOCK", 16)
    ship_library(spark)
    vectors = generate_clustered_vectors(np.random.default_rng(8), [(10, 0.22)] * 20)
    rows = [(n, vector, 1 + n % 3) for n, vector in enumerate(vectors.tolist())]
    points_df = make_df(
        spark, "vec_id bigint, vector array<float>, copies bigint", rows
    )
    counts_df = recall_audit.compute_exact_edge_counts(
        points_df.filter("vec_id % 5 = 0"), 40, points_df, 200, 0.95
    )
    unit_vectors = unit(vectors.astype(float))
    expected_counts = (
        (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(200, dtype=bool)
    ) @ (1 + np.arange(200) % 3)
    assert collect_sorted_rows(counts_df) == [
        (n, expected_counts[n]) for n in range(0, 200, 5) if expected_counts[n]
    ]


def test_finds_rare_edges_when_audit_sample_has_none(spark):
    unaudited_ids = np.flatnonzero(np.arange(2000) % 100)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2000, 32)).astype(np.float32)
    vectors[unaudited_ids[:40]] = vectors[unaudited_ids[40:80]] + 0.25 * rng.normal(
        size=(40, 32)
    )
    low_overlap_settings = IndexSettings(shard_rows=256, overlap=1)
    rows, result, ground_truth = search_with_ground_truth(
        spark, vectors, low_overlap_settings
    )
    edge_counts = np.array([row[1] for row in rows])
    assert (
        edge_counts.sum() >= 0.95 * ground_truth.sum() and result.probe_recall >= 0.95
    )
    assert result.recall is None
    assert (edge_counts <= ground_truth.sum(axis=1)).all()
    assert all(
        component == vec_id or ground_truth[vec_id, component]
        for vec_id, _, component, _ in rows
    )


def test_overlapping_shards_recover_missed_edges_without_double_counting(spark):
    vectors = generate_clustered_vectors(np.random.default_rng(6), [(2, 0.1)] * 500)
    low_recall_graph = GraphSettings(degree=6, beam=4)
    settings = IndexSettings(
        shard_rows=256, block_rows=128, overlap=7, graph=low_recall_graph, min_recall=0
    )
    rows, _, ground_truth = search_with_ground_truth(spark, vectors, settings)
    edge_counts = np.array([row[1] for row in rows])
    assert (
        edge_counts.sum() >= 0.99 * ground_truth.sum()
        and (edge_counts <= ground_truth.sum(axis=1)).all()
    )
    assert sum(not is_kept for *_, is_kept in rows) == edge_counts.sum() / 2


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors + invalid_vectors)]
    rows += [(20, [1.0, 0.0]), (21, [3e38, 1e36]), (22, [1e-40, 0.0])]
    rows += [
        (22, [1e-40, 0.0]),
        (23, [0.0, 1.0]),
        (24, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    # Vectors 30 and 31 have a cosine similarity of exactly 19 / 20; 30 and 32 fall just below it.
    rows += [(30, [1.0, 0.0, 0.0, 0.0, 0.0]), (31, [19.0, 5.0, 3.0, 2.0, 1.0])]
    rows += [(32, [19.0, -5.0, -3.0, -2.0, -1.000001])]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(
            with_clashing_columns(make_df(spark, SCHEMA, rows))
        ).rows
    )
    assert actual == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        *[(22, 2, 20, False)] * 2,
        (23, 0, 23, True),
        (24, 0, 24, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, SCHEMA, [])).rows.collect() == []


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    assert robust_prune(vectors, np.tile(np.arange(4), (4, 1)), 3, 1.2)[0].tolist() == [
        1,
        3,
        -1,
    ]


def test_greedy_search_finds_nearest_neighbour():
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(1000, 32))).astype(np.float32)
    queries = unit(vectors + 0.04 * rng.normal(size=vectors.shape)).astype(np.float32)
    nearest = greedy_search(
        vectors, build_graph(vectors, GraphSettings()), queries, 24
    )[:, 0]
    assert (nearest == np.arange(1000)).mean() == pytest.approx(1, abs=0.03)
