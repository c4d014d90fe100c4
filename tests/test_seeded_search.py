"""Check shortest distances from seed nodes against a plain Python breadth-first search."""

import random
from itertools import pairwise

import pytest

from tallyhouse.operators import seeded_search, traversal
from tallyhouse.operators.seeded_search import add_previous_node, find_nearest_seeds
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def reference_routes(edges, seeds):
    routes = []
    for origin in {origin for origin, _ in seeds}:
        frontier = {
            node: (node, None) for seed_origin, node in seeds if seed_origin == origin
        }
        visited, depth = set(), 0
        while frontier:
            routes += [
                (origin, node, depth, *route) for node, route in frontier.items()
            ]
            visited |= frontier.keys()
            out_edges = [
                (src, dst)
                for src, dst in edges
                if src in frontier and dst not in visited
            ]
            predecessors = {
                dst: [src for src, end in out_edges if end == dst]
                for _, dst in out_edges
            }
            frontier = {
                n: (min(frontier[src][0] for src in preds), min(preds))
                for n, preds in predecessors.items()
            }
            depth += 1
    return sorted(routes)


def compute_actual_routes(spark, edges, seeds):
    edges = make_df(spark, "src bigint, dst bigint", edges)
    routes_df = find_nearest_seeds(
        edges, make_df(spark, "origin bigint, node bigint", seeds)
    )
    return collect_sorted_rows(add_previous_node(routes_df, edges))


def test_handles_cycle_and_isolated_seed(spark):
    edges = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (7, 1)]
    assert compute_actual_routes(spark, edges, [(1, 1), (4, 4), (99, 99)]) == [
        (1, 1, 0, 1, None),
        (1, 2, 1, 1, 1),
        (1, 3, 1, 1, 1),
        (1, 4, 2, 1, 3),
        (4, 4, 0, 4, None),
        (99, 99, 0, 99, None),
    ]


@pytest.mark.parametrize(
    ("nodes", "pairs_per_pass"), [(90, traversal.PAIRS_PER_PASS), (25, 0)]
)
def test_shortcuts_preserve_depths_and_nearest_seeds(
    spark, monkeypatch, nodes, pairs_per_pass
):
    monkeypatch.setattr(seeded_search, "DIRECT_HOPS", 1)
    monkeypatch.setattr(traversal, "PAIRS_PER_PASS", pairs_per_pass)
    monkeypatch.setattr(traversal, "PAIRS_PER_ROW", 0)
    rng = random.Random(nodes)
    edges = [
        (n, n + rng.choice([-3, -1, 0, 1, 2, 3, 9]))
        for n in range(nodes)
        for _ in range(3)
    ]
    seeds = [(rng.randrange(4), rng.randrange(nodes)) for _ in range(9)] * 2
    assert compute_actual_routes(spark, edges, seeds) == reference_routes(edges, seeds)


def test_1000_node_chain_converges_in_under_100_passes(spark, monkeypatch):
    passes, original_fn = [], seeded_search._extended
    monkeypatch.setattr(
        seeded_search, "_extended", lambda *args: passes.append(1) or original_fn(*args)
    )
    edges = [*pairwise(range(1_000))]
    seeds = [(1, 0), (2, 3), (2, 600)]
    assert compute_actual_routes(spark, edges, seeds) == reference_routes(edges, seeds)
    assert len(passes) < 100
