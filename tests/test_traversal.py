"""Test graph algorithms against Python references on random graphs and very long chains."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators import traversal
from tallyhouse.operators.joins import spread_join
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def make_arcs_df(spark, arcs):
    return make_df(spark, "src bigint, dst bigint", arcs)


def generate_random_arcs(seed):
    """Generate short forward arcs, with duplicates, self-loops and back arcs that form cycles."""
    rng = random.Random(seed)
    sources = [rng.randrange(-10, 90) for _ in range(150)]
    return [(src, src + rng.choice([-2, -1, 0, 1, 1, 1, 2, 2, 3])) for src in sources]


def distances(arcs):
    adjacency = defaultdict(set)
    for src, dst in arcs:
        adjacency[src].add(dst)
    depths_by_source = {}
    for source in {node for arc in arcs for node in arc}:
        depths, frontier, depth = {}, {source}, 0
        while frontier:
            depths |= dict.fromkeys(frontier, depth)
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - set(depths)
            depth += 1
        depths_by_source[source] = depths
    return depths_by_source


def reference_strongly_connected_components(arcs):
    reachable = distances(arcs)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return sorted(
        (n, min(members), len(members))
        for n, members in components.items()
        if len(members) > 1
    )


def reference_walk_totals(arcs):
    reachable = distances(arcs)
    reachable_from_cycle = {
        node for src, dst in arcs if src in reachable[dst] for node in reachable[dst]
    }

    @cache
    def compute_totals(node):
        upstream = [compute_totals(src) for src, dst in arcs if dst == node]
        return 1 + sum(walks for walks, _ in upstream), max(
            (n + 1 for _, n in upstream), default=0
        )

    return [
        (
            node,
            *((None, None) if node in reachable_from_cycle else compute_totals(node)),
        )
        for node in sorted(reachable)
    ]


@pytest.mark.parametrize("seed", [1, 2])
class TestRandomGraphs:
    @pytest.mark.parametrize("pairs_per_pass", [traversal.PAIRS_PER_PASS, 200])
    def test_propagate_bitmaps(self, spark, monkeypatch, seed, pairs_per_pass):
        monkeypatch.setattr(traversal, "PAIRS_PER_PASS", pairs_per_pass)
        monkeypatch.setattr(traversal, "PAIRS_PER_ROW", 0)
        arcs = generate_random_arcs(seed)
        expected = defaultdict(int)
        initial_bitmaps = [
            (node, node // 60, 1 << node % 60) for node in distances(arcs)
        ]
        for (_, block, bit), reachable in zip(
            initial_bitmaps, distances(arcs).values()
        ):
            for dst in reachable:
                expected[dst, block] |= bit
        bitmaps_df = make_df(
            spark, "node bigint, block int, bits bigint", initial_bitmaps
        )
        result_df = traversal.propagate_bitmaps(make_arcs_df(spark, arcs), bitmaps_df)
        assert collect_sorted_rows(result_df) == sorted(
            (*key, bits) for key, bits in expected.items()
        )

    @pytest.mark.parametrize("pairs_per_pass", [traversal.PAIRS_PER_PASS, 0])
    def test_shortest_distances(self, spark, monkeypatch, seed, pairs_per_pass):
        monkeypatch.setattr(traversal, "PAIRS_PER_PASS", pairs_per_pass)
        monkeypatch.setattr(traversal, "PAIRS_PER_ROW", 0.5)
        arcs = generate_random_arcs(seed)
        expected = [
            (src, dst, n)
            for src, depths in distances(arcs).items()
            for dst, n in depths.items()
            if n
        ]
        assert collect_sorted_rows(
            traversal.compute_shortest_distances(make_arcs_df(spark, arcs))
        ) == sorted(expected)

    def test_strongly_connected_components(self, spark, seed):
        arcs = generate_random_arcs(seed)
        assert collect_sorted_rows(
            traversal.strongly_connected_components(make_arcs_df(spark, arcs))
        ) == reference_strongly_connected_components(arcs)

    def test_connected_components(self, spark, seed):
        arcs = generate_random_arcs(seed)
        expected = reference_strongly_connected_components(
            arcs + [(dst, src) for src, dst in arcs]
        )
        assert (
            collect_sorted_rows(
                traversal.connected_components(make_arcs_df(spark, arcs))
            )
            == expected
        )

    def test_walk_totals(self, spark, seed):
        arcs = [
            (src, dst)
            for src, dst in generate_random_arcs(seed)
            if src < dst or src > 60
        ]
        assert collect_sorted_rows(
            traversal.compute_walk_totals(make_arcs_df(spark, arcs))
        ) == reference_walk_totals(arcs)


@pytest.mark.parametrize("pairs_per_row", [0, 3, 100])
def test_walk_totals_are_independent_of_path_doubling_limit(
    spark, monkeypatch, pairs_per_row
):
    monkeypatch.setattr(traversal, "PAIRS_PER_PASS", 0)
    monkeypatch.setattr(traversal, "PAIRS_PER_ROW", pairs_per_row)
    arcs = [(n, n + step) for n in range(8) for step in (1, 2)]
    arcs += [(-n, 0) for n in range(1, 12)] + [(4, 20 + n) for n in range(11)]
    assert collect_sorted_rows(
        traversal.compute_walk_totals(make_arcs_df(spark, arcs))
    ) == reference_walk_totals(arcs)


def test_walk_count_overflow_returns_null(spark):
    doubled_chain = list(pairwise(range(66))) * 2
    actual = collect_sorted_rows(
        traversal.compute_walk_totals(make_arcs_df(spark, doubled_chain))
    )
    assert actual[62:64] == [(62, 2**63 - 1, 62), (63, None, 63)]


class TestLongChains:
    LENGTH = 1000

    @pytest.fixture(autouse=True)
    def takes_few_passes(self, monkeypatch):
        calls = []
        original_materialize = traversal.materialize_measuring

        def materialize_spy(*args, **measures):
            calls.append(args)
            return original_materialize(*args, **measures)

        monkeypatch.setattr(traversal, "materialize_measuring", materialize_spy)
        yield
        assert 0 < len(calls) < 40

    def test_longest_walk(self, spark):
        result_df = traversal.compute_walk_totals(
            make_arcs_df(spark, pairwise(range(self.LENGTH)))
        )
        assert collect_sorted_rows(result_df) == [
            (n, n + 1, n) for n in range(self.LENGTH)
        ]

    def test_connected_component(self, spark):
        result_df = traversal.connected_components(
            make_arcs_df(spark, pairwise(range(self.LENGTH)))
        )
        assert collect_sorted_rows(result_df) == [
            (n, 0, self.LENGTH) for n in range(self.LENGTH)
        ]

    def test_cycle(self, spark):
        cycle_arcs = pairwise([-1, *range(self.LENGTH), 0, -2])
        result_df = traversal.strongly_connected_components(
            make_arcs_df(spark, cycle_arcs)
        )
        assert collect_sorted_rows(result_df) == [
            (n, 0, self.LENGTH) for n in range(self.LENGTH)
        ]

    def test_bidirectional_chain(self, spark):
        bidirectional_arcs = pairwise(
            [*range(self.LENGTH), *reversed(range(self.LENGTH))]
        )
        result_df = traversal.strongly_connected_components(
            make_arcs_df(spark, bidirectional_arcs)
        )
        assert collect_sorted_rows(result_df) == [
            (n, 0, self.LENGTH) for n in range(self.LENGTH)
        ]


def test_bitmap_propagation_avoids_skew_on_high_degree_node(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    partition_sizes = []

    def join_spy(left, right, keys, **options):
        joined_df = spread_join(left, right, keys, rows_per_block=32, **options)
        if "bits" in joined_df.columns:
            partition_sizes.extend(
                n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
            )
        return joined_df

    monkeypatch.setattr(traversal, "spread_join", join_spy)
    bitmaps_df = make_df(
        spark, "node bigint, block bigint, bits bigint", [(0, n, 1) for n in range(300)]
    )
    arcs_df = make_arcs_df(spark, [(0, n) for n in range(1, 301)])
    assert traversal.propagate_bitmaps(arcs_df, bitmaps_df).count() == 301 * 300
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
