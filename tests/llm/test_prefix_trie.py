"""Test the trie and tree contraction against pure Python references. Chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import prefix_trie as trie
from tallyhouse.llm import tree_contraction
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import with_clashing_columns
from tests.llm.plain_trie import reference_conversations, reference_trie


def conversations(spark, rows):
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    return with_clashing_columns(turns_df)


def test_edge_case_conversations_match_reference_trie(spark, monkeypatch):
    monkeypatch.setattr(trie, "TURNS_PER_SLICE", 2)
    monkeypatch.setattr(trie, "IDS_PER_BLOCK", 3)
    rng = random.Random(11)
    roles = ["user", "user", "", None]
    texts = [None, "", "hi", "é🙂", "long " * 40_000]
    rows = [
        (conv_id, rng.choice([n, n, n, 0, None]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, -(2**63), 2**63 - 1, *range(-20, 60)]
        for n in range(rng.randint(1, 5))
    ]
    rows += rows[::9] + [
        (conv_id, n, "user", "same") for conv_id in range(90, 130) for n in (0, 1)
    ]
    rows += [(200, 0, "a:", "b"), (201, 0, "a", ":b")]
    conv_ids_df = make_df(spark, "conv_id bigint", [1000, 999, 999, 5, None])
    trie_df = trie.build_prefix_trie(
        trie.order_turns(conversations(spark, rows)), conv_ids_df
    )
    assert collect_sorted_rows(trie_df) == reference_trie(
        reference_conversations(rows) | {999: (), 1000: ()}
    )


def test_builds_expected_trie_with_custom_token_counts(spark):
    turns_by_conv = {1: "abc", 2: "abd", 3: "ab", 4: "ba"}
    rows = [
        (conv_id, n, "user", text)
        for conv_id, turns in turns_by_conv.items()
        for n, text in enumerate(turns)
    ]
    trie_df = trie.build_prefix_trie(
        trie.order_turns(conversations(spark, rows), tokens=lit(10))
    )
    assert collect_sorted_rows(trie_df.drop("ends_sha256")) == [
        (1, 0, None, 4, 2, 3, 40),
        (1, 1, 1, 3, 1, 2, 40),
        (1, 2, 1, 3, 2, 2, 20),
        (1, 3, 1, 1, 0, 1, 0),
        (2, 3, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 1, 1, 0),
        (4, 2, 4, 1, 0, 1, 0),
    ]


def test_empty_input_returns_empty_trie(spark):
    assert trie.build_prefix_trie(trie.order_turns(conversations(spark, []))).isEmpty()


def test_deep_forest_contracts_in_few_passes(spark, monkeypatch):
    rng, n_nodes = random.Random(1), 900
    chain = {n: n - 1 if n else None for n in range(n_nodes // 2)}
    branches = {
        n: rng.choice([0, n - 1, rng.randrange(n), None])
        for n in range(n_nodes // 2, n_nodes)
    }
    parents = chain | branches
    amounts = {node: rng.choice([None, -3, 1, 10**12]) for node in parents}
    expected = {node: amount or 0 for node, amount in amounts.items()}
    for node in reversed(parents):
        if parents[node] is not None:
            expected[parents[node]] += expected[node]
    rows = [
        (n, parent, [*parents.values()].count(n), amounts[n])
        for n, parent in parents.items()
    ]
    forest_df = make_df(
        spark, "node bigint, parent bigint, children bigint, amount bigint", rows
    )

    rake_calls = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    assert collect_sorted_rows(
        tree_contraction.subtree_totals(forest_df, ["amount"]).rows
    ) == [*expected.items()]
    assert len(rake_calls) < 20


def test_rejects_parent_cycle(spark):
    rows = [(1, 2, 2, 1), (2, 3, 1, 1), (3, 1, 1, 1), (4, 1, 0, 1), (5, None, 0, 1)]
    forest_df = make_df(
        spark, "node bigint, parent bigint, children bigint, amount bigint", rows
    )
    with pytest.raises(ValueError, match="its own ancestor"):
        tree_contraction.subtree_totals(forest_df, ["amount"])
