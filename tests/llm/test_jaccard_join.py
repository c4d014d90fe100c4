import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard_join, signature_trees
from tallyhouse.llm.jaccard_join import jaccard_groups
from tallyhouse.llm.signature_trees import Member, find_spanning_edges
from tests.llm.corpora import (
    components,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def are_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * len(a | b)


def brute_force(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    edges = [
        (i, j) for (i, a), (j, b) in combinations(sets_with_id, 2) if are_similar(a, b)
    ]
    component_ids = components(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingle_sets
    ]


def generate_edge_case_corpus():
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    chain_words = words(rng, 400)
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(150)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(8, 35))}" for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Pairs sharing 75 and 74 of 100 shingles: exactly at the threshold, and just below it.
    first_words = words(rng, 104)
    second_words = words(rng, 104)
    texts += map(
        " ".join, (first_words, first_words[:79], second_words, second_words[:78])
    )
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    texts += [None, "", " \n", "One two", "one\tTWO ", "É", "é"]
    texts += [generate_text(rng, 30) for _ in range(40)] + [
        "la " * 50,
        "la " * 5,
        "la " * 4,
    ]
    rng.shuffle(texts)
    null_and_duplicate_id_rows = [
        (None, base_text),
        (None, base_text),
        (900, base_text),
        (900, base_text),
        (900, "x"),
    ]
    return [*enumerate(texts, -20), *null_and_duplicate_id_rows]


@pytest.mark.parametrize("block_tokens", [jaccard_join.TOKENS_PER_BLOCK, 1_500])
def test_groups_match_brute_force(spark, monkeypatch, block_tokens):
    monkeypatch.setattr(jaccard_join, "BYTES_PER_CHUNK", 150_000)
    monkeypatch.setattr(jaccard_join, "TOKENS_PER_CHUNK", 30_000)
    rows = generate_edge_case_corpus()
    actual = jaccard_groups(documents(spark, rows), block_tokens=block_tokens).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(brute_force(rows), key=repr)


def test_exhaustive_comparison_alone_finds_every_edge(spark, monkeypatch):
    original_links_within_blocks = jaccard_join._links_within_blocks

    def link_small_buckets_only(members, large, percent):
        return original_links_within_blocks(
            members.join(large, "hub", "left_anti"), large, percent
        )

    monkeypatch.setattr(jaccard_join, "_links_within_blocks", link_small_buckets_only)
    rows = generate_edge_case_corpus()
    actual = jaccard_groups(documents(spark, rows), block_tokens=2_000).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(brute_force(rows), key=repr)


def test_edges_are_counted_once_across_buckets_and_blocks(spark):
    rows = generate_edge_case_corpus()
    shingle_sets = [
        (doc_id, set() if doc_id is None else shingles(text)) for doc_id, text in rows
    ]
    expected = [
        (i, sum(are_similar(a, b) for _, b in shingle_sets if b is not a))
        for i, a in shingle_sets
    ]
    actual = jaccard_groups(
        documents(spark, rows), count_links=True, block_tokens=2_000
    ).collect()
    assert sorted(((r.doc_id, r.n_links) for r in actual), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert sorted(
        map(tuple, jaccard_groups(documents(spark, rows)).collect())
    ) == brute_force(rows)


def make_members(token_sets):
    token_arrays = (np.array(list(token_set), np.uint64) for token_set in token_sets)
    return [
        Member(n, len(tokens), len(tokens), tokens, True)
        for n, tokens in enumerate(token_arrays)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_tree_traversal_components_match_brute_force(seed):
    rng = random.Random(seed)
    token_sets = [set(rng.sample(range(16), rng.randint(1, 12))) for _ in range(90)]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if are_similar(a, b)
    ]
    assert components(
        range(90), find_spanning_edges(make_members(token_sets), 75)
    ) == components(range(90), edges)


@pytest.mark.parametrize("families", [1, 500])
def test_tree_traversal_prunes_nearly_all_pairs(monkeypatch, families):
    comparisons = []
    original_may_link = signature_trees._may_link
    monkeypatch.setattr(
        signature_trees,
        "_may_link",
        lambda *args: comparisons.append(1) or original_may_link(*args),
    )
    token_sets = [
        {*range(n % families * 50, n % families * 50 + 50), 10**6 + n}
        for n in range(1000)
    ]
    assert len(find_spanning_edges(make_members(token_sets), 75)) == 1000 - families
    assert len(comparisons) < 10_000
