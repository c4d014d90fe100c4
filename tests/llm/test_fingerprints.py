import math
import random
from collections import Counter
from statistics import fmean

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import fingerprints
from tallyhouse.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import documents, generate_text


def generalised_jaccard(text_a, text_b):
    counts_a = Counter(text_a.split())
    counts_b = Counter(text_b.split())
    return (counts_a & counts_b).total() / (counts_a | counts_b).total()


def test_sample_collision_rate_matches_weighted_jaccard_similarity(spark):
    weight_pairs = [
        ([1, 1, 0], [0, 1, 1]),
        ([9, 1, 1], [1, 1, 9]),
        ([20, 5, 2], [16, 5, 3]),
        ([1], [2]),
    ]
    text_pairs = [
        [
            " ".join(f"t{trial}-{term} " * count for term, count in enumerate(weights))
            for weights in weight_pair
        ]
        for weight_pair in weight_pairs
        for trial in range(100)
    ]
    docs_df = documents(
        spark, list(enumerate(text for pair in text_pairs for text in pair))
    )
    signatures = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(fingerprint_texts(docs_df, "doc_id"))
    ]
    pairs_df = make_df(
        spark, "a string, b string", list(zip(signatures[::2], signatures[1::2]))
    )
    similarities = [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]
    for start in range(0, len(text_pairs), 100):
        expected = generalised_jaccard(*text_pairs[start])
        assert fmean(similarities[start : start + 100]) == pytest.approx(
            expected, abs=0.02
        )


def test_candidate_pruning_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(1)
    docs_df = documents(spark, [(n, generate_text(rng, 1 + 50 * n)) for n in range(60)])
    with_pruning = collect_sorted_rows(fingerprint_texts(docs_df, "doc_id", samples=16))
    monkeypatch.setattr(fingerprints, "_ROUNDING_MARGIN", math.inf)
    assert (
        collect_sorted_rows(fingerprint_texts(docs_df, "doc_id", samples=16))
        == with_pruning
    )


def reference_sample(text, sample_index):
    """Return the weighted MinHash sample ``(word, t)``, evaluating every term without pruning."""

    def extract_uniform(bits, offset, width):
        return ((bits >> offset) % 2**width + 0.5) / 2**width

    candidates = []
    for word, weight in Counter(text.lower().split()).items():
        term_hash = ((xxh64_intdigest(word.encode(), 42) + 2**63) % 2**64 - 2**63) >> 2
        seeds = (
            (term_hash + 2 * sample_index + n).to_bytes(8, "little", signed=True)
            for n in (0, 1)
        )
        first_hash, second_hash = (xxh64_intdigest(seed, 42) for seed in seeds)
        r = -math.log(
            extract_uniform(first_hash, 0, 20) * extract_uniform(first_hash, 20, 20)
        )
        c = -math.log(
            extract_uniform(first_hash, 40, 12) * extract_uniform(first_hash, 52, 12)
        )
        beta = extract_uniform(second_hash, 0, 30)
        t = math.floor(math.log(weight) / r + beta)
        candidates.append((c / math.exp(r * (t - beta + 1)), word, t))
    return min(candidates)[1:]


def test_sample_collisions_match_reference_sampler(spark):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.choices(words, range(1, 41), k=1 + n * n)) for n in range(30)]
    rows = collect_sorted_rows(
        fingerprint_texts(documents(spark, [*enumerate(texts)]), "doc_id", samples=16)
    )
    for sample_index in range(16):
        sample_hashes = [fingerprint[8 * sample_index :][:8] for _, fingerprint in rows]
        expected_samples = [reference_sample(text, sample_index) for text in texts]
        assert [*map(sample_hashes.index, sample_hashes)] == [
            *map(expected_samples.index, expected_samples)
        ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 100_000)
    texts = [
        None,
        "",
        " \n",
        "b A a",
        "a\tb a",
        long_text,
        long_text + " tail" * 100_000,
    ]
    rows = [
        *enumerate(texts),
        (8, "twice"),
        (8, "twice"),
        (8, "other"),
        (None, "twice"),
    ]
    actual = collect_sorted_rows(
        fingerprint_texts(documents(spark, rows), "doc_id", samples=16)
    )
    signatures = dict(actual)
    assert [doc_id for doc_id, _ in actual] == [None, *range(7), 8, 8, 8]
    assert (
        signatures[0]
        == signatures[1]
        == signatures[2]
        != signatures[3]
        == signatures[4]
    )
    assert signatures[5] != signatures[6] and actual.count((8, signatures[None])) == 2
    assert fingerprint_texts(documents(spark, []), "doc_id", samples=4).collect() == []
