"""Test product quantisation and its GNAT search tree against exhaustive search."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import gnat, vector_codes
from tallyhouse.llm.queries import compressed_vectors
from tallyhouse.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def exhaustive(entries, queries):
    squared_distances = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_codes(rows):
    valid_rows = [
        r
        for r in rows
        if r[1] and all(x is not None and math.isfinite(x) for x in r[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subspaces = np.hsplit(
        np.array([[math.floor(1024 * x) for x in row[1]] for row in valid_rows]), 4
    )
    codebooks = [subvectors[:256].copy() for subvectors in subspaces]
    for codebook, subvectors in zip(codebooks * 4, subspaces * 4):
        assignments, _ = exhaustive(codebook, subvectors)
        for cluster in set(assignments):
            codebook[cluster] = (
                subvectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    codes, errors = zip(*map(exhaustive, codebooks, subspaces))
    errors, error_by_label = sum(errors).tolist(), Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    return Counter(
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            valid_rows, np.transpose(codes).tolist(), errors
        )
    )


def assert_matches_reference_codes(spark, source):
    embeddings_df = spark.read.parquet(f"{source}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )
    actual = compressed_vectors(spark, str(source)).collect()
    assert Counter(map(tuple, actual)) == reference_codes(embeddings_df.collect())


@given(st.integers(0, 2**31 - 1), st.integers(-2, 2))
def test_floor_and_ceil_sqrt_are_exact(root, offset):
    value = max(root * root + offset, 0)
    floor_root = gnat.floor_sqrt(np.array([value]))[0]
    ceil_root = gnat.ceil_sqrt(np.array([value]))[0]
    assert floor_root == math.isqrt(value)
    assert ceil_root == floor_root + (floor_root * floor_root != value)


@pytest.mark.parametrize("degree", [1, 2, 16])
@pytest.mark.parametrize(
    ("width", "spread"), [(1, 300), (2, 6), (3, 40), (16, 2), (4, 2**29)]
)
def test_gnat_finds_nearest_entry_and_breaks_ties_by_lowest_index(
    degree, width, spread
):
    points = np.random.default_rng(width).integers(-spread, spread, (2_256, width))
    result = gnat.Gnat(points[:256], degree).nearest(points)
    assert np.array_equal(
        [result.entry, result.squared], exhaustive(points[:256], points)
    )


@pytest.mark.parametrize(
    "centre", [math.isqrt(2**51) - 4, math.isqrt(2**51), 2**27, 2**29]
)
def test_tie_breaking_is_exact_beyond_double_precision(centre):
    points = centre + np.random.default_rng(0).integers(-3, 4, (1_000, 4))
    result = gnat.Gnat(points[:256]).nearest(points)
    assert np.array_equal(
        [result.entry, result.squared], exhaustive(points[:256], points)
    )


def test_gnat_prunes_most_entries_on_clustered_data():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 16))
    points = centres[rng.integers(16, size=3_000)] + rng.integers(-30, 30, (3_000, 16))
    assert gnat.Gnat(points[:256]).nearest(points).distances_computed < 0.2 * 256 * len(
        points
    )


def test_sample_table_codes_match_exhaustive_search(spark, ordinary):
    assert_matches_reference_codes(spark, ordinary)


@pytest.mark.parametrize("size", [3, 700])
def test_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path, size):
    rng = random.Random(size)
    rows = [
        (n, [rng.randint(-9, 9) / 2048 for _ in range(12)], rng.choice([None, 1, 1, 2]))
        for n in [None, 7, *range(size)]
    ]
    invalid_vectors = [
        None,
        *([value] + [0.5] * 11 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += rows[:3] + [(-1 - n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    embeddings_df = with_clashing_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows)
    ).repartition(3)
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_reference_codes(spark, tmp_path)


def test_valid_vectors_round_trip_and_invalid_vectors_decode_to_null(spark):
    valid_rows = [(1, [0.5, -0.25, 0.0, 2.0]), (2, [1.0, 1.0, -1.0, 0.125])]
    invalid_rows = [(3, []), (4, [1.0] * 8), (5, [3e38, 0.0, 0.0, 0.0])]
    embeddings_df = with_clashing_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, valid_rows + invalid_rows)
    )
    codebooks = train_codebooks(embeddings_df)
    decoded_df = decode_vectors(encode_vectors(embeddings_df, codebooks), codebooks)
    expected = [(*row, 0) for row in valid_rows] + [
        (vec_id, None, None) for vec_id, _ in invalid_rows
    ]
    assert collect_sorted_rows(decoded_df, "vec_id", "decoded", "error") == expected


def test_reloaded_codebooks_encode_new_vectors(spark, tmp_path):
    def save_and_reload(name, entries):
        path = str(tmp_path / name)
        vector_codes.save_codebooks(
            spark, vector_codes.Codebooks(entries, scale=2), path
        )
        return vector_codes.load_codebooks(spark, path)

    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [2.0, 2.5, 3.0, 4.0], 0)])
    codebooks = save_and_reload("two parts", np.arange(12).reshape(2, 3, 2))
    decoded_df = decode_vectors(encode_vectors(embeddings_df, codebooks), codebooks)
    assert collect_sorted_rows(decoded_df, "code", "error", "decoded") == [
        (b"\2\0", 1, [2.0, 2.5, 3.0, 3.5])
    ]
    empty_codebooks = save_and_reload("empty", np.zeros((4, 0, 0), np.int64))
    assert collect_sorted_rows(
        encode_vectors(embeddings_df, empty_codebooks), "code"
    ) == [(None,)]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_empty_or_null_input_returns_no_codes(spark, tmp_path, rows):
    make_df(spark, EMBEDDINGS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert compressed_vectors(spark, str(tmp_path)).isEmpty()
