import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from tallyhouse.llm import census as census_module
from tallyhouse.llm.arrays import WHITE_SPACE, TokenizedTexts, build_case_folding_table
from tallyhouse.llm.census import compute_global_key_stats
from tallyhouse.llm.workspace import store
from tests.frames import make_df


def test_counts_ranks_and_first_occurrences_are_consistent_across_chunks(spark):
    rng = random.Random(1)
    rows = [(0, 0, rng.randrange(-9, 9), n) for n in range(700)]
    rows += [
        (rng.randrange(40), rng.randrange(40), rng.randrange(-9, 9), n)
        for n in range(1400)
    ]

    class Pairs:
        def __init__(self, table):
            self.table = table.select(["a", "b"])
            self.keys = [table["a"].to_numpy(), table["b"].to_numpy()]
            self.places = [table["doc"].to_numpy(), table["at"].to_numpy()]

        def finish(self, stats):
            columns = [*self.table.columns, stats.count, stats.rank, *stats.first]
            return pa.table(columns, ["a", "b", "n", "rank", "doc", "at"])

    df = make_df(spark, "a bigint, b bigint, doc bigint, at bigint", rows)
    schema = "a bigint, b bigint, n bigint, rank bigint, doc bigint, at bigint"
    actual = compute_global_key_stats(df, 7, Pairs, schema, ranked=True).collect()
    counts = Counter(row[:2] for row in rows)
    assert Counter(row[:2] for row in actual) == counts
    assert all(row.n == counts[row[:2]] for row in actual)
    duplicates = {row for row in actual if row.n > 1}
    assert len({row.rank for row in duplicates}) == len(duplicates)
    assert len(duplicates) == sum(n > 1 for n in counts.values())
    assert all(
        row[4:] == min(r[2:] for r in rows if r[:2] == row[:2]) for row in duplicates
    )


def test_hash_collisions_do_not_merge_distinct_keys(monkeypatch):
    monkeypatch.setattr(census_module, "mix", np.zeros_like)
    groups = census_module._KeyGroups(np.array([[1, 2, 1, 2, 1], [5, 5, 5, 5, 6]]))
    assert groups.spread(groups.merge(np.ones((1, 5), int))).tolist() == [
        [2, 2, 2, 2, 1]
    ]


def test_word_hashes_match_only_for_equal_words():
    texts = [
        "Ab ab\tab\0 \0ab abcdefgh abcdefghi",
        "",
        " \n",
        "ÄB äb abcdefghabcdefgh bA",
    ]
    tokenized = TokenizedTexts(pa.array(texts), build_case_folding_table(WHITE_SPACE))
    expected = [word for text in texts for word in text.encode().lower().split()]
    assert tokenized.offsets.tolist() == [0, 6, 6, 6, 10]
    assert (
        len(set(zip(tokenized.hashes(), expected)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


def test_discard_deletes_table_files(spark):
    stored = store(spark.range(5), "numbers")
    files = [Path(urlparse(uri).path) for uri in stored.rows.inputFiles()]
    assert stored.size == 5 and all(file.exists() for file in files)
    stored.discard()
    assert not any(file.exists() for file in files) and files[0].parents[1].exists()
