import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, log, rand, when, xxhash64

from tallyhouse.llm.mixing import (
    _key_slice,
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tallyhouse.llm.queries import source_mix
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import with_clashing_columns

SCHEMA = "doc_id bigint, source string, text string"
ROUND_ROBIN_WEIGHTS = round_robin_weights([5, 2, 1])


def test_targets_are_capped_redistributed_and_met_after_full_epochs(spark):
    doc_counts = {"B": 2, "a": 30, "é": 300, None: 68}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = make_df(
        spark, SCHEMA, [(n, source, "w\t" * 10) for n, source in enumerate(sources)]
    )
    plan_df = plan_mix(with_clashing_columns(docs_df), ROUND_ROBIN_WEIGHTS)
    rows = plan_df.collect()
    # Source "B" is capped at 60 words, the null source at 2,040 and then "a" at 900, leaving 1,000.
    targets = {"B": 60, "a": 900, "é": 1000, None: 2040}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, copies in {"B": {3}, "a": {3}, "é": {0, 1}, None: {3}}.items():
        assert sum(row.taken for row in rows if row.source == source) == targets[source]
        assert {row.copies for row in rows if row.source == source} == copies
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs_df.repartition(5), ROUND_ROBIN_WEIGHTS)
    )
    assert "Python" not in plan_df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = make_df(spark, SCHEMA, [(n, "s", "w") for n in range(20_000)])
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    plan_df = plan_mix(docs_df, weights_by_name({"s": 1}), quality=quality, share=0.05)
    sample_counts = Counter(
        doc_id % 2
        for (doc_id,) in collect_sorted_rows(plan_df.filter("taken > 0"), "doc_id")
    )
    assert sample_counts.total() == 1000 and sample_counts[0] == pytest.approx(
        745, abs=45
    )


def test_key_slices_stay_small_with_skewed_quality(spark):
    quality = when(col("id") % 3 == 0, 0.001).otherwise(0.9)
    keys_df = spark.range(90_000, numPartitions=2).select(
        (-log(rand(1)) / quality).alias("key")
    )
    slice_counts = (
        keys_df.groupBy(_key_slice(col("key"), lit(90_000))).count().collect()
    )
    assert (
        max(row["count"] for row in slice_counts) <= 300 and len(slice_counts) < 3_000
    )


def test_plan_matches_sorting_each_source_by_sampling_key(spark):
    rng = random.Random(9)
    rows = [
        (n, rng.choice(["a", "b", "b", None]), "w " * rng.randrange(40))
        for n in range(6_000)
    ]
    plan_df = plan_mix(
        make_df(spark, SCHEMA, rows), ROUND_ROBIN_WEIGHTS, quality=col("doc_id") % 7 + 1
    )
    plan_rows = plan_df.withColumn("hash", xxhash64("row_key", lit(0))).collect()

    def sampling_key(row):
        return -math.log(((row.hash % 2**64 >> 12) + 0.5) / 2**52) / (
            row.doc_id % 7 + 1
        )

    for source, weight in {"a": 5, "b": 2, None: 1}.items():
        source_rows = sorted(
            (row for row in plan_rows if row.source == source), key=sampling_key
        )
        target = int(sum(row.size for row in plan_rows) * weight / 8 + 0.5)
        epochs, remaining = divmod(target, sum(row.size for row in source_rows))
        for row in source_rows:
            assert row.taken == epochs * row.size + min(row.size, remaining)
            remaining -= min(row.size, remaining)


def test_source_with_one_long_document_meets_target(spark):
    long_text = "".join(f"\n w{n}" for n in range(30_000))
    docs_df = make_df(
        spark, SCHEMA, [(1, "book", long_text), (2, "web", "x " * 15_000)]
    )
    mixed_rows = collect_sorted_rows(
        apply_mix(docs_df, plan_mix(docs_df, weights_by_name({"book": 1, "web": 3})))
    )
    assert [len(text.split()) for *_, text in mixed_rows] == [
        11_250,
        3_750,
        15_000,
        15_000,
    ]
    assert long_text.startswith(mixed_rows[0][2] + "\n")


def test_sample_corpus_sources_meet_targets(spark, tiny):
    source_totals = (
        source_mix(spark, tiny).groupBy("source", "target").sum("taken").collect()
    )
    assert source_totals and all(
        abs(total - target) <= 0.5 for _, target, total in source_totals
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "s", None),
        (2, "s", " "),
        (3, "empty", ""),
        (4, "unnamed", "w " * 100_000),
    ]
    rows += [(None, "s", "no id")] + [(5, "s", "again and again")] * 10
    docs_df = make_df(spark, SCHEMA, rows)
    weight_fn = weights_by_name({"s": 1, "empty": 1})
    plan_df = plan_mix(docs_df, weight_fn, quality=lit(None), share=50 / 100_032)
    sampled_word_counts = defaultdict(int)
    for row in (plan_rows := plan_df.collect()):
        sampled_word_counts[row.source] += row.taken
    assert sorted(row.size for row in plan_rows) == [0, 0, 0, 2, *[3] * 10, 100_000]
    assert sampled_word_counts == {
        "s": pytest.approx(50, abs=1.5),
        "empty": 0,
        "unnamed": 0,
    }
    mixed_rows = apply_mix(with_clashing_columns(docs_df), plan_df).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == sampled_word_counts["s"]
    assert {row[:3] for row in mixed_rows} <= set(rows)


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), ROUND_ROBIN_WEIGHTS).collect() == []
