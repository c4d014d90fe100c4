from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.llm.jaccard_join import jaccard_groups
from tallyhouse.llm.repeated_rows import deduplicate_texts, explode_copies
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents


def test_skewed_duplicates_are_deduplicated_and_restored_across_partitions(spark):
    small_df = documents(spark, [(1, "a"), (1, "b"), (2, None), (2, ""), (None, "a")])
    duplicates_df = spark.range(500_001).select(lit(None), lit("again"))
    deduplicated_df = deduplicate_texts(
        small_df.select("doc_id", "text").union(duplicates_df)
    ).rows
    expected = [
        (1, "a", 1),
        (1, "b", 1),
        (2, "", 2),
        (None, "a", 1),
        (None, "again", 500_001),
    ]
    assert Counter(collect_sorted_rows(deduplicated_df)) == Counter(expected)
    restored_df = explode_copies(deduplicated_df)
    assert Counter(
        collect_sorted_rows(restored_df.groupBy("doc_id", "text").count())
    ) == Counter(expected)
    assert max(
        collect_sorted_rows(restored_df.groupBy(spark_partition_id()).count(), "count")
    ) < (500_000,)


def test_edge_counts_include_duplicates_of_a_row_and_its_neighbours(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [(1, text)] * 3 + [(2, f"{text} more")] * 2 + [(3, "on its own")] * 4
    rows += [(None, text), (4, "")] * 2
    groups_df = jaccard_groups(documents(spark, rows), count_links=True)
    assert Counter(
        collect_sorted_rows(groups_df, "doc_id", "component_id", "n_links")
    ) == {
        (1, 1, 4): 3,
        (2, 1, 4): 2,
        (3, 3, 3): 4,
        (4, 4, 0): 2,
        (None, None, 0): 2,
    }
