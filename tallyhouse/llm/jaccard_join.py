"""Exact Jaccard similarity self-join on word shingles, using signature trees.

1. Count shingles across the corpus and sort each set by ascending document frequency.
   Two similar sets must share a shingle in their *prefixes* under that order (prefix filtering).
2. A shingle's *hub* is the smallest set with that shingle in its prefix. Each document is assigned
   to the bucket of every hub in its prefix, so any two similar documents share a bucket.
3. Self-join each bucket by traversing its signature tree. A bucket too large for one task is first
   joined in overlapping blocks, which connects large clusters of duplicates in linear time.
4. Exhaustively compare the groups still disconnected in each large bucket. The top of the tree is a
   table of sections: Spark prunes section pairs, and each remaining block pair is one traversal.

Every pair that could connect two groups is checked, without enumerating all pairs within a group.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.census import KeyStats, compute_global_key_stats
from tallyhouse.llm.components import relabel, find_connected_components
from tallyhouse.llm.meetings import replicate_to_block_pairs, assign_blocks
from tallyhouse.llm.repeated_rows import deduplicate_texts, explode_copies
from tallyhouse.llm.signature_trees import (
    Member,
    find_spanning_edges,
    find_similar_pairs,
    surplus,
)
from tallyhouse.llm.workspace import store
from tallyhouse.operators.joins import repartition_for_fan_out, union_by_name

BYTES_PER_CHUNK = 4 << 20
TOKENS_PER_CHUNK = 1 << 20
TOKENS_PER_BLOCK = 1 << 18
DOCUMENTS_PER_BLOCK = 256
_PAIRS_PER_BATCH = 10_000
_CASE_FOLDING_TABLE = arrays.build_case_folding_table(arrays.WHITE_SPACE)

_SETS_SCHEMA = "doc_id bigint, copies bigint, size bigint, tokens binary"
_BUCKETS_SCHEMA = f"{_SETS_SCHEMA}, buckets array<struct<hub: bigint, reach: bigint>>"


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.maximum(-(-sizes * percent // 100), 1)


class _ShingleSets:
    """Computes each set's size and, for match candidates, its shared shingles, rarest first."""

    places = ()

    def __init__(self, shingle_words: int, percent: int, docs: pa.Table):
        self._ids = docs["doc_id"]
        self._copies = docs["copies"]
        self._percent = percent
        words = arrays.TokenizedTexts(docs["text"], _CASE_FOLDING_TABLE)
        lengths = np.diff(words.offsets)
        starts = arrays.lengths_to_offsets(np.maximum(lengths, shingle_words))
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], lengths)] = words.hashes()
        counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
        positions = arrays.concat_ranges(starts[:-1], counts)
        offsets = arrays.lengths_to_offsets(counts)
        shingles = arrays.hash_ngrams(padded, positions, range(shingle_words))
        self._shingles, self._offsets = arrays.distinct_in_lists(shingles, offsets)
        # Count on 48 of the 64 hash bits. Collisions only inflate counts, so no edge is lost.
        self.keys = [self._shingles >> 16 << 16]

    def finish(self, stats: KeyStats) -> pa.Table:
        sizes = np.diff(self._offsets)
        is_shared = stats.count > 1
        shared = self._shingles[is_shared]
        counts = stats.count[is_shared]
        offsets = arrays.filter_offsets(self._offsets, is_shared)
        is_candidate = np.diff(offsets) >= _min_overlap(sizes, self._percent)
        tokens = [None] * len(sizes)
        for row in np.flatnonzero(is_candidate & self._ids.is_valid().to_numpy()):
            row_slice = slice(offsets[row], offsets[row + 1])
            tokens[row] = shared[row_slice][
                np.argsort(counts[row_slice], kind="stable")
            ].tobytes()
        columns = [self._ids, self._copies, sizes, pa.array(tokens, pa.binary())]
        return pa.table(columns, ["doc_id", "copies", "size", "tokens"])


class _PrefixBucketer:
    """Adds each set's ``buckets`` as (``hub``, ``reach``) pairs.

    ``reach`` is the number of shingles remaining, starting at the first one with that hub.
    """

    def __init__(self, percent: int, sets: pa.Table):
        self._sets = sets.select(["doc_id", "copies", "size", "tokens"])
        tokens = [
            np.frombuffer(packed.as_buffer(), np.uint64) for packed in sets["tokens"]
        ]
        sizes = sets["size"].to_numpy()
        shared_counts = np.array([len(hashes) for hashes in tokens])
        prefix_lengths = shared_counts - _min_overlap(sizes, percent) + 1
        self._rows = np.repeat(np.arange(len(sizes)), prefix_lengths)
        self._reach = shared_counts[self._rows] - arrays.concat_ranges(
            0, prefix_lengths
        )
        self.keys = [
            np.concatenate([hashes[:n] for hashes, n in zip(tokens, prefix_lengths)])
        ]
        self.places = [sizes[self._rows], sets["doc_id"].to_numpy()[self._rows]]

    def finish(self, stats: KeyStats) -> pa.Table:
        row_hubs = (
            pa.table({"row": self._rows, "hub": stats.first[1], "reach": self._reach})
            .filter(stats.count > 1)
            .group_by(["row", "hub"], use_threads=False)
            .aggregate([("reach", "max")])
            .sort_by("row")
        )
        fields = [row_hubs[name].combine_chunks() for name in ("hub", "reach_max")]
        offsets = np.searchsorted(
            row_hubs["row"].to_numpy(), np.arange(self._sets.num_rows + 1)
        )
        buckets = arrays.to_list_array(
            pa.StructArray.from_arrays(fields, ["hub", "reach"]), offsets
        )
        return self._sets.append_column("buckets", buckets).filter(np.diff(offsets) > 0)


def _apply_to_block_pairs(
    members: DataFrame,
    key_cols: list[str],
    func: Callable[[list[dict]], Iterable[tuple[int, int]]],
) -> DataFrame:
    """Apply ``func`` to each block pair's rows and return its output as ``src`` and ``dst``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        block_pairs = (
            list(pair_rows) for _, pair_rows in groupby(rows, key=itemgetter("meeting"))
        )
        for chunk in batched(
            chain.from_iterable(map(func, block_pairs)), _PAIRS_PER_BATCH
        ):
            yield pa.record_batch(list(np.array(chunk).T), ["src", "dst"])

    keyed = members.withColumn("meeting", to_json(struct(*key_cols))).drop(*key_cols)
    partitioned = repartition_for_fan_out(keyed, ["meeting"]).sortWithinPartitions(
        "meeting"
    )
    return partitioned.mapInArrow(process_partition, "src bigint, dst bigint")


def _row_to_member(row: dict) -> Member:
    tokens = np.frombuffer(row["tokens"], np.uint64)
    return Member(row["group"], row["size"], row["reach"], tokens, row["is_host"])


def _find_edges(members: DataFrame, key_cols: list[str], percent: int) -> DataFrame:
    projected = members.select(*key_cols, *Member._fields)
    return _apply_to_block_pairs(
        projected,
        key_cols,
        lambda rows: find_spanning_edges(list(map(_row_to_member, rows)), percent),
    )


def _required_block_count(block_tokens: int) -> Column:
    by_tokens = F.sum("size") / block_tokens
    by_documents = count("*") / DOCUMENTS_PER_BLOCK
    return ceil(greatest(by_tokens, by_documents)).alias("blocks")


def _block(seed: int) -> Column:
    return pmod(xxhash64("hub", "doc_id", "tokens", lit(seed)), col("blocks"))


def _links_within_blocks(
    members: DataFrame, large: DataFrame, percent: int
) -> DataFrame:
    """Find edges covering all connections in single-block buckets and most in large buckets.

    Large buckets are hashed into blocks twice so that the blocks overlap. The hub is the most
    likely match, so it is replicated to every block of the first hash.
    """
    num_blocks = col("blocks")
    block_ids = (
        when(num_blocks.isNull(), array(lit(0)))
        .when(col("doc_id") == col("hub"), sequence(lit(0), num_blocks - 1))
        .otherwise(array(_block(0), num_blocks + _block(1)))
    )
    replicated = (
        members.join(large, "hub", "left")
        .withColumn("block", explode(block_ids))
        .withColumns({"group": col("doc_id"), "is_host": lit(True)})
    )
    return _find_edges(replicated, ["hub", "block"], percent)


def _find_cross_group_edges(
    members: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Find the remaining edges between known groups in large buckets.

    Groups larger than one block are sectioned separately to skip comparisons within the group.
    The other members form two sections, split by surplus. The one with negative surplus cannot
    contain a matching pair, so it is not compared with itself either.
    """
    member_surplus = surplus(col("reach"), col("size"), percent)
    large_groups = (
        members.groupBy("hub", "group")
        .agg(_required_block_count(block_tokens))
        .filter("blocks > 1")
    )
    large_groups = store(
        large_groups.select("hub", "group", col("group").alias("heavy")), "heavy-groups"
    ).rows
    section = struct("heavy", (member_surplus >= 0).alias("has_surplus"))
    sectioned = members.join(large_groups, ["hub", "group"], "left").withColumn(
        "section", section
    )
    sections = sectioned.groupBy("hub", "section").agg(
        _required_block_count(block_tokens),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("reach"),
        F.max(member_surplus).alias("surplus"),
    )
    sections = store(sections, "sections").rows

    def can_match(a: Column, b: Column) -> Column:
        is_cross_group = coalesce(a.only_group != b.only_group, lit(True))
        can_meet_threshold = (100 + percent) * least(a.reach, b.reach) >= percent * (
            a.smallest + b.smallest
        )
        return is_cross_group & can_meet_threshold & (a.surplus + b.surplus >= 0)

    with_blocks = assign_blocks(sectioned, sections, "hub", "doc_id")
    replicated = replicate_to_block_pairs(with_blocks, sections, "hub", can_match)
    return _find_edges(replicated, ["hub", "host", "guest"], percent)


def _count_edges(percent: int, rows: list[dict]) -> Iterable[tuple[int, int]]:
    """Count edges per group in one block pair. An edge counts only in its lowest shared bucket."""
    counts = Counter()
    by_group = {row["group"]: row for row in rows}
    if rows[0]["is_alone"] or len({row["is_host"] for row in rows}) == 2:
        for a, b in find_similar_pairs(list(map(_row_to_member, rows)), percent):
            if set(by_group[a]["lower_hubs"]).isdisjoint(by_group[b]["lower_hubs"]):
                counts[a] += by_group[b]["copies"]
                counts[b] += by_group[a]["copies"]
    return counts.items()


def _add_edge_counts(
    sets: DataFrame, bucketed: DataFrame, percent: int, block_tokens: int
) -> DataFrame:
    """Add ``n_links``, deduplicating sets by size and shared shingles before comparing them."""
    unique_sets = bucketed.groupBy("size", "tokens").agg(
        F.sum("copies").alias("copies"), first("buckets").alias("buckets")
    )
    unique_sets = store(
        unique_sets.withColumn("group", monotonically_increasing_id()), "kinds"
    ).rows
    members = unique_sets.select("*", explode("buckets.hub").alias("hub")).withColumns(
        {
            "section": lit(0),
            "reach": shiftright(length("tokens"), 3),
            "lower_hubs": F.filter("buckets.hub", lambda hub: hub < col("hub")),
        }
    )
    sections = members.groupBy("hub", "section").agg(
        _required_block_count(block_tokens)
    )
    replicated = replicate_to_block_pairs(
        assign_blocks(members, sections, "hub", "group"), sections, "hub"
    )
    key_cols = ["hub", "host", "guest"]
    replicated = replicated.select(
        *key_cols, *Member._fields, "copies", "lower_hubs", "is_alone"
    )
    partial_counts = _apply_to_block_pairs(
        replicated, key_cols, partial(_count_edges, percent)
    ).toDF("group", "links")
    copies_match = surplus(length("tokens") / 8, col("size"), percent) >= 0
    counts = partial_counts.groupBy("group").agg(F.sum("links").alias("links"))
    set_counts = unique_sets.join(counts, "group", "left").select(
        "size", "tokens", "links", when(copies_match, col("copies")).alias("alike")
    )
    candidates = sets.dropna(subset="tokens").join(
        set_counts, ["size", "tokens"], "left"
    )
    exact_copies = when(isnotnull("doc_id") & (col("size") > 0), col("copies"))
    n_links = coalesce("links", lit(0)) + coalesce("alike", exact_copies, lit(1)) - 1
    all_sets = union_by_name([candidates, sets.filter(isnull("tokens"))])
    return all_sets.select(*sets.columns, n_links.alias("n_links"))


def jaccard_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 75,
    count_links: bool = False,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each set contains a text's distinct
    n-grams of ``shingle_words`` words as 64-bit hashes; a shorter text yields one shingle. Returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) for
    each row. ``count_links`` adds ``n_links``, the number of other rows that match directly. This
    visits every matching pair of distinct texts, so its cost is quadratic in group size, although
    distributed across tasks. ``block_tokens`` bounds task memory and does not affect the result.

    Null, empty or blank texts have no shingles and match nothing. Texts are never truncated. Rows
    with a null id match nothing and have a null component. Rows with the same id share a component,
    whether or not they are duplicates. Other columns are ignored. Empty input yields empty output.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and a shingle needs a word")
    texts = deduplicate_texts(docs)
    build_sets = partial(_ShingleSets, shingle_words, percent)
    sets = store(
        compute_global_key_stats(
            texts.rows, texts.bytes / BYTES_PER_CHUNK, build_sets, _SETS_SCHEMA
        ),
        "shingle-sets",
        tokens=coalesce(F.sum(length("tokens") / 8), lit(0)),
    )
    candidates = sets.rows.dropna()
    num_chunks = sets.measures["tokens"] / TOKENS_PER_CHUNK
    bucketed = store(
        compute_global_key_stats(
            candidates, num_chunks, partial(_PrefixBucketer, percent), _BUCKETS_SCHEMA
        ),
        "buckets",
    )
    members = bucketed.rows.select("doc_id", "size", "tokens", inline("buckets"))
    large_buckets = (
        members.groupBy("hub")
        .agg(_required_block_count(block_tokens))
        .filter("blocks > 1")
    )
    large_buckets = store(large_buckets, "large-buckets")

    edges = store(_links_within_blocks(members, large_buckets.rows, percent), "links")
    components = store(find_connected_components(edges), "groups").rows
    grouped = relabel(sets.rows.withColumn("group", col("doc_id")), "group", components)
    if large_buckets.size:
        large_bucket_members = members.join(
            large_buckets.rows, "hub", "left_semi"
        ).withColumn("group", col("doc_id"))
        cross_edges = _find_cross_group_edges(
            relabel(large_bucket_members, "group", components), percent, block_tokens
        )
        grouped = relabel(
            grouped, "group", find_connected_components(store(cross_edges, "links"))
        )
    if count_links:
        grouped = _add_edge_counts(grouped, bucketed.rows, percent, block_tokens)
    renamed = grouped.withColumnsRenamed(
        {"size": "n_shingles", "group": "component_id"}
    )
    result = store(explode_copies(renamed.drop("tokens")), "jaccard-groups")
    sets.discard()
    bucketed.discard()
    return result.rows
