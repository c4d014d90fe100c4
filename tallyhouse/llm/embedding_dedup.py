"""Detect near-duplicate embeddings using a flat proximity graph with robust pruning.

1. Identical vectors are deduplicated into a single point with a copy count.
2. Points are assigned to overlapping cluster shards, and a graph is built for each shard block.
3. Each point's adjacency lists are merged across its shards.
4. In each shard, every point runs a greedy search of the merged graph from the medoids, then
   expands the search while it keeps finding points in range. Candidates are verified in double
   precision. The verified edges determine both the components and the edge counts.
5. The counts for every hundredth id are audited against a brute-force search of all rows. Because
   edges may be rare, a *probe* (a synthetic query at the threshold angle) must also retrieve each
   audited vector. If recall is too low, the search is retried with more overlap and a wider beam.

Edges are counted and reduced to star graphs per block, so no group is expanded into all its pairs.
The points within half the threshold angle of a coarse centroid form a *ball*, which can be any
size. By the triangle inequality they are all connected, so they search only for external edges.
"""

from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import arrays, proximity_graph
from tallyhouse.llm.components import relabel, find_connected_components
from tallyhouse.llm.meetings import replicate_to_block_pairs, assign_blocks
from tallyhouse.llm.proximity_graph import NO_NEIGHBOUR, GraphSettings
from tallyhouse.llm.recall_audit import (
    compute_edge_recall,
    generate_probes,
    compute_exact_edge_counts,
)
from tallyhouse.llm.shards import (
    fit_shard_codebooks,
    assign_shards,
    to_normalized_matrix,
)
from tallyhouse.llm.tasks import ship_library
from tallyhouse.llm.workspace import StoredTable, store
from tallyhouse.operators.joins import (
    repartition_for_fan_out,
    salted_lookup,
    union_by_name,
)

_MAX_ATTEMPTS = 3
# A point, its local component root, and its edge counts in a shard: total, and not in a lower shard.
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["src", "dst", "shard", "n_found", "n_first", "probe_hits"], pa.int64()
    )
)


@dataclass(frozen=True)
class IndexSettings:
    """Index settings, independent of dataset size. Ids divisible by ``audit_every`` are audited."""

    shard_rows: int = 1_024
    block_rows: int = 2_048
    overlap: int = 5
    graph: GraphSettings = GraphSettings()
    audit_every: int = 100
    min_recall: float = 0.95

    def widened(self) -> "IndexSettings":
        """Return settings with more overlap and a wider beam, roughly tripling search effort."""
        graph = replace(self.graph, beam=2 * self.graph.beam)
        return replace(self, overlap=self.overlap + 3, graph=graph)


class NearDuplicateResult(NamedTuple):
    """One result row per vector, with the recall measured on audited edges and on probes.

    A recall value is None if there were no edges or probes to measure it on.
    """

    rows: DataFrame
    recall: float | None
    probe_recall: float | None


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each id's ``vector`` and 128-bit ``digest``. Floats stay 32-bit to shrink shuffles."""
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = forall("vector", lambda x: F.abs(x) < np.inf)
    return (
        embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))
        .where(isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn(
            "digest", struct(*(xxhash64(lit(seed), "vector") for seed in (1, 2)))
        )
    )


def _build_block_graph(settings: GraphSettings, block: pa.Table) -> pa.Table:
    block = block.sort_by("vec_id")
    graph = proximity_graph.build_graph(
        to_normalized_matrix(block).astype(np.float32), settings
    )
    neighbours = block["vec_id"].to_numpy()[graph[graph != NO_NEIGHBOUR]]
    adjacency = arrays.to_list_array(
        neighbours, arrays.lengths_to_offsets((graph != NO_NEIGHBOUR).sum(axis=1))
    )
    return block.select(["vec_id"]).append_column("neighbours", adjacency)


def _extract_block_subgraph(block: pa.Table) -> np.ndarray:
    """Return the edges of the merged graph that have both endpoints in this block."""
    neighbours = block["neighbours"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), block["vec_id"].combine_chunks())
    sources = neighbours.value_parent_indices().filter(targets.is_valid())
    return proximity_graph.padded(
        sources.to_numpy(), targets.drop_null().to_numpy(), block.num_rows
    )


def _shares_earlier_shard(
    block_pair: pa.Table, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs that also share a shard with a lower id."""
    shards = (
        arrays.flatten_list_array(block_pair["shards"])[0]
        .reshape(block_pair.num_rows, -1)
        .T
    )
    current_shard = block_pair["shard"][0].as_py()
    is_shared = np.zeros(len(first), bool)
    pending = np.arange(len(first))
    for first_shards, second_shards in product(
        shards[(shards < current_shard).any(axis=1)], repeat=2
    ):
        shard = first_shards[first[pending]]
        is_shared[pending] = (shard < current_shard) & (
            shard == second_shards[second[pending]]
        )
        pending = pending[~is_shared[pending]]
    return is_shared


def _compute_local_components(
    ids: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each row's component, given edges as pairs of row indices."""
    order = np.argsort(ids)
    labels = np.argsort(order)
    while (needs_merge := labels[first] != labels[second]).any():
        a = labels[first[needs_merge]]
        b = labels[second[needs_merge]]
        np.minimum.at(labels, order[np.maximum(a, b)], np.minimum(a, b))
        while ((parent_labels := labels[order[labels]]) != labels).any():
            labels = parent_labels
    return ids[order[labels]]


def _reached(
    index_block: pa.Table,
    query_block: pa.Table,
    threshold: float,
    beam: int,
    is_self_join: bool = False,
) -> np.ndarray:
    """Return a mask of the indexed points that each query's graph search reaches."""
    queries, vectors = (
        to_normalized_matrix(block).astype(np.float32)
        for block in (query_block, index_block)
    )
    graph = _extract_block_subgraph(index_block)
    start_nodes = proximity_graph.greedy_search(vectors, graph, queries, beam)
    if is_self_join:
        start_nodes = np.column_stack([start_nodes, np.arange(len(vectors))])
    # Relax the threshold, since points slightly out of range may lead to points within range.
    candidates = proximity_graph.expand_range(
        vectors, graph, queries, start_nodes, 2 * threshold - 1.001
    )
    return np.triu(candidates | candidates.T, 1) if is_self_join else candidates


def _verify_pairs(
    index_block: pa.Table,
    query_block: pa.Table,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Keep the candidate pairs whose cosine similarity meets the threshold in double precision."""
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    in_range = np.zeros_like(candidates)
    similarities = (
        to_normalized_matrix(query_block)[rows]
        @ to_normalized_matrix(index_block)[columns].T
    )
    in_range[np.ix_(rows, columns)] = similarities >= threshold
    return candidates & in_range


def _search_block_pair(threshold: float, beam: int, block_pair: pa.Table) -> pa.Table:
    """Summarize verified edges within a block or between two blocks as ``_SEARCH_RESULT_SCHEMA``."""
    probes = block_pair.filter(block_pair["is_probe"])
    block_pair = block_pair.filter(pc.is_null(block_pair["is_probe"]))
    block_pair = block_pair.sort_by(
        [("is_host", "descending"), ("vec_id", "ascending")]
    )
    index_block = block_pair.filter(block_pair["is_host"])
    is_self_join = pc.any(block_pair["is_alone"]).as_py()
    query_block = index_block if is_self_join else block_pair[index_block.num_rows :]
    if not index_block.num_rows or not query_block.num_rows:
        return _SEARCH_RESULT_SCHEMA.empty_table()
    candidates = _reached(index_block, query_block, threshold, beam, is_self_join)
    src, dst = np.nonzero(
        _verify_pairs(index_block, query_block, candidates, threshold)
    )
    src += block_pair.num_rows - query_block.num_rows
    ids = block_pair["vec_id"].to_numpy()
    copies = block_pair["copies"].to_numpy()

    def count_edges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        degrees = np.bincount(a, copies[b], len(ids)) + np.bincount(
            b, copies[a], len(ids)
        )
        return degrees.astype(np.int64)

    is_first = ~_shares_earlier_shard(block_pair, src, dst)
    n_found = count_edges(src, dst)
    n_first = count_edges(src[is_first], dst[is_first])
    hits = np.zeros(len(ids), np.int64)
    probes = probes.filter(
        pc.is_in(probes["vec_id"], index_block["vec_id"].combine_chunks())
    )
    if probes.num_rows:
        targets = np.searchsorted(
            ids[: index_block.num_rows], probes["vec_id"].to_numpy()
        )
        hits[targets] = _reached(index_block, probes, threshold, beam)[
            np.arange(len(targets)), targets
        ]
    columns = [
        ids,
        _compute_local_components(ids, src, dst),
        block_pair["shard"],
        n_found,
        n_first,
        hits,
    ]
    return pa.table(columns, schema=_SEARCH_RESULT_SCHEMA).filter(n_found + hits > 0)


def _build_merged_graph(members: DataFrame, settings: GraphSettings) -> DataFrame:
    """Build a graph per block and merge each point's ``neighbours`` across its blocks."""

    def build(block: pa.Table) -> pa.Table:
        return _build_block_graph(settings, block)

    return (
        repartition_for_fan_out(
            members.select("shard", "block", "vec_id", "vector"), ["shard", "block"]
        )
        .groupBy("shard", "block")
        .applyInArrow(build, "vec_id bigint, neighbours array<bigint>")
        .groupBy("vec_id")
        .agg(array_sort(array_distinct(flatten(collect_list("neighbours")))))
        .toDF("vec_id", "neighbours")
    )


def _are_not_both_balls(first: Column, second: Column) -> Column:
    return first.section.isNull() | second.section.isNull()


def _build_ball_edges(sharded: DataFrame) -> DataFrame:
    """Build a star graph for each ball, with each member's edge count within the ball."""
    members = sharded.where(isnotnull("ball")).select("ball", "vec_id", "copies")
    balls = members.groupBy("ball").agg(
        F.min("vec_id").alias("dst"), F.sum("copies").alias("all")
    )
    # Safe to broadcast: at most one ball per coarse centroid, and the sample size bounds those.
    return members.join(broadcast(balls), "ball").select(
        col("vec_id").alias("src"),
        "dst",
        (col("all") - col("copies")).alias("n_in_ball"),
    )


def _aggregate_edge_counts(search_results: DataFrame) -> DataFrame:
    """Aggregate search results into ``n_links`` and ``probe_hits`` per point.

    Each edge is counted in the lowest shard that its endpoints share. If the search missed edges
    there and a single shard found more, that shard's count is used. Neither double-counts an edge.
    """
    count_columns = ["n_found", "n_first", "n_in_ball", "probe_hits"]
    n_links = greatest(F.sum("n_first"), F.max("n_found")) + F.sum("n_in_ball")
    return (
        search_results.groupBy(col("src").alias("vec_id"), "shard")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
        .groupBy("vec_id")
        .agg(n_links.alias("n_links"), F.sum("probe_hits").alias("probe_hits"))
    )


def _find_similarity_components(
    points: StoredTable, threshold: float, settings: IndexSettings
) -> tuple[StoredTable, float | None]:
    """Return the ``component`` and ``n_links`` of each connected point, and the probe recall."""
    n_shards = points.size * settings.overlap / settings.shard_rows
    codebooks = fit_shard_codebooks(points.rows, points.size, n_shards, threshold)
    is_probed = col("is_audited") & isnull("ball")
    sharded = assign_shards(points.rows.drop("digest"), codebooks, settings.overlap)
    sharded = store(sharded, "shards", probes=count_if(is_probed))
    probes = generate_probes(sharded.rows.where(is_probed), threshold)
    probes = assign_shards(probes, codebooks, settings.overlap)

    def explode_shards(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", explode("shards")).withColumnRenamed(
            "ball", "section"
        )

    n_blocks = ceil(count("*") / settings.block_rows).alias("blocks")
    sections = store(
        explode_shards(sharded.rows).groupBy("shard", "section").agg(n_blocks),
        "sections",
    )

    def split_into_blocks(df: DataFrame) -> DataFrame:
        return assign_blocks(
            explode_shards(df).drop("shards"), sections.rows, "shard", "vec_id"
        )

    def assign_block_pairs(df: DataFrame) -> DataFrame:
        return replicate_to_block_pairs(
            split_into_blocks(df), sections.rows, "shard", _are_not_both_balls
        )

    def search(block_pair: pa.Table) -> pa.Table:
        return _search_block_pair(threshold, settings.graph.beam, block_pair)

    # Assign blocks and block pairs using ids only, then join the vectors for the final shuffle.
    ids = sharded.rows.select("vec_id", "shards", "ball")
    vectors = sharded.rows.select("vec_id", "vector", "copies", "shards").hint("merge")
    non_ball_points = split_into_blocks(ids.where(isnull("ball"))).join(
        vectors, "vec_id"
    )
    graph = store(_build_merged_graph(non_ball_points, settings.graph), "graph")
    members = assign_block_pairs(ids).join(vectors, "vec_id")
    members = members.join(graph.rows.hint("merge"), "vec_id", "left")
    # A probe reuses its source vector's id, so it is assigned to the block that would hold it.
    probes = (
        assign_block_pairs(probes).where("is_alone").withColumn("is_probe", lit(True))
    )
    pair_keys = ["shard", "host", "guest"]
    pair_results = repartition_for_fan_out(
        union_by_name([members, probes]), pair_keys
    ).groupBy(*pair_keys)
    pair_results = pair_results.applyInArrow(
        search, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )
    search_results = store(
        union_by_name([pair_results, _build_ball_edges(sharded.rows)]), "links"
    )
    totals = _aggregate_edge_counts(search_results.rows).withColumn(
        "component", col("vec_id")
    )
    labelled = relabel(totals, "component", find_connected_components(search_results))
    edge_counts = store(labelled, "link-counts", probes=count_if(col("probe_hits") > 0))
    for table in (sharded, sections, graph, search_results):
        table.discard()
    n_probes = sharded.measures["probes"]
    return edge_counts, edge_counts.measures["probes"] / n_probes if n_probes else None


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> NearDuplicateResult:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and ``kept``
    (whether that is the row's own id) for each row. There are no false positives. Raises
    ``RuntimeError`` if recall remains below the minimum after retries.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges.
    Vectors with different dimensions are never linked. Rows with a null id have no edges, get a
    null component and are kept. Rows with the same id are represented by their smallest vector and
    all get its result. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    ship_library(embeddings.sparkSession)
    vectors = store(_prepare_vectors(embeddings), "vectors")
    distinct_vectors = vectors.rows.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"),
        F.first("vector").alias("vector"),
        count("*").alias("copies"),
        bool_or(col("vec_id") % settings.audit_every == 0).alias("is_audited"),
    )
    points = store(distinct_vectors, "points", audited=count_if("is_audited"))
    queries = points.rows.where("is_audited")
    n_queries = points.measures["audited"]
    exact_counts = compute_exact_edge_counts(
        queries, n_queries, points.rows, points.size, threshold
    )
    exact_counts = store(exact_counts, "true-counts")
    for _ in range(_MAX_ATTEMPTS):
        edge_counts, probe_recall = _find_similarity_components(
            points, threshold, settings
        )
        recall = compute_edge_recall(exact_counts.rows, edge_counts.rows)
        worst_recall = min(
            (value for value in (recall, probe_recall) if value is not None), default=1
        )
        if worst_recall >= settings.min_recall:
            break
        edge_counts.discard()
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"the search reached a recall of {worst_recall:.1%}; widen the index"
        )

    point_results = points.rows.join(edge_counts.rows, "vec_id", "left").select(
        "digest",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "vec_id").alias("component"),
    )
    ids = vectors.rows.select("vec_id", "digest")
    linked_points = point_results.where("n_links > 0")
    vector_results = salted_lookup(ids, linked_points, ["digest"], spread_by=["vec_id"])
    vector_results = store(vector_results.drop("digest"), "vector-groups")
    for table in (vectors, points, exact_counts, edge_counts):
        table.discard()
    vec_id = col("vec_id").cast("bigint")
    results = (
        embeddings.select(vec_id)
        .join(vector_results.rows, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("component", vec_id).alias("component_id"),
            coalesce(col("component") == vec_id, lit(True)).alias("kept"),
        )
    )
    return NearDuplicateResult(results, recall, probe_recall)
