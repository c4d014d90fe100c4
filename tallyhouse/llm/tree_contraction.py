"""Compute subtree totals in a forest using parallel tree contraction (Miller and Reif, 1985).

Each pass *rakes* all leaves into their parents, then *compresses* chains. A node with one child is
spliced out if its hash is lower than both its parent's and its child's, so adjacent nodes are never
spliced together. Each pass removes a constant fraction of the nodes regardless of the forest's
shape. The passes are then expanded in reverse, deriving each spliced node's total from its child's.

A node's ``own`` amount is its value plus everything raked into it. Its ``above`` amount is the sum
spliced out between it and its current parent. Children are aggregated before being joined to their
parent, so every join is one-to-one regardless of fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.llm.workspace import StoredTable, store


def _rake(nodes: DataFrame, amounts: range) -> DataFrame:
    """Merge leaves into their parents and return the remaining nodes."""
    is_internal = col("children") > 0
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        count_if(is_internal).alias("children"),
        F.max(when(is_internal, col("node"))).alias("child"),
        *(
            sum_or_zero(when(is_internal, col(f"above_{n}"))).alias(f"below_{n}")
            for n in amounts
        ),
        *(
            sum_or_zero(when(~is_internal, _propagated_amount(n))).alias(f"raked_{n}")
            for n in amounts
        ),
    )
    updated_amounts = {f"own_{n}": col(f"own_{n}") + col(f"raked_{n}") for n in amounts}
    parents = nodes.filter(is_internal).drop("children").join(child_stats, "node")
    return parents.withColumns(updated_amounts).drop(*(f"raked_{n}" for n in amounts))


def _propagated_amount(amount: int) -> Column:
    return col(f"own_{amount}") + col(f"above_{amount}")


def _is_spliced(seed: int) -> Column:
    node_hash, *adjacent_hashes = (
        xxhash64(lit(seed), c) for c in ("node", "parent", "child")
    )
    return (col("children") == 1) & (node_hash < least(*adjacent_hashes))


def _compress(nodes: DataFrame, amounts: range) -> DataFrame:
    """Remove spliced nodes and reattach each one's child to its parent."""
    bypasses = nodes.filter("is_spliced").select(
        col("child").alias("node"),
        struct(
            "parent", *(_propagated_amount(n).alias(f"amount_{n}") for n in amounts)
        ).alias("bypass"),
    )
    spliced_amounts = [coalesce(f"bypass.amount_{n}", lit(0)) for n in amounts]
    parent = when(isnull("bypass"), col("parent")).otherwise(col("bypass.parent"))
    return (
        nodes.filter("NOT is_spliced")
        .join(bypasses, "node", "left")
        .select(
            "node",
            parent.alias("parent"),
            "children",
            *(f"own_{n}" for n in amounts),
            *(
                (col(f"above_{n}") + spliced_amounts[n]).alias(f"above_{n}")
                for n in amounts
            ),
        )
    )


def _get_leaf_totals(nodes: DataFrame, amounts: range) -> DataFrame:
    return nodes.filter("children = 0").select("node", *(f"own_{n}" for n in amounts))


def _expand(nodes: DataFrame, totals: DataFrame, amounts: range) -> DataFrame:
    """Compute totals for the spliced ``nodes`` from the ``totals`` of nodes removed later."""
    child_totals = totals.toDF("child", *(f"total_{n}" for n in amounts))
    sums = (expr(f"own_{n} + below_{n} + total_{n}").alias(f"own_{n}") for n in amounts)
    return nodes.filter("is_spliced").join(child_totals, "child").select("node", *sums)


def subtree_totals(forest: DataFrame, columns: Sequence[str]) -> StoredTable:
    """Sum ``columns`` over the subtree of each ``node``, including the node itself.

    ``forest`` has one row per ``node``, with its ``parent`` (null for roots), its ``children``
    count and integer ``columns``, where nulls are treated as 0. It is scanned several times, so it
    should be materialized. Empty input returns an empty table. Cycles raise ``ValueError``.
    """
    amounts = range(len(columns))
    initial_nodes = nodes = forest.select(
        "node",
        "parent",
        "children",
        *(
            coalesce(columns[n], lit(0)).cast("bigint").alias(f"own_{n}")
            for n in amounts
        ),
        *(lit(0).cast("bigint").alias(f"above_{n}") for n in amounts),
    )
    passes: list[StoredTable] = []
    while not passes or passes[-1].measures["parents"]:
        raked = _rake(nodes, amounts).withColumn("is_spliced", _is_spliced(len(passes)))
        counts = {
            "parents": count_if(col("children") > 0),
            "spliced": count_if("is_spliced"),
        }
        # Compression eventually reduces a cycle to a self-loop.
        self_loops = count_if(col("node") == col("parent"))
        passes.append(store(raked, "contracted", circles=self_loops, **counts))
        if passes[-1].measures["circles"]:
            raise ValueError("a node is its own ancestor, so this is no forest")
        nodes = _compress(passes[-1].rows, amounts)

    totals = _get_leaf_totals(initial_nodes, amounts).limit(0)
    expansions = []
    for contracted in reversed(passes):
        totals = totals.union(_get_leaf_totals(contracted.rows, amounts))
        if contracted.measures["spliced"]:
            expansions.append(
                store(_expand(contracted.rows, totals, amounts), "expanded")
            )
            totals = totals.union(expansions[-1].rows)
    result = store(
        totals.union(_get_leaf_totals(initial_nodes, amounts)).toDF("node", *columns),
        "subtree-totals",
    )
    for table in passes + expansions:
        table.discard()
    return result
