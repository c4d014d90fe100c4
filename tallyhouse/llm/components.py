"""Find connected components of the duplicate graph using graph contraction.

Each node takes its smallest neighbour as its parent, the resulting trees are flattened by path
compression, and only edges between different trees carry over to the next iteration. The number of
trees at least halves every two iterations. Duplicate groups arrive as star graphs, so most collapse
in the first iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least

from tallyhouse.llm.workspace import StoredTable, store


def relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component``, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    labelled = rows.join(labels, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(*rows.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map each node to its root by pointer jumping, which halves the tree height on each pass."""
    trees = store(parents, "hooks")
    while True:
        with_previous = trees.rows.withColumn("before", col("component"))
        grandparents = relabel(with_previous, "component", trees.rows)
        compressed = store(
            grandparents, "hooks", moved=count_if(col("component") != col("before"))
        )
        trees.discard()
        trees = compressed
        if not trees.measures["moved"]:
            return trees.rows.drop("before")


def find_connected_components(links: StoredTable) -> DataFrame:
    """Map each non-root ``node`` of the (``src``, ``dst``) edges to its ``component`` (min id)."""
    components = links.rows.limit(0).select("src", "dst").toDF("node", "component")
    while links.size:
        edges = links.rows.select("src", "dst").filter("src != dst")
        roots = _compress_paths(
            edges.groupBy(greatest("src", "dst").alias("node")).agg(
                F.min(least("src", "dst")).alias("component")
            )
        )
        components = relabel(components, "component", roots).union(roots)
        contracted_edges = relabel(relabel(edges, "src", roots), "dst", roots)
        links = store(contracted_edges.filter("src != dst").distinct(), "links")
    return components
