from itertools import pairwise

import pytest

from tallyhouse.operators import dependencies, graph
from tallyhouse.plans.schema.dependencies import dependency_hierarchy, upstream_tables
from tallyhouse.sources import scratch
from tallyhouse.sources.sinks import read_stored
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def make_nodes_df(spark, databases):
    """Build a nodes DataFrame from ``{database: ids}``, naming each node after its ID."""
    rows = [
        (n, "server", database, f"t{n}")
        for database, ids in databases.items()
        for n in ids
    ]
    schema = (
        "object_id bigint, server_name string, database_name string, object_name string"
    )
    return make_df(spark, schema, rows)


def make_foreign_keys_df(spark, edges):
    """Build a foreign keys DataFrame from ``(referencing, referenced)`` ID pairs."""
    schema = """
        constraint_id bigint, constraint_name string,
        referencing_object_id bigint, referenced_object_id bigint
    """
    return make_df(
        spark, schema, [(n, f"fk{n}", *edge) for n, edge in enumerate(edges)]
    )


DIAMOND = [(2, 1), (3, 1), (4, 2), (4, 3), (1, 1)]


def test_hierarchy_counts_both_paths_through_diamond(spark):
    nodes_df = make_nodes_df(spark, {"db": range(1, 5)})
    fk_df = make_foreign_keys_df(spark, DIAMOND)
    result = dependencies.hierarchy(nodes_df, fk_df)
    edges_df = result.rows.filter("child_name IS NOT NULL")
    assert collect_sorted_rows(edges_df, "object_id", "child_name", "walks") == [
        (1, "t2", 2),
        (1, "t3", 2),
        (2, "t4", 1),
        (3, "t4", 1),
    ]
    assert result.too_deep.isEmpty()


def test_hierarchy_rejects_only_databases_exceeding_max_depth(spark):
    databases = {
        "at limit": range(501),
        "beyond": range(1000, 1502),
        "cyclic": [2000, 2001, 2002],
    }
    edges = [*pairwise(databases["at limit"]), *pairwise(databases["beyond"])]
    edges += [(2000, 2001), (2001, 2000), (2001, 0)]
    result = dependencies.hierarchy(
        make_nodes_df(spark, databases), make_foreign_keys_df(spark, edges)
    )
    assert collect_sorted_rows(result.too_deep, "database_name") == [
        ("beyond",),
        ("cyclic",),
    ]
    rows = collect_sorted_rows(result.rows)
    assert (len(rows), rows[-1]) == (501 + 500, (500, "t500", "t499", 500))


def test_parents_and_dependents_follow_opposite_edge_directions(spark):
    nodes_df = make_nodes_df(spark, {"db": range(1, 5)})
    fk_df = make_foreign_keys_df(spark, DIAMOND)
    assert collect_sorted_rows(
        graph.find_parents(nodes_df, fk_df, ["t2"]), "neighbour_name"
    ) == [("t1",)]
    assert collect_sorted_rows(
        graph.find_dependents(nodes_df, fk_df, ["t2"]), "neighbour_name"
    ) == [("t4",)]


def test_upstream_tables_by_name_match_filtered_full_result(spark, awkward):
    expected_df = upstream_tables(spark, awkward).filter("object_name = 'DimDay'")
    assert (
        collect_sorted_rows(upstream_tables(spark, awkward, names=["DimDay"]))
        == collect_sorted_rows(expected_df)
        != []
    )


def test_walk_count_bigint_overflow_is_recorded_and_logged(spark, tmp_path, caplog):
    tables = make_nodes_df(spark, {"db": range(65)}).toArrow().to_pylist()
    foreign_keys = (
        make_foreign_keys_df(spark, list(pairwise(range(65))) * 2).toArrow().to_pylist()
    )
    extracts = {
        "catalog_objects": [table | {"type_desc": "USER_TABLE"} for table in tables],
        "fk_columns": [fk | {"key_position": 1} for fk in foreign_keys],
    }
    source = write_tables(tmp_path / "source", extracts)
    hierarchy_df = dependency_hierarchy(spark, source, target=str(tmp_path))
    assert hierarchy_df.count() == 65 + 64
    overflow_df = read_stored(spark, f"{tmp_path}/tables_with_too_many_walks")
    assert collect_sorted_rows(overflow_df) == [(63, "t63"), (64, "t64")]
    assert collect_sorted_rows(
        hierarchy_df.filter("walks IS NULL"), "object_id", "object_name"
    ) == collect_sorted_rows(overflow_df)
    assert "2 tables with too many walks" in caplog.text


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of each intermediate table written, keyed by path."""
    row_counts, original_write = {}, scratch._write

    def write_and_count(df, path, **metrics):
        stored_df, observed = original_write(df, path, **metrics)
        row_counts[path] = stored_df.count()
        return stored_df, observed

    monkeypatch.setattr(scratch, "_write", write_and_count)
    return row_counts


def test_hub_change_impact_avoids_materializing_all_pairs(spark, stored_sizes):
    children = range(1, 4001, 2)
    parents = range(2, 4001, 2)
    fk_df = make_foreign_keys_df(
        spark, [*((n, 0) for n in children), *((0, n) for n in parents)]
    )
    usage_df = make_df(
        spark, "object_id bigint, report_id bigint", [(n, n % 200) for n in children]
    )
    impact_df = dependencies.compute_change_impact(
        make_nodes_df(spark, {"db": range(4001)}), fk_df, usage_df
    )
    counts_df = impact_df.groupBy(
        "dependent_tables", "direct_reports", "affected_reports"
    ).count()
    assert collect_sorted_rows(counts_df) == [
        (0, 1, 1, 2000),
        (2000, 0, 100, 1),
        (2001, 0, 100, 2000),
    ]
    assert max(stored_sizes.values()) < 150_000


def test_each_upstream_pair_is_materialized_once(spark, stored_sizes):
    nodes_df = make_nodes_df(spark, {"db": range(20)})
    fk_df = make_foreign_keys_df(spark, pairwise(range(20)))
    assert dependencies.find_upstream_dependencies(nodes_df, fk_df).count() == 190
    assert (
        sum(
            row_count
            for path, row_count in stored_sizes.items()
            if "/distances-" in path
        )
        == 190
    )
