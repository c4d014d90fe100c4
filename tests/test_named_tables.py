"""Test that Spark catalog tables and views are visible to other sessions and later applications."""

import uuid

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.schema.graph_catalog import get_diagram_links, register_graph
from tallyhouse.sources.named_tables import BucketSpec, NamedSchema
from tallyhouse.sources.sinks import publish, publish_all
from tallyhouse.sources.versions import compact, list_published_versions
from tests.awkward_tables import write_tables
from tests.comparing import collect_sorted_rows

BUCKETS_BY_ID = dict.fromkeys(("parents", "children"), BucketSpec("id", 4))
PARENT_CHILD_JOIN_SQL = (
    "SELECT id, child FROM {schema}.parents JOIN {schema}.children USING (id)"
)


@pytest.fixture
def schema(spark, tmp_path):
    return NamedSchema(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the team's schema")
    )


def families(spark, num_parents):
    children_df = spark.range(num_parents * 3).selectExpr(
        "id div 3 AS id", "id AS child"
    )
    return {"parents": spark.range(num_parents), "children": children_df}


def read_from_new_session(schema, table_name="families"):
    return schema.spark.newSession().table(f"{schema.name}.{table_name}")


def test_view_reflects_only_successful_rebuilds(spark, schema):
    schema.replace(families(spark, 0), BUCKETS_BY_ID)
    schema.define_views({"families": PARENT_CHILD_JOIN_SQL})
    assert read_from_new_session(schema).isEmpty()
    schema.replace(families(spark, 2), BUCKETS_BY_ID)
    failing_tables = families(spark, 9) | {
        "parents": spark.range(9).filter("assert_true(id < 5) IS NULL")
    }
    with pytest.raises(PySparkException):
        schema.replace(failing_tables, BUCKETS_BY_ID)
    assert collect_sorted_rows(read_from_new_session(schema)) == [
        (n // 3, n) for n in range(6)
    ]
    table_names = {
        table.name for table in spark.newSession().catalog.listTables(schema.name)
    }
    assert table_names == {*BUCKETS_BY_ID, "families"}


def test_attach_recovers_bucketed_tables_that_join_without_shuffle(spark, schema):
    schema.replace(families(spark, 50), BUCKETS_BY_ID)
    schema.define_views({"families": PARENT_CHILD_JOIN_SQL})
    for object_type, name in (
        ("VIEW", "families"),
        ("TABLE", "parents"),
        ("TABLE", "children"),
    ):
        spark.sql(f"DROP {object_type} {schema.name}.{name}")
    schema.attach()
    joined_df = read_from_new_session(schema)
    joined_df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert collect_sorted_rows(joined_df) == [(n // 3, n) for n in range(150)]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_replace_allows_schema_evolution_but_rejects_unowned_tables(
    spark, schema, tmp_path
):
    schema.replace({"own": spark.range(1)})
    schema.replace({"own": spark.range(1).selectExpr("id", "'x' AS added")})
    assert collect_sorted_rows(read_from_new_session(schema, "own")) == [(0, "x")]
    spark.range(7).write.saveAsTable(
        f"{schema.name}.theirs", path=str(tmp_path / "theirs")
    )
    with pytest.raises(ValueError, match="already exists"):
        schema.replace({"theirs": spark.range(1)})
    assert read_from_new_session(schema, "theirs").count() == 7
    assert schema.attach().entries.keys() == {"own"}


def list_table_names(schema):
    rows = schema.spark.sql(f"SHOW TABLES IN {schema.name}").collect()
    return {row.tableName for row in rows if not row.isTemporary}


def test_define_views_is_atomic(spark, schema):
    schema.replace(
        {"numbers": spark.range(2)}, views={"shown": "SELECT id FROM {schema}.numbers"}
    )
    spark.sql(f"CREATE VIEW {schema.name}.theirs AS SELECT 1 AS one")
    for invalid_view in (
        {"unknown": "SELECT missing FROM {schema}.numbers"},
        {"unnamed": "SELECT count(*) FROM {schema}.numbers"},
        {"circle": "SELECT * FROM {schema}.circle"},
        {"numbers": "SELECT 1 AS id"},
        {"theirs": "SELECT 2 AS two"},
    ):
        with pytest.raises((PySparkException, ValueError)):
            schema.define_views({"shown": "SELECT -1 AS id", **invalid_view})
    assert list_published_versions(spark, schema.location) == [1]
    assert list_table_names(schema) == {"numbers", "shown", "theirs"}
    assert collect_sorted_rows(read_from_new_session(schema, "shown")) == [(0,), (1,)]


def test_column_rename_requires_view_update_and_restore_reverts_both(spark, schema):
    initial_views = {"shown": "SELECT numbers.id FROM {schema}.numbers -- every row"}
    schema.replace({"numbers": spark.range(2)}, views=initial_views)
    updated_tables = {"numbers": spark.range(5, 7).toDF("n")}
    with pytest.raises(PySparkException, match="UNRESOLVED_COLUMN"):
        schema.replace(updated_tables)
    updated_views = {
        "top": "WITH seen AS (SELECT * FROM {schema}.`Shown`) SELECT max(id) AS id FROM seen",
        "shown": "SELECT n AS id FROM {schema}.numbers",
    }
    assert (
        schema.replace(
            updated_tables | {"more": spark.range(1)}, views=updated_views
        ).version
        == 2
    )
    assert collect_sorted_rows(read_from_new_session(schema, "top")) == [(6,)]
    schema.restore(1)
    assert list_table_names(schema) == {"numbers", "shown"}
    assert collect_sorted_rows(read_from_new_session(schema, "shown")) == [(0,), (1,)]
    schema.restore(2)
    assert collect_sorted_rows(read_from_new_session(schema, "more")) == [(0,)]


def test_appended_partitioned_table_requires_compaction_before_registration(
    spark, schema
):
    df = spark.range(2).selectExpr("id % 2 AS odd", "id + 10 AS id")
    publish_all({"numbers": df}, schema.location, partition_by={"numbers": ["odd"]})
    publish(df.filter("odd = 1"), f"{schema.location}/numbers", mode="append")
    with pytest.raises(ValueError, match="compact it"):
        schema.attach()
    compact(spark, schema.location)
    schema.replace({"dealt": df}, {"dealt": BucketSpec("id", 2)})
    assert collect_sorted_rows(
        read_from_new_session(schema, "numbers"), "odd", "id"
    ) == [(0, 10), (1, 11), (1, 11)]
    with pytest.raises(ValueError, match="has buckets"):
        publish(df, f"{schema.location}/dealt", mode="append")


def test_diagram_link_weights_count_parallel_foreign_keys_and_repeated_uses(
    spark, schema, tmp_path, tiny
):
    db_fields = {"server_name": "s", "database_name": "d"}
    objects = [(1, "Item", "USER_TABLE"), (2, "Sale", "VIEW"), (3, "Load", "PROCEDURE")]
    fk_columns = ("constraint_id", "referenced_object_id", "referencing_object_id")
    foreign_keys = [(10, 1, 2), (11, 1, 2), (12, 1, 1), (13, 3, 2)]
    table_refs = [{"table_name": name} for name in ("sale", "SALE", "Load", " Item")]
    tables = {
        "catalog_objects": [
            dict(zip(("object_id", "object_name", "type_desc"), row)) | db_fields
            for row in objects
        ],
        "fk_columns": [
            dict(zip(fk_columns, fk), key_position=1) for fk in foreign_keys
        ],
        "report_registry": [
            {"report_id": 1, "report_name": "Daily", "uses": table_refs, **db_fields}
        ],
    }
    for source in (tiny, write_tables(tmp_path / "source", tables)):
        register_graph(spark, source, schema.name, schema.location)
    assert collect_sorted_rows(get_diagram_links(spark.newSession(), schema.name)) == [
        ("foreign_key", 1, 1, "Item", "USER_TABLE", "Item", "USER_TABLE", 1),
        ("foreign_key", 1, 2, "Item", "USER_TABLE", "Sale", "VIEW", 2),
        ("report_use", 1, 2, "Daily", "SSRS", "Sale", "VIEW", 2),
    ]
