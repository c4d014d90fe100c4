"""Test catalog reports against hand-computed results. All test data is synthetic."""

from datetime import date, datetime

from tallyhouse.operators import catalog
from tests.comparing import collect_sorted_rows
from tests.frames import make_source_df


def make_single_table_catalog(spark):
    columns = "object_id type_desc is_system schema_name object_name partition_list index_list"
    partitions = [(2, 1, 999), (1, 1, 30), (1, 2, 12)]
    indexes = [(1, 1), (2, 2)]
    row = (1, "USER_TABLE", False, "dbo", "Fact_Sales_2024", partitions, indexes)
    return make_source_df(spark, "catalog_objects", columns, [row])


def test_column_size_requires_exact_type_name_match(spark):
    type_specs = [
        ("nvarchar", 100),
        ("varbinary", -1),
        ("decimal", 9),
        ("date", 3),
        ("datetime", 8),
    ]
    rows = [
        (1, n, f"c{n}", *type_spec, 18, 2, n > 1)
        for n, type_spec in enumerate(type_specs, start=1)
    ]
    columns = (
        "object_id column_id column_name type_name max_length num_precision num_scale"
    )
    columns_df = make_source_df(
        spark, "catalog_columns", f"{columns} is_nullable", rows
    )
    assert catalog.build_column_definitions(
        columns_df, make_single_table_catalog(spark)
    ).first().definition.split("\n") == [
        "[c1] nvarchar(50) NOT NULL",
        ",[c2] varbinary(MAX) NULL",
        ",[c3] decimal(18, 2) NULL",
        ",[c4] date NULL",
        ",[c5] datetime NULL",
    ]


def test_strips_one_pair_of_parentheses_from_default_value(spark):
    rows = [(1, 1, "((0))"), (1, 2, None)]
    columns_df = make_source_df(
        spark, "catalog_columns", "object_id column_id default_text", rows
    )
    result_df = catalog.build_column_dictionary(
        columns_df, make_single_table_catalog(spark)
    )
    assert collect_sorted_rows(result_df, "column_id", "default_value") == [
        (1, "(0)"),
        (2, ""),
    ]


def test_table_row_count_uses_only_one_index(spark):
    inventory_df = catalog.build_table_inventory(make_single_table_catalog(spark))
    actual = collect_sorted_rows(
        inventory_df, "qualified_name", "table_suffix", "row_count"
    )
    assert actual == [("[dbo].[Fact_Sales_2024]", "2024", 42)]
    assert collect_sorted_rows(
        catalog.build_storage_snapshot(make_single_table_catalog(spark))
    )[0][-3:] == (42, "Clustered", 2)


def make_snapshot_history(spark):
    snapshots = [
        (1, datetime(2024, 1, 31, 9), "A", 100, [(1, 1), (2, 2)]),
        (2, datetime(2024, 1, 31, 9), "B", 5, None),
        (1, datetime(2024, 2, 29, 9), "A", 120, [(2, 2), (1, 1), (1, 1)]),
        (1, datetime(2024, 2, 29, 18), "a", 150, [(1, 1)]),
        (3, datetime(2024, 2, 29, 18), "C", None, None),
    ]
    rows = [
        (*row[:3], [(1, 1, row[3])], row[4], "USER_TABLE", False, "s")
        for row in snapshots
    ]
    columns = "object_id snapshot_at object_name partition_list index_list"
    columns += " type_desc is_system schema_name"
    return make_source_df(spark, "catalog_snapshots", columns, rows)
