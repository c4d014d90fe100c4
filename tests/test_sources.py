from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tallyhouse.sources import scratch, sinks
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.tables import MissingColumnsError, conform_to_schema, read_table
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


@pytest.mark.parametrize("table", ["job_history", "catalog_objects", "order_facts"])
def test_csv_round_trip_preserves_values(spark, tmp_path, awkward, table):
    original_df = read_table(spark, awkward, table)
    write_csv(original_df.repartition(3), f"{tmp_path}/{table}.csv")
    reloaded_df = read_table(spark, str(tmp_path), table, "csv")
    assert reloaded_df.dtypes == original_df.dtypes
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, original_df.collect())
    )


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(
        b'id,note\r\n1,"a\r\nb\nc"\r\n2,\r\n3,""\r\n'
    )
    actual_df = read_csv(spark, str(tmp_path), StructType.fromDDL("id int"))
    assert collect_sorted_rows(actual_df, "id", "note") == [
        (1, "a\r\nb\nc"),
        (2, None),
        (3, ""),
    ]


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,note\n1,a\n")
    (tmp_path / "second.csv").write_text("note,id\nb,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int")).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_read_table_raises_on_missing_column(spark, tmp_path, tiny, file_format):
    regions_df = read_table(spark, tiny, "region")
    regions_df.write.format(file_format).save(f"{tmp_path}/whole/region.{file_format}")
    regions_df.drop("r_name").write.format(file_format).save(
        f"{tmp_path}/cut/region.{file_format}"
    )
    complete_df = read_table(spark, f"{tmp_path}/whole", "region", file_format)
    assert collect_sorted_rows(complete_df) == collect_sorted_rows(regions_df)
    with pytest.raises(MissingColumnsError, match="r_name"):
        read_table(spark, f"{tmp_path}/cut", "region", file_format)


def test_conform_to_schema_renames_copies_casts_drops_and_filters(spark):
    extract_df = make_df(
        spark, "`Job No.` string, extra int", [("1", 0), ("x", 0), ("3", 0)]
    )
    actual_df = conform_to_schema(
        extract_df,
        StructType.fromDDL("job int, raw string"),
        taken_from={"job": "Job No.", "raw": "Job No."},
        where=col("raw") != "3",
        lenient=True,
    )
    assert collect_sorted_rows(actual_df) == [(None, "x"), (1, "1")]


def test_replace_partition_clears_partition_on_empty_input(spark, tmp_path):
    df = make_df(spark, "n int, server string", [(1, "")])
    for server in ("A\\B/ü=1%", "other"):
        sinks.replace_partition(df, str(tmp_path), {"server": server})
    sinks.replace_partition(df.limit(0), str(tmp_path), {"server": "other"})
    assert collect_sorted_rows(sinks.read_stored(spark, str(tmp_path), df.schema)) == [
        (1, "A\\B/ü=1%")
    ]


def test_insert_new_rows_keeps_original_batch_for_existing_keys(spark, tmp_path):
    def insert(batch_id, rows):
        batch_df = make_df(spark, "id int, day int", rows)
        path = str(tmp_path / "table")
        return collect_sorted_rows(
            sinks.insert_new_rows(
                batch_df, path, key=["id"], partition="day", batch=batch_id
            )
        )

    insert(1, [(1, 10), (2, 20)])
    for _ in range(2):
        assert insert(2, [(2, 20), (3, 20)]) == [(2, 20, 1), (3, 20, 2)]
    assert insert(1, [(1, 10), (2, 20)]) == [(1, 10, 1), (2, 20, 1), (3, 20, 2)]


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the scratch directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_shared_directory():
    session = make_stub_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "x").startswith(
        "hdfs:///shared/tallyhouse-app/x-"
    )


def test_scratch_path_falls_back_to_local_directory_only_in_local_mode():
    assert (
        Path(scratch.new_scratch_path(make_stub_session("local[2]", {}), "x"))
        .parents[1]
        .is_dir()
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(make_stub_session("yarn", {}), "x")
