"""Atomic, versioned updates to the tables of a stored model.

A refresh writes Parquet to a new folder ``<target>/_versions/<name>``, invisible to readers. It
then commits by renaming a small commit file, which lists each table's folders, into
``<target>/_commits``. Readers use the highest-numbered commit file. A refresh that fails or is
killed therefore leaves the previous version intact and does not block the next refresh.

Files are never modified or deleted, so a running report keeps reading the snapshot that it
opened. :func:`find_unreferenced_folders` lists the folders that a retention job may delete.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently

_COMMIT_FILE_PATTERN = re.compile(r"(\d+)\.json")
# Spark skips names with a leading underscore, so an unversioned table at the target stays readable.
_VERSIONS_DIR = "_versions"
# Unlike Spark's default codec, zstd also compresses long, high-cardinality IDs.
COMPRESSION = "zstd"


class ConcurrentRefreshError(RuntimeError):
    """Another refresh of the same target committed first; this one had no effect."""


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names in the folder, or return an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> bool:
        """Atomically create a small file; return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        return not self.exists() and self._files.rename(temp_path, self._path)


@dataclass(frozen=True)
class Model:
    """One published version of a target's tables; version 0 is the empty initial state.

    ``entries`` holds each table's folders, schema and layout, and ``views`` holds the SQL of the
    model's views. ``notes`` is the commit metadata recorded by the refresh.
    """

    spark: SparkSession
    target: str
    version: int = 0
    entries: dict[str, dict[str, Any]] = field(default_factory=dict)
    views: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet folders: its last full write and each subsequent append."""
        return [
            f"{self.target}/{folder}"
            for folder in _get_data_folders(self.entries[name])
        ]

    def folder(self, name: str) -> str:
        """Return the table's only folder, for tools that require a single path."""
        base_folder, *appended_folders = self.folders(name)
        if appended_folders:
            raise ValueError(
                f"{name} has been appended to; compact it to get a single folder"
            )
        return base_folder

    def schema(self, name: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self.entries[name]["schema"])

    def __getitem__(self, name: str) -> DataFrame:
        schema = self.schema(name)
        # Without this option, Spark treats partitions under different roots as separate tables.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*self.folders(name)).select(*schema.names)


def _get_data_folders(entry: Mapping[str, Any]) -> list[str]:
    return [entry["folder"], *entry.get("appended", ())]


def _get_commit_file(spark: SparkSession, target: str, version: int) -> Location:
    return Location(spark, f"{target}/_commits/{version:08}.json")


def list_published_versions(spark: SparkSession, target: str) -> list[int]:
    """Return the target's version numbers in ascending order."""
    matches = map(
        _COMMIT_FILE_PATTERN.fullmatch, Location(spark, f"{target}/_commits").names()
    )
    return sorted(int(match[1]) for match in matches if match)


def open_model(spark: SparkSession, target: str, version: int | None = None) -> Model:
    """Load the model published under ``target`` at ``version``, which defaults to the latest."""
    if version is None:
        version = max(list_published_versions(spark, target), default=0)
    commit = (
        json.loads(_get_commit_file(spark, target, version).read()) if version else {}
    )
    return Model(spark, target, version, **commit)


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance to avoid small files; unlike ``repartition``, this splits skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Refresh:
    """The next, uncommitted version of a model; see :func:`atomic_refresh`."""

    def __init__(self, base: Model, notes: Mapping[str, Any]):
        initial_state = dict(base.entries), dict(base.views), dict(notes)
        self.model = Model(base.spark, base.target, base.version + 1, *initial_state)
        self._folder = (
            f"{_VERSIONS_DIR}/{self.model.version:08}-{uuid.uuid4().hex[:12]}"
        )

    def add(
        self, name: str, schema: StructType, save: Callable[[str], None], **layout: Any
    ) -> DataFrame:
        """Add a table by calling ``save`` with its output folder, and return the stored table."""
        folder = f"{self._folder}/{name}"
        save(f"{self.model.target}/{folder}")
        self.model.entries[name] = {
            "folder": folder,
            "schema": schema.jsonValue(),
            **layout,
        }
        return self.model[name]

    def write(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        rules: Mapping[str, Column] | None = None,
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently and return the stored tables for downstream use.

        ``rules`` maps table names to row-level check constraints. They are enforced during the
        write, without an extra scan, and any violation fails the refresh.
        """

        def write_table(name: str) -> DataFrame:
            df = tables[name]
            partition_cols = (partition_by or {}).get(name, ())
            if name in (rules or {}):
                error_message = f"a row of {name} breaks the table's rule"
                df = df.filter(assert_true(rules[name], error_message).isNull())
            writer = rebalance_partitions(df, partition_cols).write.partitionBy(
                *partition_cols
            )
            save = writer.option("compression", COMPRESSION).parquet
            return self.add(name, df.schema, save, partition_by=list(partition_cols))

        return dict(
            zip(tables, run_concurrently(self.model.spark, write_table, tables))
        )

    def append(
        self, tables: Mapping[str, DataFrame], rules: Mapping[str, Column] | None = None
    ) -> dict[str, DataFrame]:
        """Append to existing tables and return only the newly stored rows.

        Existing rows are neither read nor moved. New rows must have the same columns and types, in
        any order, and use the table's partitioning. ``rules`` apply to the new rows only.
        """
        model = self.model
        for name, df in tables.items():
            if "partition_by" not in model.entries.get(name, ()):
                raise ValueError(
                    f"{name} is new or has buckets, so it can only be written whole"
                )
            if _types(df.schema) != (expected_types := _types(model.schema(name))):
                raise ValueError(
                    f"{name} has the columns {expected_types}, not {_types(df.schema)}"
                )
        previous_entries = {name: model.entries[name] for name in tables}
        appended_dfs = self.write(
            tables,
            {name: previous_entries[name]["partition_by"] for name in tables},
            rules,
        )
        for name, entry in previous_entries.items():
            appended_folders = [
                *entry.get("appended", ()),
                model.entries[name]["folder"],
            ]
            model.entries[name] = entry | {"appended": appended_folders}
        return appended_dfs


def atomic_refresh(
    spark: SparkSession, target: str, **notes: Any
) -> AbstractContextManager[Refresh]:
    """Commit all writes in the block as one version, with ``notes``, unless the block raises.

    Other tables are left unchanged. Raises if a concurrent refresh commits first. Where a rename
    can overwrite, as on local disks and object stores, a conflict between two simultaneous commits
    may go undetected; readers then see one of the two versions in full.
    """
    return following(open_model(spark, target), **notes)


@contextmanager
def following(earlier: Model, /, **notes: Any) -> Iterator[Refresh]:
    """Like :func:`atomic_refresh`, but raise if another version was committed after ``earlier``."""
    refresh = Refresh(earlier, notes)
    yield refresh
    spark = earlier.spark
    target = earlier.target
    model = refresh.model
    commit_json = json.dumps(
        {"entries": model.entries, "views": model.views, "notes": model.notes}
    )
    if not _get_commit_file(spark, target, model.version).create(commit_json.encode()):
        raise ConcurrentRefreshError(
            f"another job published version {model.version} of {target}"
        )


def restore_version(spark: SparkSession, target: str, version: int) -> Model:
    """Roll back by republishing an earlier version; no data is copied."""
    snapshot = open_model(spark, target, version)
    with atomic_refresh(
        spark, target, **(snapshot.notes | {"restored_from": version})
    ) as refresh:
        model = refresh.model
        for current, restored in (
            (model.entries, snapshot.entries),
            (model.views, snapshot.views),
        ):
            current.clear()
            current.update(restored)
    return model


def compact(spark: SparkSession, target: str) -> Model:
    """Compact each table that has appends into one folder, as a new version with the same rows."""
    model = open_model(spark, target)
    fragmented_tables = [
        name for name, entry in model.entries.items() if entry.get("appended")
    ]
    if not fragmented_tables:
        return model
    with following(model, **model.notes) as refresh:
        partition_by = {
            name: model.entries[name]["partition_by"] for name in fragmented_tables
        }
        refresh.write({name: model[name] for name in fragmented_tables}, partition_by)
    return refresh.model


def find_unreferenced_folders(
    spark: SparkSession, target: str, keep: int = 2
) -> list[str]:
    """List the folders not referenced by any of the last ``keep`` versions.

    Includes folders left by failed refreshes, but not any that a running refresh could still commit.
    """
    if keep < 1:
        raise ValueError("the latest version must be kept")
    retained_versions = list_published_versions(spark, target)[-keep:]
    entries = (
        entry
        for version in retained_versions
        for entry in open_model(spark, target, version).entries.values()
    )
    referenced = {
        folder.split("/")[1] for entry in entries for folder in _get_data_folders(entry)
    }
    return [
        f"{target}/{_VERSIONS_DIR}/{name}"
        for name in sorted(Location(spark, f"{target}/{_VERSIONS_DIR}").names())
        if name not in referenced
        and int(name.split("-")[0]) <= max(retained_versions, default=0)
    ]
