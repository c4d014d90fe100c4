"""Register a stored model as Spark catalog tables and views that any session can query by name.

The tables are external and point to the folders of a :mod:`~tallyhouse.sources.versions` model. A
rebuild writes and commits new folders before updating the catalog, so a failed rebuild leaves all
tables unchanged. The commit file also records bucket specs and views. If the catalog is not
persistent (e.g. there is no metastore), :meth:`NamedSchema.attach` registers everything again.

Spark sessions cache file listings. A session that read a table before a rebuild keeps seeing
that version until it runs ``REFRESH TABLE``.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallyhouse.session import run_concurrently
from tallyhouse.sources.versions import (
    Model,
    Refresh,
    rebalance_partitions,
    open_model,
    atomic_refresh,
    restore_version,
)

_LAYOUT_PROPERTY = "tallyhouse.layout"
_VIEW = "view"
_TABLE_REFERENCE_PATTERN = re.compile(r"\{schema\}\.(`[^`]+`|\w+)")


class BucketSpec(NamedTuple):
    """Hash bucketing on ``key``; tables with matching specs join on it without a shuffle."""

    key: str
    count: int


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"


def _key(name: str) -> str:
    return name.strip("`").lower()


def _layout_property_clause(layout: str) -> str:
    return f"TBLPROPERTIES ({_text(_LAYOUT_PROPERTY)} = {_text(layout)})"


def _names(model: Model) -> set[str]:
    return {*model.entries, *model.views}


def _get_model_signature(model: Model) -> tuple[dict, dict]:
    """Return the table schemas and view definitions, which determine if the views are valid."""
    return {name: model.schema(name) for name in model.entries}, dict(model.views)


def _get_columns_ddl(model: Model, name: str) -> str:
    return model.schema(name).toNullable().toDDL()


def _get_layout(model: Model, name: str) -> str:
    layout = f"({_get_columns_ddl(model, name)}) USING parquet"
    if buckets := model.entries[name].get("buckets"):
        key = _quote_identifier(buckets[0])
        num_buckets = buckets[1]
        layout += f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    return layout


def _sort_views_topologically(views: Mapping[str, str]) -> dict[str, str]:
    """Return the views in dependency order. Raise on circular dependencies."""
    names_by_key = {_key(name): name for name in views}
    dependencies = {
        name: [
            names_by_key[key]
            for key in map(_key, _TABLE_REFERENCE_PATTERN.findall(query))
            if key in names_by_key
        ]
        for name, query in views.items()
    }
    return {
        name: views[name] for name in TopologicalSorter(dependencies).static_order()
    }


@dataclass(frozen=True)
class NamedSchema:
    """The catalog schema ``name``, whose tables are stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def _qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def _draft(self) -> str:
        return self._qualified(f"draft_{uuid.uuid4().hex}")

    def _create_schema(self) -> None:
        quoted_location = _text(self.location)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {quoted_location}"
        )

    def _write_buckets(
        self, refresh: Refresh, name: str, df: DataFrame, spec: BucketSpec
    ) -> None:
        """Write bucketed files via an external staging table, since Spark only buckets tables."""
        bucketed_df = df.withColumn("_bucket", pmod(F.hash(spec.key), lit(spec.count)))
        writer = (
            rebalance_partitions(bucketed_df, ["_bucket"])
            .drop("_bucket")
            .write.format("parquet")
        )
        staging_table = self._draft()

        def save(folder: str) -> None:
            writer.bucketBy(spec.count, spec.key).sortBy(spec.key).saveAsTable(
                staging_table, path=folder
            )
            self.spark.sql(f"DROP TABLE {staging_table}")

        refresh.add(name, df.schema, save, buckets=spec)

    def _registered_layout(self, name: str) -> str | None:
        """Return the registered layout of ``name``, if any. Raise if no stored model created it."""
        table = self._qualified(name)
        if not self.spark.catalog.tableExists(table):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if _LAYOUT_PROPERTY not in properties:
            raise ValueError(f"{table} already exists and is no part of a stored model")
        return properties[_LAYOUT_PROPERTY]

    def _point_at(self, name: str, layout: str, folder: str) -> None:
        """Set the table's location to ``folder``; this only changes catalog metadata."""
        table = self._qualified(name)
        current_layout = self._registered_layout(name)
        if current_layout == layout:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(folder)}")
            return
        if current_layout:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {layout} LOCATION {_text(folder)} {_layout_property_clause(layout)}"
        )

    def _create_view(self, view: str, query: str) -> None:
        query = query.replace("{schema}", _quote_identifier(self.name))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} {_layout_property_clause(_VIEW)} AS {query}"
        )

    def _try_views(self, model: Model) -> None:
        """Validate the views against the model's tables without affecting readers; raise if invalid.

        Each view is created under a staging name, over stub CTEs with the new tables' schemas.
        """
        model_relations = {name.lower() for name in _names(model)}
        staging_view = self._draft()
        ctes = {
            name: f"SELECT t.* FROM (SELECT CAST(NULL AS STRUCT<{_get_columns_ddl(model, name)}>) AS t)"
            for name in model.entries
        }
        for name, query in _sort_views_topologically(model.views).items():
            query = _TABLE_REFERENCE_PATTERN.sub(
                lambda match: (
                    match[1] if _key(match[1]) in model_relations else match[0]
                ),
                query,
            )
            cte_sql = ", ".join(
                f"{_quote_identifier(cte_name)} AS ({sql}\n)"
                for cte_name, sql in ctes.items()
            )
            self._create_view(
                staging_view, f"WITH {cte_sql} ({query}\n)" if cte_sql else query
            )
            self.spark.sql(f"DROP VIEW {staging_view}")
            ctes[name] = query

    def attach(self) -> Model:
        """Register the latest tables and views in the catalog, without reading or writing data.

        A catalog table has a single location, so tables with appends must be compacted first.
        """
        model = open_model(self.spark, self.location)
        folders = {name: model.folder(name) for name in model.entries}
        self._create_schema()
        for name, folder in folders.items():
            self._point_at(name, _get_layout(model, name), folder)
        for name, query in _sort_views_topologically(model.views).items():
            self._registered_layout(name)
            self._create_view(self._qualified(name), query)
        return model

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        buckets: Mapping[str, BucketSpec] | None = None,
        views: Mapping[str, str] | None = None,
    ) -> Model:
        """Create or replace ``tables`` and ``views`` as one version; all views show the new data.

        A schema change that would break a view raises and publishes nothing. Pass that view's
        updated SQL in the same call.
        """
        self._create_schema()
        for name in (*tables, *(views or ())):
            self._registered_layout(name)
        with atomic_refresh(self.spark, self.location) as refresh:
            model = refresh.model
            previous_signature = _get_model_signature(refresh.model)
            model.views.update(views or {})
            if conflicts := {*map(_key, (*model.entries, *tables))} & {
                *map(_key, model.views)
            }:
                raise ValueError(f"{sorted(conflicts)} can't be both tables and views")

            def write_table(name: str) -> None:
                if name in (buckets or {}):
                    self._write_buckets(refresh, name, tables[name], buckets[name])
                else:
                    refresh.write({name: tables[name]})

            run_concurrently(self.spark, write_table, tables)
            if _get_model_signature(model) != previous_signature:
                self._try_views(model)
        return self.attach()

    def define_views(self, views: Mapping[str, str]) -> None:
        """Create or replace persistent views, all or none; ``{schema}`` expands to this schema.

        Views may depend on each other and can be passed in any order.
        """
        self.replace({}, views=views)

    def restore(self, version: int) -> Model:
        """Roll back to an earlier version, dropping tables and views that it doesn't contain."""
        current_model = open_model(self.spark, self.location)
        restored_model = restore_version(self.spark, self.location, version)
        for name in _names(current_model) - _names(restored_model):
            if layout := self._registered_layout(name):
                object_type = "VIEW" if layout == _VIEW else "TABLE"
                self.spark.sql(f"DROP {object_type} {self._qualified(name)}")
        return self.attach()
