"""Slice a model by propagating each dimension's filter to only the tables that reference it.

Filters propagate transitively from the one side of a relation to the many side, never in reverse.
A dimension's matching keys are computed before the fact query is planned. Their min/max range is
pushed down to the fact scan as a predicate, which skips files, row groups and pages. A semi-join
removes the remaining unmatched rows. If the keys are small enough to broadcast, the join doesn't
shuffle the fact, and a fact partitioned by the key also benefits from partition pruning.
"""

from collections.abc import Mapping, Sequence
from functools import cache
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count

from tallyhouse.operators.joins import MAX_BROADCAST_KEYS, min_max_bounds, within_bounds
from tallyhouse.sources.scratch import materialize_measuring


class Relation(NamedTuple):
    """A many-to-one relationship from a table's ``key`` to a dimension's ``dimension_key``."""

    table: str
    key: str
    dimension: str
    dimension_key: str


class FilteredKeys:
    """A filtered dimension's ``key`` values, eagerly materialized with their count and bounds."""

    def __init__(self, dimension: DataFrame, key: str):
        self._keys, self._seen = materialize_measuring(
            dimension.select(col(key).alias("_passing")),
            "passing-keys",
            size=count("*"),
            **min_max_bounds("_passing"),
        )

    def restrict(self, rows: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` is in the filtered set, dropping null and unmatched keys."""
        keys = (
            broadcast(self._keys)
            if self._seen["size"] <= MAX_BROADCAST_KEYS
            else self._keys
        )
        in_range = rows.filter(within_bounds(key, self._seen, keys.schema[0].dataType))
        return in_range.join(keys, col(key) == col("_passing"), "left_semi")


def slice_model(
    tables: Mapping[str, DataFrame],
    relations: Sequence[Relation],
    filters: Mapping[str, Column | str],
) -> dict[str, DataFrame]:
    """Filter each table by its own predicate and those propagated from its dimensions.

    A table unaffected by any filter keeps all its rows, including those with unmatched keys. Facts
    that share a dimension reuse its filtered keys. The relations must not contain a cycle.
    """
    referenced = {
        *filters,
        *(name for rel in relations for name in (rel.table, rel.dimension)),
    }
    if unknown := sorted(referenced - tables.keys()):
        raise ValueError(f"the model has no table {', '.join(unknown)}")
    sliced = dict(tables) | {
        name: tables[name].filter(predicate) for name, predicate in filters.items()
    }
    filtered_names = set(filters)
    get_filtered_keys = cache(lambda name, key: FilteredKeys(sliced[name], key))
    dependencies = {
        name: [r.dimension for r in relations if r.table == name] for name in tables
    }
    for name in TopologicalSorter(dependencies).static_order():
        for table, key, dimension, dimension_key in relations:
            if table == name and dimension in filtered_names:
                sliced[name] = get_filtered_keys(dimension, dimension_key).restrict(
                    sliced[name], key
                )
                filtered_names.add(name)
    return sliced
