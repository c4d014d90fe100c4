"""Aggregate facts by dimension attributes in a star or snowflake schema.

Rows with a null or unmatched key are kept, with nulls for the attributes joined through that key.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import repartition_for_fan_out, lookup, union_by_name


class Link(NamedTuple):
    """A many-to-one join from the foreign key ``key`` to a dimension's unique ``dimension_key``."""

    key: str
    dimension: DataFrame
    dimension_key: str


class Fact(NamedTuple):
    """A fact table and its named measures, each of which must be a sum or a count."""

    rows: DataFrame
    measures: Mapping[str, Column]


def join_dimensions(fact: DataFrame, links: Sequence[Link]) -> DataFrame:
    """Join each linked dimension in order, adding its attributes to the fact rows."""
    for key, dimension, dimension_key in links:
        valid_members = dimension.filter(col(dimension_key).isNotNull())
        fact = lookup(fact, valid_members.withColumnRenamed(dimension_key, key), [key])
    return fact


def star_query(
    fact: DataFrame,
    links: Sequence[Link],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Compute arbitrary aggregates of one fact table, grouped by dimension attributes.

    ``where`` may reference any linked table. The links are plain equi-joins, so Spark pushes a
    filter down to its dimension and prunes partitions if the fact is partitioned by the join key.
    """
    df = fact
    for key, dimension, dimension_key in links:
        df = df.join(dimension.withColumnRenamed(dimension_key, key), key, "left")
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*by).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_snowflake(
    facts: Sequence[Fact], links: Sequence[Link], by: Sequence[str]
) -> DataFrame:
    """Aggregate facts of different grains by shared attributes, without join fan-out.

    Each fact is unioned in at the first link whose key it contains. Rows are pre-aggregated before
    every join to avoid skew from hot keys. A measure is null for groups with no rows from its
    fact.
    """
    join_keys = [link.key for link in links]
    measure_types = {}

    def find_first_hop(fact: Fact) -> int:
        return next(
            (hop for hop, key in enumerate(join_keys) if key in fact.rows.columns),
            len(join_keys),
        )

    def pre_aggregate(
        df: DataFrame, measures: Mapping[str, Column], hop: int
    ) -> DataFrame:
        """Aggregate by the available grouping columns and remaining join keys."""
        group_cols = [
            name
            for name in dict.fromkeys([*by, *join_keys[hop:]])
            if name in df.columns
        ]
        return star_query(df, [], measures, group_cols)

    partials = []
    for hop in range(len(links) + 1):
        for fact in facts:
            if find_first_hop(fact) == hop:
                fact_totals = pre_aggregate(fact.rows, fact.measures, hop)
                measure_types |= {
                    name: fact_totals.schema[name].dataType for name in fact.measures
                }
                partials.append(fact_totals)
        sums = {
            name: F.sum(name).cast(data_type)
            for name, data_type in measure_types.items()
        }
        partials = [
            join_dimensions(
                pre_aggregate(union_by_name(partials), sums, hop), links[hop : hop + 1]
            )
        ]
    return partials[0]


def count_distinct_attributes(
    fact: DataFrame, link: Link, attributes: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct dimension rows referenced by each group's facts, as ``members``.

    ``attributes`` maps additional output names to dimension columns whose distinct values,
    including null, are counted over those rows. The fact is counted eagerly to choose the number
    of partitions, which keeps the data per task bounded as the input grows.
    """
    columns = [*attributes.values()] or [link.dimension_key]
    estimated_rows = fact.count() * len(columns)
    attribute_index = col("_attribute")

    def build_attribute_struct(index: int) -> Column:
        """Build a struct with one attribute set. Each has its own field, since types may differ."""
        fields = (
            when(lit(i == index), col(column)).alias(f"_value_{i}")
            for i, column in enumerate(columns)
        )
        return struct(lit(index).alias("_attribute"), *fields)

    keys = fact.select(*by, col(link.key).alias(link.dimension_key)).distinct()
    members = repartition_for_fan_out(keys, [link.dimension_key], estimated_rows).join(
        link.dimension, link.dimension_key
    )
    unpivoted = members.select(
        *by, inline(array(*map(build_attribute_struct, range(len(columns)))))
    )
    return (
        repartition_for_fan_out(unpivoted, unpivoted.columns, estimated_rows)
        .groupBy(*unpivoted.columns)
        .agg(count("*").alias("_members"))
        .groupBy(*by)
        .agg(
            sum_or_zero(when(attribute_index == 0, col("_members"))).alias("members"),
            *(
                count_if(attribute_index == i).alias(name)
                for i, name in enumerate(attributes)
            ),
        )
    )
