"""String expressions for labels and database identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
)

from tallyhouse.functions import ColumnOrName, as_column


def map_code_to_label(code: ColumnOrName, labels: Mapping[int, str | int]) -> Column:
    """Look up the label for a numeric code; null if the code is unmapped."""
    return try_element_at(
        map_from_arrays(lit([*labels]), lit([*labels.values()])), code
    )


def concat_parts(*parts: str | Column) -> Column:
    """Concatenate string literals and column values; null if any value is null."""
    return concat(*(lit(p) if isinstance(p, str) else p.cast("string") for p in parts))


def quoted_name(name: ColumnOrName) -> Column:
    """Quote an identifier in square brackets, escaping closing brackets by doubling them."""
    return concat_parts("[", replace(name, lit("]"), lit("]]")), "]")


def substring_after_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the last separator; null if the separator is not found."""
    return when(
        as_column(text).contains(separator), substring_index(text, separator, -1)
    )


def substring_before_last(text: ColumnOrName, separator: str) -> Column:
    """Return the substring before the last separator; null if the separator is not found."""
    return left(
        text,
        length(text) - length(substring_after_last(text, separator)) - len(separator),
    )


def ordered_string_agg(text: Column, separator: str, *order_by: str) -> Column:
    """Concatenate a group's non-null strings, sorted by ``order_by``; null if there are none."""
    entries = collect_list(
        when(text.isNotNull(), struct(*order_by, text.alias("_text")))
    )
    return when(size(entries) > 0, array_join(sort_array(entries)["_text"], separator))
