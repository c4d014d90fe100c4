"""Column expressions built on Spark built-ins, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert to a Column, treating a string as a column name like Spark's own functions do."""
    return col(value) if isinstance(value, str) else value
