"""Sort keys for selecting one row per group with an aggregate.

``min_by`` and ``max_by`` partially aggregate before the shuffle, so large groups do not cause
skew. They order by a single value, which these helpers build from several columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(*columns: Column | str) -> Column:
    """Build a struct that sorts by ``columns``, each ascending with nulls last."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    fields = [field for value in values for field in (value.isNull(), value)]
    return F.struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))


def descending_key(column: str) -> Column:
    """Return a key that reverses an integer column's order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)
