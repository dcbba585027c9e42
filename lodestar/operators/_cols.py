"""Small argument helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """Accept a column name or a Column."""
    return value if isinstance(value, Column) else F.col(value)


def as_list(value) -> list:
    """Accept None, one item or a sequence of items."""
    if value is None:
        return []
    if isinstance(value, (list, tuple)):
        return list(value)
    return [value]
