"""Plain text export of key/value pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col


def pair_lines(df: DataFrame, key, value, name: str = "line") -> DataFrame:
    """``(key,value)`` per row, with no quoting or escaping."""
    return df.select(F.concat(F.lit("("), as_col(key), F.lit(","), as_col(value), F.lit(")")).alias(name))


def text_sink(df: DataFrame, key, value, path: str) -> None:
    """Write one ``(key,value)`` line per row as text files (one per partition).

    Fails without writing when ``path`` already exists.
    """
    pair_lines(df, key, value, "value").write.mode("errorifexists").text(path)
