"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col


def strip_ws(value) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(as_col(value), r"^\s+|\s+$", "")


def fold_term(value) -> Column:
    """A term's folded form: white space trimmed, then lower-cased."""
    return F.lower(strip_ws(value))


def normalise_label(value) -> Column:
    """Trimmed, lower-cased, inner white-space runs replaced by one underscore.

    ``"Grey Raider"`` and ``" grey_raider "`` both become ``grey_raider``.
    """
    return F.regexp_replace(F.lower(strip_ws(value)), r"\s+", "_")
