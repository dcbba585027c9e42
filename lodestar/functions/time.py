"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / _MICROS_PER_DAY).cast("int"))
