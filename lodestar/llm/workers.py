"""Getting functions and small tables to the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lodestar

#: tables of up to so many rows, counted, are sent to all executors instead of shuffling texts
SENT_ROWS = 1_000_000

_shipped: set[str] = set()


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` that works on executors without this package installed: its source
    goes to them once per application."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        top = Path(lodestar.__file__).parent
        path = os.path.join(tempfile.mkdtemp(prefix="lodestar-source-"), "lodestar.zip")
        with zipfile.ZipFile(path, "w") as z:
            for f in sorted(top.rglob("*.py")):
                z.write(f, f.relative_to(top.parent))
        context.addPyFile(path)
        _shipped.add(context.applicationId)
    return df.mapInArrow(run, schema)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``SENT_ROWS`` narrow rows."""
    return F.broadcast(df) if df.count() <= SENT_ROWS else df
