"""Distance bands: a near band (melee reach), a far band (ranged reach) and beyond.

The band limits are inclusive upper bounds, 10 and 110 by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.operators._cols import as_col

NEAR_LIMIT = 10
FAR_LIMIT = 110


def reach_band(dist, near: int = NEAR_LIMIT, far: int = FAR_LIMIT) -> Column:
    """``"near"`` for ``dist <= near``, ``"far"`` up to ``far``, ``"out"`` beyond,
    null for a null distance."""
    d = as_col(dist)
    return (F.when(d <= near, F.lit("near"))
            .when(d <= far, F.lit("far"))
            .when(d > far, F.lit("out")))


def banded_amount(dist, near_amount, far_amount,
                  near: int = NEAR_LIMIT, far: int = FAR_LIMIT) -> Column:
    """The near amount inside the near band, the far amount inside the far band,
    null beyond both or for a null distance."""
    d = as_col(dist)
    return (F.when(d <= near, as_col(near_amount))
            .when(d <= far, as_col(far_amount)))
