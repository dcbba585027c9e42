"""Column expressions shared by the operators. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from lodestar.functions.bands import banded_amount, reach_band
from lodestar.functions.hashing import seeded_bucket, seeded_hash
from lodestar.functions.text import fold_term, normalise_label, strip_ws
from lodestar.functions.time import utc_day

__all__ = ["banded_amount", "reach_band", "seeded_bucket", "seeded_hash", "fold_term",
           "normalise_label", "strip_ws", "utc_day"]
