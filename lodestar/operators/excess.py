"""Threshold sums over distance bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.bands import FAR_LIMIT, NEAR_LIMIT, banded_amount
from lodestar.operators._cols import as_col, as_list


def banded_excess_sum(df: DataFrame, pos: str, near_amount: str, far_amount: str,
                      threshold: str | Column, where: Column | None = None,
                      by: str | list[str] | None = None, near: int = NEAR_LIMIT,
                      far: int = FAR_LIMIT, name: str = "excess",
                      count_name: str = "n_contributors") -> DataFrame:
    """Sum, per ``by`` group, of the amounts exceeding a threshold.

    The amount is ``near_amount`` when ``pos <= near``, ``far_amount`` when
    ``near < pos <= far`` and nothing beyond or for a null position. Each amount
    greater than the threshold adds ``amount - threshold``; a null amount adds
    nothing. Also counts the rows that added something. A plain aggregate with
    partial sums on every map task.
    """
    by = as_list(by)
    amount = banded_amount(pos, near_amount, far_amount, near, far)
    over = amount - as_col(threshold)
    adds = F.when(over > 0, over)
    rows = df if where is None else df.where(where)
    aggs = [F.coalesce(F.sum(adds), F.lit(0)).cast("bigint").alias(name),
            F.count(adds).cast("bigint").alias(count_name)]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
