"""Allocate a pool to members of a group in proportion to a driver."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_pool(
    frame: DataFrame,
    group: Sequence[str],
    driver: str,
    pool: str | Column,
    out: str,
) -> DataFrame:
    """``out`` = pool * driver / (sum of driver over ``group``); NULL when that sum is 0 or NULL.

    Within each group the allocated amounts add up to the pool whenever the
    driver total is positive.  Groups here are small (products of one plant
    in one month), so a window sum is cheaper than an aggregate and a join.
    """
    pool_col = F.col(pool) if isinstance(pool, str) else pool
    total = F.sum(F.col(driver)).over(Window.partitionBy(*group))
    allocated = F.try_divide(
        pool_col.cast("double") * F.col(driver).cast("double"),
        F.when(total != 0, total.cast("double")),
    )
    return frame.withColumn(out, allocated)
