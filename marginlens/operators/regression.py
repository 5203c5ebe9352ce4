"""Least-squares fits as aggregates.

``regr_slope`` / ``regr_intercept`` / ``regr_r2`` are ordinary aggregate
functions with partial (map-side) buffers, so a fit over billions of points
is one pass with a tiny shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_columns(y: Column, x: Column, prefix: str = "") -> list[Column]:
    return [
        F.regr_count(y, x).alias(f"{prefix}n"),
        F.regr_slope(y, x).alias(f"{prefix}slope"),
        F.regr_intercept(y, x).alias(f"{prefix}intercept"),
        F.regr_r2(y, x).alias(f"{prefix}r2"),
    ]


def ols_by_group(frame: DataFrame, y: str | Column, x: str | Column, groups: Sequence[str] = ()) -> DataFrame:
    """Slope, intercept, R² and point count of y on x, per group (or overall)."""
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    return frame.groupBy(*groups).agg(*ols_columns(y, x))
