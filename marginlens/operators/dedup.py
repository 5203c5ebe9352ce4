"""Keep one row per key.

Implemented as a grouped ``min`` over a struct whose first field is the
ordering column: the partial (map-side) aggregate collapses repeated loads of
the same key inside each input partition before the shuffle, so even a key
that was loaded millions of times ships at most one row per map task.
A window ``row_number`` would instead send every copy to one reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(frame: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_col``.

    Rows that tie on ``order_col`` must be identical (whole-row copies);
    otherwise the remaining columns break the tie.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in frame.columns if c not in keys and c != order_col]
    packed = F.min(F.struct(order_col, *rest)).alias("_row")
    out = frame.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col, *rest]]).select(
        *frame.columns
    )


def one_row_per_key(frame: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One deterministic row per ``key`` (the smallest by the remaining columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in frame.columns if c not in keys]
    if not rest:
        return frame.select(*keys).distinct()
    out = frame.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*frame.columns)
