"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  ``global_rank`` instead range-partitions the rows on the sort keys
(equal keys land in the same range), ranks inside each range, and adds the
number of rows in all earlier ranges; that offset table has one row per
range and is tiny.  The result equals SQL ``RANK()`` or ``ROW_NUMBER()``
over the whole frame (optionally within ``within`` groups).

Range bounds come from sampling the input, and an input that arrives from a
shuffle has no fixed row order, so two evaluations could sample different
bounds.  The range assignment is therefore checkpointed once (to the shared
checkpoint folder) and both the local ranks and the offsets read that copy.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import shared_dir


def global_rank(
    frame: DataFrame,
    order_by: Sequence[Column],
    out: str = "rank",
    method: str = "rank",
    within: Sequence[str] = (),
    num_ranges: int | None = None,
    as_type: str = "int",
) -> DataFrame:
    """Add column ``out`` = 1-based rank of each row under ``order_by``.

    ``method`` is ``"rank"`` (ties share the lowest rank, gaps follow) or
    ``"row_number"`` (ties get consecutive numbers; make ``order_by`` total
    for a deterministic result).  ``within`` restarts the ranking per group.
    Ask for ``as_type="long"`` where a group may pass 2.1 billion rows.
    """
    if method not in ("rank", "row_number"):
        raise ValueError("method must be 'rank' or 'row_number'")
    within = list(within)
    spark = frame.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    sort_keys = [F.col(c) for c in within] + list(order_by)
    shared_dir(spark)  # the checkpoint below needs the shared folder
    ranged = frame.repartitionByRange(n, *sort_keys).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local_window = Window.partitionBy("_range", *within).orderBy(*order_by)
    local_fn = F.rank() if method == "rank" else F.row_number()
    local = ranged.withColumn("_local", local_fn.over(local_window))
    sizes = ranged.groupBy("_range", *within).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = local.join(F.broadcast(offsets), ["_range", *within], "inner")
    return ranked.withColumn(out, (F.col("_local") + F.col("_offset")).cast(as_type)).drop(
        "_range", "_local", "_offset"
    )
