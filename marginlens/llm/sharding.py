"""Longest-processing-time scheduling of text groups onto shards of near equal bytes."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.common import numbered


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each item: items by falling size, each to the shard with the least load so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, item in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def shard_by_size(documents: DataFrame, shards: int = 24, bundles: int = 16384) -> DataFrame:
    """Put documents into shards 0 to ``shards`` - 1 so that their bytes come out near equal.

    Reads ``doc_id`` and ``text``.  Documents with equal texts stay together
    (null counts as empty).  A document's size is its UTF-8 bytes plus 8.  A
    group of more than the ``bundles``-th part of all bytes is an item of its
    own; smaller groups are bundled by hash.  So at most 2 * ``bundles`` items
    reach the scheduler, however large the corpus is, and an average bundle
    holds ``shards`` / ``bundles`` of a shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``
    (gapless from 0 in the shard, by doc_id).  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        # a rare collision merely keeps two texts together
        F.xxhash64(text).alias("group"),
    )
    groups = docs.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = docs.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundle = F.pmod("group", F.lit(bundles))
    own = F.col("bytes") > total // bundles
    # one row per bundle, plus the large groups (fewer than `bundles`, as each exceeds that share)
    items = (
        groups.groupBy(own.alias("own"), F.when(own, F.col("group")).otherwise(bundle).alias("item"))
        .agg(F.sum("bytes").alias("bytes"))
        .collect()
    )
    placed = least_loaded([(r["bytes"], (r["own"], r["item"])) for r in items], shards)
    spark = documents.sparkSession
    large = spark.createDataFrame([(k, s) for (o, k), s in placed.items() if o], "group long, _large int")
    small = spark.createDataFrame([(k, s) for (o, k), s in placed.items() if not o], "_bundle long, _small int")
    sharded = (
        docs.withColumn("_bundle", bundle)
        .join(F.broadcast(large), "group", "left")
        .join(F.broadcast(small), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_large", "_small").alias("shard"))
    )
    return numbered(sharded, ["shard"], [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
