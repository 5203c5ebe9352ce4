"""Helpers shared by the corpus operators: word splitting, distributed numbering, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
KEY_BITS = 26  # a filter of keys takes at most 2**26 bits, 8 MB, in each Python worker


def words(text: str | None) -> list[bytes]:
    """Words of a text, A-Z in lower case; only the six ASCII white-space characters separate words."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words(text))), dtype="<u8")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``keys``, cut anew so that no group lies in two of them."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if batch.empty:
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield batch.iloc[:cut]
        rest = batch.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


class Forest:
    """Union-find over 0 to n - 1 that keeps the links that joined two trees."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)
        self.kept: list[tuple[int, int]] = []

    def roots(self) -> np.ndarray:
        while not np.array_equal(above := self.parent[self.parent], self.parent):
            self.parent = above
        return self.parent

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        parent = self.parent
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            u, v = x, y
            while parent[u] != u:
                u = parent[u]
            while parent[v] != v:
                v = parent[v]
            if u != v:
                parent[max(u, v)] = min(u, v)
                self.kept.append((x, y))


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame written once to the session's shared checkpoint folder, so lost executors cost no recomputation."""
    shared_dir(frame.sparkSession)  # names the folder when a local session has none
    return frame.checkpoint(eager=True)


def small(frame: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """The frame, checkpointed, and marked for broadcast only if it is counted to have few rows."""
    kept = checkpointed(frame)
    return F.broadcast(kept) if kept.count() <= most_rows else kept


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a long may be among ``keys`` (one column of longs): never wrong when it says no.

    Rows that fail it need not take part in a join with the keys, so wide rows stay
    where they are.  Few keys make a small filter, which every Python worker
    keeps; with very many keys more rows pass, and the join still decides.
    """

    # some 128 bits a key let fewer than one in a hundred others pass
    key_bits = min(max((128 * keys.count()).bit_length(), 16), KEY_BITS)

    def slot(key: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key), 64 - key_bits)

    places = keys.select(slot(F.col(keys.columns[0])).alias("slot"))
    word, bit = F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    words = places.groupBy(word).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (key_bits - 6), dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    @F.pandas_udf("boolean")
    def held(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(dtype=np.uint64)
        return pd.Series((shared.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1)

    return lambda key: held(slot(key))


def numbered(frame: DataFrame, within: Sequence[str], order_by: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``, 0-based and gapless in each group of ``within`` under ``order_by``.

    Rows are range-partitioned on the group and the order together, numbered
    inside each range, and shifted by the rows of earlier ranges.  A group with
    most of the rows therefore spreads over many tasks.  ``order_by`` must be
    total up to interchangeable rows.  The frame should be narrow: it is
    checkpointed once, since sampled range bounds may differ between two runs.
    """
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = frame.repartitionByRange(parts, *[F.col(c) for c in within], *order_by)
    ranged = checkpointed(ranged.withColumn("_range", F.spark_partition_id()))
    # one row per range and group that it holds; null groups are matched by the null-safe join below
    sizes = ranged.groupBy("_range", *within).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_range").alias("_r"),
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(within)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range", *within).orderBy(*order_by)))
    same = local["_range"] == offsets["_r"]
    for i, c in enumerate(within):
        same = same & local[c].eqNullSafe(offsets[f"_k{i}"])
    joined = local.join(offsets, same)
    return joined.select(*frame.columns, (F.col("_local") - 1 + F.col("_offset")).cast("long").alias(out))


def components(edges: DataFrame) -> DataFrame:
    """Connected components: (node, component), component being the smallest node reachable.

    ``edges`` holds longs ``a`` and ``b``.  Large-star and small-star rounds
    point every node at ever smaller neighbours until each component is a star
    around its smallest node; the number of rounds grows with the logarithm of
    the longest path, and every round is checkpointed.  Nodes without an edge
    do not appear.
    """

    def both(frame: DataFrame) -> DataFrame:
        return frame.union(frame.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def mark(frame: DataFrame) -> tuple[int, int]:
        row = frame.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        return int(row[0]), int(row[1])

    # edges point from the larger node a to the smaller node b
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = checkpointed(now)
    seen = mark(now)
    while seen[0]:
        # large star: link every larger neighbour of a node to the node's smallest neighbour
        pairs = both(now)
        low = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = pairs.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        # small star: link a node's smaller neighbours, and the node itself, to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = checkpointed(small.union(low.select("a", F.col("m").alias("b"))).distinct())
        after = mark(now)
        if after == seen:
            break
        seen = after
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
