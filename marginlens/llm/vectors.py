"""Exact near-duplicate search over embeddings by a dual traversal of a cover tree.

The upper tree is built on a sample of the vectors: nested levels of centres whose
radii halve.  Every vector goes to its nearest leaf, and the leaves' covering
radii are measured over all vectors.  Walking two copies of the tree together
drops each pair of nodes whose centres lie further apart than both radii and the
limit; what remains are the pairs of leaves that can hold links.  Those are
compared block by block in Spark tasks, so the result is exact whatever the
sample was.  The blocks are stored once and every task reads those that it compares,
so the data sent and stored grow with the vectors and not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.common import Forest, checkpointed, components, whole_groups

BLOCKS_PER_TASK = 4  # of either side, so a task compares up to 16 pairs of blocks

class CoverTree:
    """Nested centres over a few vectors; every one of them is a leaf."""

    def __init__(self, centres: np.ndarray) -> None:
        self.centres = centres
        self.children: dict[int, list[int]] = {}  # by node; a node without children is a leaf
        self.centre: list[int] = []
        self.leaf: dict[int, int] = {}
        self.root = self.grow(np.arange(len(centres)), 2.0)

    def grow(self, rows: np.ndarray, radius: float) -> int:
        """A node for these rows around the first one; its children have half the radius."""
        node = len(self.centre)
        self.centre.append(int(rows[0]))
        if len(rows) == 1:
            self.leaf[node] = int(rows[0])
            return node
        if radius < 1e-6:  # vectors that differ by rounding only
            self.children[node] = [self.grow(rows[i : i + 1], radius) for i in range(len(rows))]
            return node
        children = []
        while len(rows):
            near = np.linalg.norm(self.centres[rows] - self.centres[rows[0]], axis=1) <= radius / 2
            children.append(self.grow(rows[near], radius / 2))
            rows = rows[~near]
        self.children[node] = children
        return node

    def pairs(self, leaf_radius: dict[int, float], limit: float) -> list[tuple[int, int]]:
        """Pairs of leaves (a <= b) with vectors that may lie within ``limit`` of each other."""
        radius = [0.0] * len(self.centre)
        for node in reversed(range(len(self.centre))):  # children come after their parent
            own = self.centres[self.centre[node]]
            below = self.children.get(node)
            if below:
                radius[node] = max(np.linalg.norm(own - self.centres[self.centre[c]]) + radius[c] for c in below)
            else:
                radius[node] = leaf_radius.get(self.leaf[node], -np.inf)  # an empty leaf is near nothing
        found, stack = set(), [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            apart = np.linalg.norm(self.centres[self.centre[a]] - self.centres[self.centre[b]])
            if apart > radius[a] + radius[b] + limit:
                continue
            below_a, below_b = self.children.get(a), self.children.get(b)
            if not below_a and not below_b:
                found.add(tuple(sorted((self.leaf[a], self.leaf[b]))))
            elif a == b:
                stack += [(x, y) for i, x in enumerate(below_a) for y in below_a[i:]]
            elif below_a and (not below_b or radius[a] >= radius[b]):
                stack += [(x, b) for x in below_a]
            else:
                stack += [(a, y) for y in below_b]
        return sorted(found)


def unit_vectors(column: pd.Series) -> np.ndarray:
    vectors = np.array(column.tolist(), dtype=np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, block: int = 4096, most_leaves: int = 1024) -> DataFrame:
    """Direct links and classes of vectors with a cosine of at least ``cosine``.

    Reads ``vec_id`` and ``embedding``.  Returns one row per row of the input:
    ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``, the
    smallest vec_id reachable.  Equal vectors are compared once and counted as
    often as they occur.  Vectors that are null, empty, zero, or hold null or
    non-finite components have no links; vectors of different lengths have none
    with each other.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    length = F.when(usable, F.size(value)).otherwise(F.lit(0)).alias("length")
    rows = embeddings.select("vec_id", "embedding", F.when(usable, F.xxhash64(value)).alias("node"), length)
    lengths = sorted(r["length"] for r in rows.select("length").distinct().collect())
    alone = rows.where("length = 0").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    parts = [of_one_length(rows.where(F.col("length") == n), cosine, block, most_leaves) for n in lengths if n]
    return reduce(DataFrame.union, parts, alone) if 0 in lengths or not parts else reduce(DataFrame.union, parts)


def of_one_length(rows: DataFrame, cosine: float, block: int, most_leaves: int) -> DataFrame:
    """:func:`near_vectors` for usable vectors of one length, with a hash of each in ``node``."""
    spark = rows.sparkSession
    points = checkpointed(rows.groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies")))
    leaves = min(most_leaves, points.count() // block + 1)
    sample = points.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(leaves).toPandas()
    tree = CoverTree(unit_vectors(sample["embedding"]))
    centres = spark.sparkContext.broadcast(tree.centres)

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vectors = unit_vectors(batch["embedding"])
            leaf = (vectors @ centres.value.T).argmax(axis=1)
            far = np.linalg.norm(vectors - centres.value[leaf], axis=1)
            data = [v.tobytes() for v in vectors]
            yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "vector": data, "leaf": leaf, "far": far})

    placed = checkpointed(points.mapInPandas(descend, "node long, copies long, vector binary, leaf int, far double"))
    radii = placed.groupBy("leaf").agg(F.max("far").alias("far"), F.count(F.lit(1)).alias("n")).collect()
    pairs = tree.pairs({r["leaf"]: r["far"] for r in radii}, float(np.sqrt(2 - 2 * cosine)) + 1e-6)
    blocks = {r["leaf"]: -(-r["n"] // block) for r in radii}
    near: dict[int, list[int]] = {leaf: [] for leaf in blocks}
    for a, b in pairs:
        near[a].append(b)
    first = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))  # number of each leaf's first block
    # at most most_leaves rows
    plan = F.broadcast(
        spark.createDataFrame([(k, n, first[k], near[k]) for k, n in blocks.items()], "leaf int, blocks int, first int, near array<int>")
    )
    own = F.pmod(F.xxhash64("node", F.lit(2)), F.col("blocks")).cast("int")
    dealt = placed.join(plan, "leaf").select("leaf", "near", (F.col("first") + own).alias("block"), "node", "copies", "vector")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["block"]):
            for number, group in rows.groupby("block", sort=False):
                data = [group[c].to_numpy(dtype=np.int64).tobytes() for c in ("node", "copies")]
                yield pd.DataFrame([(group["leaf"].iloc[0], group["near"].iloc[0], number, *data, b"".join(group["vector"]))])

    # One row per block.  Every vector is sent once; the pairs of blocks are read from the stored ones.
    tasks = sum(blocks.values()) // BLOCKS_PER_TASK + 1
    by_task = dealt.repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int")).sortWithinPartitions("block")
    packed = checkpointed(
        by_task.mapInPandas(pack, "leaf int, near array<int>, block int, nodes binary, copies binary, vectors binary")
    )
    a, b = (packed.select(*[F.col(c).alias(f"{c}_{side}") for c in packed.columns]) for side in "ab")
    # within a leaf a pair of blocks is met once
    meet = F.array_contains("near_a", F.col("leaf_b")) & ((F.col("leaf_a") != F.col("leaf_b")) | (F.col("block_a") <= F.col("block_b")))
    held = [f"{c}_{side}" for side in "ab" for c in ("block", "nodes", "copies", "vectors")]
    both = a.join(b.hint("shuffle_replicate_nl"), meet).select(*held)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                one = Block.of(row.nodes_a, row.copies_a, row.vectors_a)
                other = None if row.block_a == row.block_b else Block.of(row.nodes_b, row.copies_b, row.vectors_b)
                yield links(one, other, cosine)

    found = both.mapInPandas(compare, "a long, b long, links long")
    found = checkpointed(found)
    classes = components(found.where("b IS NOT NULL").select("a", "b"))
    counted = found.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    nodes = (
        placed.select("node", "copies")
        .join(counted.withColumnRenamed("a", "node"), "node", "left")
        .join(classes, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("root"))
    )
    ids = rows.select("vec_id", "node").join(nodes, "node", "left")
    lowest = ids.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("lowest"))
    return ids.join(lowest, "root", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("lowest", "vec_id").alias("component_id")
    )


class Block(NamedTuple):
    """Different vectors of one leaf: their numbers, how often each occurs, and the unit vectors."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, nodes: bytes, copies: bytes, vectors: bytes) -> Block:
        numbers = np.frombuffer(nodes, dtype=np.int64)
        return cls(numbers, np.frombuffer(copies, dtype=np.int64), np.frombuffer(vectors).reshape(len(numbers), -1))


def links(one: Block, other: Block | None, cosine: float, step: int = 512) -> pd.DataFrame:
    """Links between two blocks, or within one: counts by vector, and a forest that joins them."""
    second, offset = (other, len(one.nodes)) if other else (one, 0)
    nodes = np.concatenate([one.nodes, other.nodes]) if other else one.nodes
    forest, count = Forest(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
    for start in range(0, len(one.nodes), step):
        part = np.arange(start, min(start + step, len(one.nodes)))
        near = one.vectors[part] @ second.vectors.T >= cosine
        if other is None:
            near[np.arange(len(part)), part] = False
        x, y = np.nonzero(near)
        if not len(x):
            continue
        np.add.at(count, part[x], second.copies[y])
        if other is not None:
            np.add.at(count, offset + y, one.copies[part[x]])
        roots = forest.roots()
        # one link for each pair of trees is enough
        u, v = roots[part[x]], roots[offset + y]
        _, once = np.unique(np.minimum(u, v) * len(nodes) + np.maximum(u, v), return_index=True)
        once = once[u[once] != v[once]]
        forest.link(part[x[once]], offset + y[once])
    linked = np.flatnonzero(count)
    kept = np.array(forest.kept, dtype=np.int64).reshape(-1, 2)
    # node numbers take all 64 bits, so the missing ones must not turn the column into floats
    other = pd.array([*nodes[kept[:, 1]].tolist(), *[None] * len(linked)], dtype="Int64")
    return pd.DataFrame({
        "a": np.concatenate([nodes[kept[:, 0]], nodes[linked]]).astype(np.int64),
        "b": other,
        "links": np.concatenate([np.zeros(len(kept), dtype=np.int64), count[linked]]),
    })
