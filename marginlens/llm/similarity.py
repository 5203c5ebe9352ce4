"""Exact Jaccard similarity join of documents over word n-grams, in metric space.

One minus the Jaccard similarity is a metric, so pivots, Voronoi regions and the
triangle inequality apply.  Unrelated documents all lie at distance 1 from each
other, which tells nothing, so the join has two levels.

Outer regions take single shingles as pivots.  Those nearest to a document are the
ones it holds; a fixed order breaks the ties, rare shingles first.  A document
belongs to its first pivot's region and, by the triangle inequality, must be
copied to so many next ones that any two documents within the limit meet.
In a region the symmetric difference, another metric, is bounded from below by
counts over 64 cells of shingles, and what stays possible is joined to classes.

Within a class documents lie close together and serve as pivots themselves: each
document goes to the region of its nearest pivot and to others within twice the
limit, and regions are split again until they are small or stop shrinking.
Every link is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.common import Forest, checkpointed, components, key_filter, small, whole_groups, word_hashes

# Counts by cell tell two sets of n shingles apart while n is below some 50 times the cells; long texts have more.
CELLS, FINE_CELLS, LONG = 64, 512, 2000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words; of all its words if it has fewer."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + n]) * MIX[0]
        out ^= out >> np.uint64(29)
    return np.unique(out * MIX[1])


def pivots(own: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The pivots whose regions a set must be in: rare ones first, then by hash.

    Two sets within the limit share at least ``percent`` of the larger one, so
    they share one of the first n - ceil(n * percent / 100) + 1 of either.
    """
    count = len(own) - -(-len(own) * percent // 100) + 1
    if len(frequent) and len(own):
        at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
        often = frequent[at] == own
        own = np.concatenate([own[~often], own[often]])
    return own[:count].copy()  # a view would keep the whole set in memory


def cell_counts(own: np.ndarray) -> bytes:
    """How many shingles fall into each cell, at most 255; long texts add finer cells."""
    widths = [CELLS, FINE_CELLS] if len(own) >= LONG else [CELLS]
    counts = [np.bincount((own >> np.uint64(7)) % np.uint64(w), minlength=w) for w in widths]
    return np.minimum(np.concatenate(counts), 255).astype(np.uint8).tobytes()


def possible(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join, region by region, all sets whose cell counts do not rule a link out."""
    rows = rows.sort_values(["pivot", "i", "j", "n"], ignore_index=True)
    region = rows.groupby(["pivot", "i", "j"], sort=False).ngroup().to_numpy()
    n, ids = rows["n"].to_numpy(), rows["set_id"].to_numpy()
    names, code = np.unique(ids, return_inverse=True)
    cells = np.frombuffer(b"".join(c[:CELLS] for c in rows["cells"]), dtype=np.uint8).reshape(-1, CELLS).astype(np.int16)
    fine = np.frombuffer(b"".join(c[CELLS:] for c in rows["cells"]), dtype=np.uint8).reshape(-1, FINE_CELLS).astype(np.int16)
    fine_at = np.cumsum(n >= LONG) - 1

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        differ = np.abs(cells[a] - cells[b]).sum(axis=1)
        both = np.flatnonzero((n[a] >= LONG) & (n[b] >= LONG))
        differ[both] = np.abs(fine[fine_at[a[both]]] - fine[fine_at[b[both]]]).sum(axis=1)
        return differ * (100 + percent) <= (100 - percent) * (n[a] + n[b])

    forest = Forest(len(names))
    at, step = np.arange(len(rows)), 0
    while len(at):  # compare each row with the one `step` places on, as long as region and sizes allow
        step += 1
        at = at[at + step < len(rows)]
        at = at[(region[at] == region[at + step]) & (100 * n[at] >= percent * n[at + step])]
        roots = forest.roots()
        new = at[roots[code[at]] != roots[code[at + step]]]
        for part in np.array_split(new, len(new) // 8192 + 1):
            part = part[near(part, part + step)]
            forest.link(code[part], code[part + step])
    return [(int(names[a]), int(names[b])) for a, b in forest.kept]


class Overlaps:
    """Sets of one class, indexed by member, so that one set is compared with all others at once."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        _, member = np.unique(np.concatenate(sets), return_inverse=True)
        self.members = np.split(member, np.cumsum(self.sizes)[:-1])
        order = np.argsort(member, kind="stable")
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self.ends = np.cumsum(np.bincount(member))

    def shared(self, one: int) -> np.ndarray:
        """How many members set ``one`` has in common with each set."""
        found = [self.holders[self.ends[m - 1] if m else 0 : self.ends[m]] for m in self.members[one].tolist()]
        return np.bincount(np.concatenate(found), minlength=len(self.sizes))


def link_region(sets: Overlaps, rows: np.ndarray, percent: int, forest: Forest, split: int = 8) -> None:
    """Link all rows of a region whose sets are within the limit, by way of smaller Voronoi regions."""
    sizes = sets.sizes[rows]
    if len(rows) > 4 * split:
        chosen = rows[np.linspace(0, len(rows) - 1, split).astype(int)]
        shared = np.stack([sets.shared(p)[rows] for p in chosen], axis=1)
        distance = 1 - shared / (sizes[:, None] + sets.sizes[chosen] - shared)
        nearest = distance.min(axis=1)
        home = distance.argmin(axis=1)
        limit = 2 * (1 - percent / 100) + 1e-9
        regions = [rows[distance[:, k] <= nearest + limit] for k in range(split) if (home == k).any()]
        if max(map(len, regions)) <= len(rows) // 2:
            for region in regions:
                link_region(sets, region, percent, forest, split)
            return
    for k, row in enumerate(rows[:-1]):
        rest = np.arange(k + 1, len(rows))
        roots = forest.roots()
        smaller, larger = np.minimum(sizes[k], sizes[rest]), np.maximum(sizes[k], sizes[rest])
        rest = rest[(roots[rows[rest]] != roots[row]) & (100 * smaller >= percent * larger)]
        if len(rest):
            shared = sets.shared(row)[rows[rest]]
            near = rest[100 * shared >= percent * (sizes[k] + sizes[rest] - shared)]
            forest.link(np.full(len(near), row), rows[near])


def large_groups(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Groups of more than ``block`` rows and the number of blocks to deal each over; counted before anything moves."""
    blocks = F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks")
    return small(rows.groupBy(key).agg(blocks).where("_blocks > 1"))


def blocked(rows: DataFrame, key: str, large: DataFrame) -> DataFrame:
    """Deal the ``large`` groups over pairs of blocks (i, j), so that any two rows of a group still meet."""
    counted = rows.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    mine = F.pmod(F.xxhash64("set_id", F.lit(key)), F.col("_blocks")).cast("int")
    counted = counted.withColumn("_mine", mine)
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    return counted.select("*", other).select(
        *rows.columns, F.least("_mine", "_other").alias("i"), F.greatest("_mine", "_other").alias("j")
    )


def text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, block: int = 2048, frequent: int = 1 << 17
) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` % over ``width``-word shingles.

    Reads ``doc_id`` and ``text``.  Returns one row per row of the input:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    by links, and ``text_key``, a hash that tells apart texts under one id.  Texts with equal sets are one point of the join.  A text of fewer
    words is one shingle; one without words (or null) has none and stays alone.
    ``frequent`` bounds the list of shingles that come last as pivots: those that
    more than so small a part of all region entries fall on.
    """
    docs = documents.select("doc_id", "text", text_key().alias("text_key"))
    context = documents.sparkSession.sparkContext

    def first_pivots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            own = [pivots(shingles(text, width), percent, none) for text in batch["text"]]
            # counted here first: copies and shared passages in a batch ship once
            values, counts = np.unique(np.concatenate([none, *own]), return_counts=True)
            yield pd.DataFrame({"pivot": values.view(np.int64), "n": counts})

    counted = checkpointed(
        docs.select("text").mapInPandas(first_pivots, "pivot long, n long").groupBy("pivot").agg(F.sum("n").alias("n")).where("n > 8")
    )
    entries = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = counted.where(F.col("n") > entries // frequent).select("pivot").toPandas()["pivot"].to_numpy(dtype=np.int64)
    shared_often = context.broadcast(np.sort(often.view(np.uint64)))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                own = shingles(text, width)
                near = pivots(own, percent, shared_often.value).view(np.int64) if len(own) else []
                name = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
                out.append((len(own), name, near, cell_counts(own)))
            table = pd.DataFrame(out, columns=["n", "set_id", "pivots", "cells"])
            table.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            table.insert(1, "text_key", batch["text_key"].to_numpy())
            yield table.astype({"doc_id": "Int64"})

    described = checkpointed(
        docs.mapInPandas(describe, "doc_id long, text_key long, n long, set_id long, pivots array<long>, cells binary")
    )
    held = described.where("n > 0")
    one_doc = held.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    # equal sets have equal pivots; they are merged while these are still a list, which takes a third of the room
    distinct = held.groupBy("set_id").agg(F.first("n").alias("n"), F.first("pivots").alias("pivots"))
    entries = distinct.select("set_id", "n", F.explode("pivots").alias("pivot"))
    # sizes are distances to the empty set: who has no neighbour of a like size in a region has no link there
    by_size = Window.partitionBy("pivot").orderBy("n")
    entries = entries.withColumn("_below", F.lag("n").over(by_size)).withColumn("_above", F.lead("n").over(by_size))
    entries = checkpointed(
        entries.where(f"100 * _below >= {percent} * n OR 100 * n >= {percent} * _above").select("set_id", "pivot")
    )
    points = held.groupBy("set_id").agg(F.first("n").alias("n"), F.first("cells").alias("cells"))
    keys = ["pivot", "i", "j"]
    meeting = blocked(entries, "pivot", large_groups(entries, "pivot", block)).join(points, "set_id").repartition(*keys).sortWithinPartitions(*keys)

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            yield pd.DataFrame(possible(rows, percent), columns=["a", "b"], dtype=np.int64)

    maybe = components(meeting.mapInPandas(classes, "a long, b long"))
    wanted = small(maybe.withColumnRenamed("node", "set_id").join(one_doc, "set_id").select("doc_id", "set_id", "component"))

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, width).tobytes() for text in batch["text"]]
            same = [xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in sets] == batch["set_id"]  # an id may have several texts
            yield batch[["component", "set_id"]].assign(members=sets)[same].drop_duplicates("set_id")

    in_class = key_filter(wanted.select("doc_id"))  # texts outside the classes are not moved
    sets = docs.where(in_class(docs["doc_id"])).join(wanted, "doc_id").mapInPandas(whole_sets, "component long, set_id long, members binary")
    keys_in = ["component", "i", "j"]
    sets = blocked(sets, "component", large_groups(maybe, "component", block)).repartition(*keys_in).sortWithinPartitions(*keys_in)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys_in):
            ids = rows["set_id"].to_numpy()
            kept = []
            for group in rows.reset_index(drop=True).groupby(keys_in).indices.values():
                forest = Forest(len(group))
                sets = Overlaps([np.frombuffer(rows["members"].iloc[r], dtype=np.uint64) for r in group])
                link_region(sets, np.arange(len(group)), percent, forest)
                kept += [(ids[group[a]], ids[group[b]]) for a, b in forest.kept]
            yield pd.DataFrame(kept, columns=["a", "b"], dtype=np.int64)

    joined = components(sets.mapInPandas(links, "a long, b long")).withColumnRenamed("node", "set_id")
    slim = described.select("doc_id", "text_key", F.col("n").alias("n_shingles"), "set_id")
    placed = slim.join(joined, "set_id", "left").withColumn("root", F.coalesce("component", "set_id"))
    lowest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"), "text_key")


def keep_one(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class of near duplicates, with all its columns: the one with the smallest id.

    Of repeated rows one stays; texts without words are all kept.
    """
    every = checkpointed(near_duplicates(documents, width, percent))
    found = every.where("n_shingles > 0")
    best = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("best"))
    row = F.struct("doc_id", "text_key")
    marked = found.join(best, "component_id").groupBy("doc_id", "text_key").agg(
        F.first(row == F.col("best")).alias("stays"), F.count(F.lit(1)).alias("rows")
    )
    marked = checkpointed(marked)
    other = small(marked.where("NOT stays OR rows > 1").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "stays"))
    # most texts are told to stay or to go by a filter, without moving them; the joins decide on the rest
    listed = key_filter(other.select(F.xxhash64("_id", "_key")))
    staying = marked.where("stays").select("doc_id", "text_key").union(every.where("n_shingles = 0").select("doc_id", "text_key"))
    kept = key_filter(staying.select(F.xxhash64("doc_id", "text_key")))
    key = F.xxhash64("doc_id", text_key())
    concerned = listed(key) & F.col("doc_id").isNotNull()  # rows without an id have no match in the joins
    unsure = documents.where(concerned).where(kept(key))
    same = (unsure["doc_id"] == other["_id"]) & (text_key() == other["_key"])
    alone = unsure.join(other, same, "left_anti")
    repeated = unsure.join(other.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.where(~concerned).unionByName(alone).unionByName(repeated)
