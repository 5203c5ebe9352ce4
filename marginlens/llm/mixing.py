"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.common import WORD, numbered


def targets(sizes: dict[str | None, int], weights: Sequence[float], most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: the total shared by weight, none above ``most_repeats`` times its size.

    Sources by code point (null last) get the weights in turn.  What a capped
    source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    left, rest = float(sum(sizes.values())), list(order)
    while rest:
        share = left / sum(weight[s] for s in rest)
        full = [s for s in rest if share * weight[s] > most_repeats * sizes[s]]
        if not full:
            return out | {s: share * weight[s] for s in rest}
        for s in full:
            out[s] = float(most_repeats * sizes[s])
            left -= out[s]
            rest.remove(s)
    return out


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    seed: int = 0,
    draws: int = 16,
) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``.  Every document of a source has
    the same expected number of copies, target / size of the source.  These
    are prefix-summed in order of document size, one random offset is added, and
    the document is taken once for each integer that the sum crosses.  In that
    order the words taken miss the target by no more than the longest document.
    ``seed`` and the source give ``draws`` random offsets; the one whose words
    come nearest to the target is used.  Size: words of the whole text (null: 0).

    Returns one row per document: ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target`` and ``copies``.  A source without words is taken
    as it is.  Repeated rows count each; an empty table gives no rows.  The
    driver holds one number per source, each of which has a weight to be set.
    """
    docs = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    ranked = numbered(docs, ["source"], [F.col("size"), F.col("doc_id")], "place")
    sizes = {r["source"]: r["size"] for r in ranked.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    rows = []
    for source, target in targets(sizes, weights, most_repeats).items():
        rate = target / sizes[source] if sizes[source] else 1.0
        first = xxhash.xxh3_64_intdigest(repr((seed, source)))
        # odd multiples of 1/2048: no sum ends on an integer
        shifts = [(2 * ((first + i * 1024 // draws) % 1024) + 1) / 2048 for i in range(draws)]
        rows.append((source, sizes[source], target, rate, shifts))
    by_source = documents.sparkSession.createDataFrame(
        rows, "s string, source_size long, target double, rate double, shifts array<double>"
    )

    def copies(shift: Column) -> Column:
        upto = F.floor(shift + F.col("rate") * (F.col("place") + 1))
        return F.least(upto - F.floor(shift + F.col("rate") * F.col("place")), F.lit(most_repeats))

    docs = ranked.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("s")))
    taken = [F.sum(copies(F.col("shifts")[i]) * F.col("size")) for i in range(draws)]
    misses = F.array(*[F.struct(F.abs(t - F.first("target")).alias("miss"), F.lit(i).alias("i")) for i, t in enumerate(taken)])
    best = docs.groupBy("s").agg(F.array_min(misses)["i"].alias("i")).collect()
    shift = {r["s"]: r["i"] for r in best}
    chosen = documents.sparkSession.createDataFrame(
        [(*row[:4], row[4][shift[row[0]]]) for row in rows if row[0] in shift],
        "s string, source_size long, target double, rate double, shift double",
    )
    return ranked.join(F.broadcast(chosen), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source", "source_size", "target", copies(F.col("shift")).alias("copies")
    )
