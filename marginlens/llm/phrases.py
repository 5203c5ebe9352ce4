"""Phrase collocations from stripes: for every prefix, a counter of the words that follow it.

A task counts the words after each prefix of its texts and sends one stripe per
prefix.  Stripes of the same prefix are merged word by word.  The merged stripes
answer everything asked afterwards: how often a phrase occurs, how often its parts
do, and how often the commonest longer phrase around it does.

A phrase is frequent only if every part of it is.  So the stripes are built for
growing prefixes, and a prefix whose parts are rare is not counted at all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.common import checkpointed

BREAKS = b".,;:!?\n\x0b\x0c\r"
ONE_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))
# a stripe lists its words and their counts, each with spaces between, which takes half the room of arrays
STRIPE = pa.schema([(name, pa.int32() if name == "part" else pa.string()) for name in ("lang", "prefix", "part", "next", "count")])
FILTER_BITS = 25  # the filter of frequent phrases takes 2**25 bits, 4 MB, at every size of the corpus
TOKENS_AT_ONCE = 1 << 22
PARTS = 64  # stripes of very common prefixes are merged in this many parts


def word_seed(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode() + b"\0" + word)


def phrase_slots(words: list[np.ndarray]) -> np.ndarray:
    """Place in the filter of phrases whose words' hashes lie in ``words``, first words first."""
    mixed = words[0]
    for later in words[1:]:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + later
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Frequent:
    """Which phrases may be frequent (a filter that never misses one) and which words begin many phrases."""

    bits: np.ndarray
    common: set[tuple[str, str]]

    def __call__(self, words: list[np.ndarray]) -> np.ndarray:
        slot = phrase_slots(words)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


class Counter:
    """Collects the words of a task's texts by language and turns them into stripes of prefixes of ``length`` words."""

    def __init__(self, length: int, frequent: Frequent | None) -> None:
        self.length, self.frequent = length, frequent
        self.clear()

    def clear(self) -> None:
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[b"."]  # number 0: a break between pieces
        self.texts: dict[str, list[np.ndarray]] = {}
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        tokens = text.lower().translate(ONE_BREAK).replace(b".", b" . ").split()
        numbers = np.fromiter(map(self.ids.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        self.texts.setdefault(lang, [np.zeros(1, dtype=np.int64)]).append(np.append(numbers, 0))
        self.size += len(tokens)

    def stripes(self) -> Iterator[pa.RecordBatch]:
        """The stripes of everything added since the last call."""
        words = pa.array(list(self.ids), pa.binary()).cast(pa.string())
        for lang, texts in self.texts.items():
            row = np.concatenate(texts)
            used = np.unique(row)
            seeds = np.zeros(len(self.ids), dtype=np.uint64)
            listed = list(self.ids)
            seeds[used] = [word_seed(lang, listed[i]) for i in used.tolist()]
            common = np.zeros(len(self.ids), dtype=bool)
            if self.frequent:
                common[[self.ids[w.encode()] for at, w in self.frequent.common if at == lang and w.encode() in self.ids]] = True
            yield from self.of_language(lang, row, words, seeds, common)
        self.clear()

    def of_language(
        self, lang: str, row: np.ndarray, words: pa.Array, seeds: np.ndarray, common: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """The stripes of one language; ``row`` holds the numbers of its words, ``seeds`` and ``common`` go by number."""
        length = self.length
        starts = np.flatnonzero(row[: len(row) - length])
        for k in range(1, length + 1):
            starts = starts[row[starts + k] > 0]
        if self.frequent:  # both the prefix and the phrase without its first word must be frequent
            for k in (0, 1):
                starts = starts[self.frequent([seeds[row[starts + k + j]] for j in range(length)])]
        if not len(starts):
            return
        prefix = np.zeros(len(starts), dtype=np.int64)
        for k in range(length):
            prefix = np.unique(prefix * len(words) + row[starts + k], return_inverse=True)[1]
        pairs, first, count = np.unique(prefix * len(words) + row[starts + length], return_index=True, return_counts=True)
        prefix, after, at = pairs // len(words), pairs % len(words), starts[first]
        split = common[row[at]] if length else np.ones(len(at), dtype=bool)
        part = np.where(split, seeds[after] % np.uint64(PARTS), 0).astype(np.int32)
        order = np.lexsort((part, prefix))
        prefix, part, after, at, count = prefix[order], part[order], after[order], at[order], count[order]
        new = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])]))
        texts = [words.take(pa.array(row[at[new] + k])) for k in range(length)]
        joined = pc.binary_join_element_wise(*texts, " ") if texts else pa.array([""] * len(new))
        offsets = pa.array(np.append(new, len(after)).astype(np.int32))
        listed = [pa.ListArray.from_arrays(offsets, a) for a in (words.take(pa.array(after)), pa.array(count).cast(pa.string()))]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(new)), joined, pa.array(part[new]), *(pc.binary_join(a, " ") for a in listed),
        ], schema=STRIPE)


def stripes(documents: DataFrame, length: int, frequent: Frequent | None = None) -> DataFrame:
    """``lang``, ``prefix``, ``next`` and ``count`` for prefixes of ``length`` words, merged over all texts."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(length, shared.value)
        for batch in batches:
            langs, texts = batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())
            for lang, text in zip(langs, texts, strict=True):
                counter.add(lang, text.as_py())
                if counter.size >= TOKENS_AT_ONCE:
                    yield from counter.stripes()
        yield from counter.stripes()

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.length("text") > 0)
    sent = rows.mapInArrow(run, "lang string, prefix string, part int, next string, count string")
    # all parts of a stripe with the same word meet in one task, so merging needs no second shuffle
    entries = F.arrays_zip(F.split("next", " ").alias("next"), F.split("count", " ").alias("count"))
    entries = sent.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.inline(entries))
    return entries.groupBy("lang", "prefix", "part", "next").agg(F.sum(F.col("count").cast("long")).alias("count")).drop("part")


def phrases_of(merged: DataFrame) -> DataFrame:
    """Stripe entries as phrases with their number of words."""
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return merged.select("lang", "prefix", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), "count")


def filter_of(phrases: DataFrame, common: set[tuple[str, str]]) -> Frequent:
    """A filter that passes all ``phrases``, which have equally many words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            hashed = [[word_seed(lang, w.encode()) for w in text.split(" ")] for lang, text in zip(batch["lang"], batch["phrase"], strict=True)]
            slot = phrase_slots(list(np.array(hashed, dtype=np.uint64).T))
            yield pd.DataFrame({"word": (slot >> np.uint64(6)).astype(np.int64), "bit": (slot & np.uint64(63)).astype(np.int64)})

    places = phrases.select("lang", "phrase").mapInPandas(run, "word long, bit int")
    words = places.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return Frequent(bits.view(np.uint64), common)


def frequent_phrases(documents: DataFrame, least: int, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): phrases of up to ``longest`` words that occur at least ``least`` times, and words by language."""
    words = checkpointed(stripes(documents, 0))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    every = words.agg(F.sum("count")).first()[0] or 0
    # at most 1000 words make up a thousandth of the text each; their stripes are long and merged in parts
    common = {(r["lang"], r["next"]) for r in words.where(F.col("count") * 1000 >= max(every, 1)).collect()}
    found = last = phrases_of(words.where(F.col("count") >= least))
    for length in range(1, longest):
        merged = stripes(documents, length, filter_of(last, common)).where(F.col("count") >= least)
        last = checkpointed(phrases_of(merged))
        found = found.union(last)
    return found, totals


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, subsumed_pct: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of each language with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``longest`` words of one piece and occurs ``a >= least`` times.
    It is cut in two where its parts, found ``l`` and ``r`` times, hold together
    least; the score is ``floor(2000000 * a / (l + r))`` there.  A phrase drops out
    if a longer one around it is found at least ``subsumed_pct`` per cent as often.
    ``n`` counts the words of the language.  Null texts count as empty, a null
    ``lang`` as ``und``; repeated rows count each time; ties go by ``a``, then by
    the phrase's bytes.  Other columns are ignored.
    """
    found, totals = frequent_phrases(documents.select("lang", "text"), least, longest)
    # the longer phrase around one with most occurrences adds one word before or after it
    after = found.where("size > 1").select("lang", F.col("prefix").alias("phrase"), "count")
    before = found.where("size > 1").select("lang", F.expr("substring_index(phrase, ' ', 1 - size)").alias("phrase"), "count")
    around = after.union(before).groupBy("lang", "phrase").agg(F.max("count").alias("around"))
    big = "decimal(20,0)"
    kept = found.where("size > 1").join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast(big) * 100 < F.col("count").cast(big) * subsumed_pct)
    )
    cuts = kept.select("lang", "phrase", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    counts = found.select("lang", "phrase", "count")
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    cuts = cuts.withColumns({
        "head": F.expr("substring_index(phrase, ' ', k)"), "tail": F.expr("substring_index(phrase, ' ', k - size)"),
    }).join(left, ["lang", "head"]).join(right, ["lang", "tail"])
    score = F.expr("cast(2000000 AS decimal(7,0)) * cast(a AS decimal(20,0)) div (l + r)").cast("long")
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
