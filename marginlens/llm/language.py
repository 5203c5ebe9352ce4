"""Language of a text by compression: text packs best beside other text of its own language.

Every language gets a zstandard dictionary of raw passages.  A text is compressed
with each dictionary in turn, and the smallest result names the language.  A text
whose two smallest results are nearly equal is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = r"\p{L}"
OTHERS = regex.compile(r"[^\p{L}\p{M}]+")
BLOCK = 8192  # a long text is compressed in blocks of so many bytes, or it would serve as its own dictionary


def letters(text: str | None) -> bytes:
    """The lower-case words of a text without digits and punctuation; empty if it has no letter."""
    return OTHERS.sub(" ", text.lower()).strip().encode("utf-8", "replace") if text else b""


def train(documents: DataFrame, passages: int = 512, width: int = 1000) -> dict[str, bytes]:
    """A dictionary of passages for each value of ``lang``.

    Each language gives ``passages`` of its different texts, picked by a hash of the
    text, and one passage of at most ``width`` characters from each of them.  So
    what reaches Spark's driver grows with the number of languages alone, and a text
    that was copied a million times fills no dictionary.  Rows without a language or
    without a letter are left out.
    """
    rows = documents.select("lang", "text", F.xxhash64("text").alias("key")).where(
        F.col("lang").isNotNull() & (F.col("lang") != UNKNOWN) & F.col("text").rlike(LETTER)
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    picked = rows.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= passages).drop("place")
    start = F.pmod("key", F.greatest(F.char_length("text") - width, F.lit(0)) + 1).cast("int") + 1
    passage = F.substring("text", start, F.lit(width))
    found = rows.join(F.broadcast(picked), ["lang", "key"]).groupBy("lang", "key").agg(F.min(passage).alias("passage"))
    by_language: dict[str, list[bytes]] = {}
    for row in sorted(found.collect()):
        by_language.setdefault(row["lang"], []).append(letters(row["passage"]))
    return {lang: b" ".join(parts) for lang, parts in by_language.items()}


class Identifier:
    """Compresses texts with the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 5) -> None:
        self.compressors = {}
        for lang, passages in sorted(dictionaries.items()):
            content = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors[lang] = zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)

    def __call__(self, text: str | None) -> tuple[str, float]:
        """(language, margin): the margin is the share by which the runner-up is larger than the smallest."""
        plain = letters(text)
        if not plain or not self.compressors:
            return UNKNOWN, 0.0
        blocks = [plain[i : i + BLOCK] for i in range(0, len(plain), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify(documents: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """``doc_id``, ``lang``, ``nearest`` and ``margin`` for every row of ``documents``.

    ``nearest`` is the language with the smallest result, of equal ones the first
    by name.  ``lang`` is the same, or ``und`` where ``margin`` is below
    ``least_margin``.  Both are ``und``, with margin 0, for a null text, a text
    without letters, and if no language was learned.  Whole texts are read; other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(shared.value)
        for batch in batches:
            found = [identifier(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "nearest": [lang for lang, _ in found],
                "margin": [margin for _, margin in found],
            })

    found = documents.select("doc_id", "text").mapInPandas(run, "doc_id long, nearest string, margin double")
    lang = F.when(F.col("margin") >= least_margin, F.col("nearest")).otherwise(F.lit(UNKNOWN))
    return found.select("doc_id", lang.alias("lang"), "nearest", "margin")
