"""The corpus operators over a data folder's whole tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import (
    extraction, language, mixing, packing, personal, phrases, sharding, similarity, toxicity, vectors, whitening,
)
from marginlens.llm.common import small


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    return extraction.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 85 % of their 4-word shingles, directly or through others."""
    found = similarity.near_duplicates(table(spark, folder, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents by a checksum of their id, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that has not seen the labels held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", *personal.text_key(F.col("text")))
    found = docs.join(small(personal.find(table(spark, folder, "documents")).drop("cuts")), ["key", "key2"], "left")
    spans = F.col("spans")  # null where nothing was found
    exact = F.filter(spans, lambda s: s["exact"])

    def joined(listed: Column) -> Column:
        texts = F.transform(listed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.coalesce(F.array_join(texts, ","), F.lit(""))

    def count(kind: str) -> Column:
        found = F.size(F.filter(exact, lambda s: s["kind"] == kind))
        return F.greatest(F.coalesce(found, F.lit(0)), F.lit(0)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal.EXACT], F.sha2(joined(exact), 256).alias("base_sha256"), joined(spans).alias("spans")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, with near equal bytes in each of 24 shards."""
    sharded = sharding.shard_by_size(table(spark, folder, "documents"))
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.95 or more, and which vector of a class stays."""
    found = vectors.near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from dictionaries that hold nothing of a quarter of the documents."""
    docs = table(spark, folder, "documents")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~unseen)))
    return found.select(
        "doc_id",
        unseen.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("lang") == language.UNKNOWN).alias("rejected"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, with the share of the variance that each explains."""
    embeddings = table(spark, folder, "embeddings")
    rows = embeddings.select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    models = whitening.fit(rows, components=32)
    facts = [
        (size, i + 1, m.n, float(value / m.trace), m.identity_error)
        for size, m in models.items()
        for i, value in enumerate(m.values)
    ]
    facts = spark.createDataFrame(facts, "size int, component int, n long, explained double, identity_error double")
    whitened = whitening.whiten(rows, models).select("vec_id", "size", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return whitened.withColumn("component", F.col("place") + 1).join(F.broadcast(facts), ["size", "component"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))
