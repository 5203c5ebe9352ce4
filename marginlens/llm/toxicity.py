"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words.  The factorization machine also gives every term
a short vector, and the products of two terms' vectors let a pair count, such
as an insult beside the mention of a group, that neither word decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.common import words

EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def terms(word: bytes, buckets: int) -> list[int]:
    """Hashed terms of a word: itself without surrounding punctuation, and its first 5 and 4 bytes for word families."""
    core = word.strip(EDGES)
    if not core:
        return []
    digest = xxhash.xxh3_64_intdigest
    return [digest(core) % buckets, digest(core[:5], 5) % buckets, digest(core[:4], 4) % buckets]


@dataclass
class FactorizationMachine:
    """Weights of the selected terms; ``slot`` maps a hashed term to its row, -1 if it was not selected."""

    slot: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each document's set of selected rows."""
        return 1 / (1 + np.exp(-np.clip(self.bias + self.sums(rows)[0], -30, 30)))

    def sums(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Linear plus pairwise part, and the summed factors, by document."""
        # a last row of zeros stands for the empty set
        flat = np.concatenate([np.append(r, len(self.linear)) for r in rows]).astype(np.int64)
        starts = np.cumsum([0, *[len(r) + 1 for r in rows[:-1]]])
        linear = np.append(self.linear, 0.0)[flat]
        factors = np.vstack([self.factors, np.zeros(self.factors.shape[1])])[flat]
        total = np.add.reduceat(factors, starts)
        squares = np.add.reduceat((factors**2).sum(axis=1), starts)
        return np.add.reduceat(linear, starts) + ((total**2).sum(axis=1) - squares) / 2, total


def fit(
    docs: list[np.ndarray],
    labels: np.ndarray,
    prior: float,
    buckets: int,
    rank: int = 8,
    epochs: int = 60,
    rate: float = 0.1,
    decay: float = 1e-5,
    least_z: float = 4.0,
) -> FactorizationMachine:
    """Fit on documents given as sets of hashed terms.

    Terms are kept whose share of documents differs between the labels by
    ``least_z`` standard errors.  ``prior`` is the share of label 1 in all
    labelled rows; the bias is moved to it from the share in the sample.
    """
    slot = np.full(buckets, -1, dtype=np.int32)
    positive = labels == 1
    n1, n0 = int(positive.sum()), int((~positive).sum())
    if not n1 or not n0:
        return FactorizationMachine(slot, 30.0 if n1 else -30.0, np.zeros(0), np.zeros((0, rank)))
    count = [np.zeros(buckets), np.zeros(buckets)]
    for doc, label in zip(docs, positive, strict=True):
        count[int(label)][doc] += 1
    share = (count[0] + count[1]) / (n0 + n1)
    error = np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1)) + 1e-9
    chosen = np.flatnonzero(np.abs(count[1] / n1 - count[0] / n0) / error >= least_z)
    slot[chosen] = np.arange(len(chosen))
    random = np.random.default_rng(0)
    model = FactorizationMachine(slot, 0.0, np.zeros(len(chosen)), random.normal(0, 0.01, (len(chosen), rank)))
    rows = [(r := slot[doc])[r >= 0] for doc in docs]
    seen_linear, seen_factors, seen_bias = np.full(len(chosen), 1e-8), np.full((len(chosen), rank), 1e-8), 1e-8
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 256):
            batch = order[start : start + 256]
            members = [rows[i] for i in batch]
            raw, total = model.sums(members)
            wrong = 1 / (1 + np.exp(-np.clip(model.bias + raw, -30, 30))) - positive[batch]
            flat = np.concatenate(members)
            if len(flat):
                doc = np.repeat(np.arange(len(members)), [len(m) for m in members])
                touched, at = np.unique(flat, return_inverse=True)
                step = np.bincount(at, wrong[doc]) / len(batch) + decay * model.linear[touched]
                seen_linear[touched] += step**2
                pair = wrong[doc][:, None] * (total[doc] - model.factors[flat]) / len(batch)
                pull = np.stack([np.bincount(at, pair[:, k]) for k in range(rank)], axis=1) + decay * model.factors[touched]
                seen_factors[touched] += pull**2
                model.linear[touched] -= rate * step / np.sqrt(seen_linear[touched])
                model.factors[touched] -= rate * 0.1 * pull / np.sqrt(seen_factors[touched])
            step_bias = wrong.mean()
            seen_bias += step_bias**2
            model.bias -= rate * step_bias / np.sqrt(seen_bias)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    model.bias += np.log(prior / (1 - prior)) - np.log(n1 / n0)
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, buckets: int = 1 << 18) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents of each label, picked by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null rows are left out; of
    repeated rows the higher label counts).  Only this bounded sample's hashed
    terms reach the driver.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    picked = marked.where("toxic = 1").orderBy(order, "doc_id").limit(sample)
    picked = picked.union(marked.where("toxic = 0").orderBy(order, "doc_id").limit(sample))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.array(sorted({t for w in set(words(x)) for t in terms(w, buckets)}), dtype="<i4") for x in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [s.tobytes() for s in sets]})

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .mapInPandas(hashed, "doc_id long, toxic int, terms binary")
        .toPandas()
        .sort_values(["doc_id", "terms"])
    )
    docs = [np.frombuffer(t, dtype="<i4") for t in rows["terms"]]
    return fit(docs, rows["toxic"].to_numpy(), shares.get(1, 0) / max(sum(shares.values()), 1), buckets)


class Scorer:
    """Scores whole texts in a task, remembering which selected terms a word has."""

    def __init__(self, model: FactorizationMachine) -> None:
        self.model = model
        self.known: dict[bytes, tuple[int, ...]] = {}  # most words have none

    def rows(self, word: bytes) -> tuple[int, ...]:
        if (hit := self.known.get(word)) is None:
            slots = [int(self.model.slot[t]) for t in terms(word, len(self.model.slot))]
            hit = tuple(s for s in slots if s >= 0)
            if len(word) <= 64:
                self.known[word] = hit
        return hit

    def __call__(self, texts: pd.Series) -> np.ndarray:
        if len(self.known) > 300_000:
            self.known.clear()
        found = [sorted({row for word in set(words(text)) for row in self.rows(word)}) for text in texts]
        return self.model.score([np.array(f, dtype=np.int64) for f in found]) if found else np.zeros(0)


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Every document's ``doc_id`` and ``score`` (0 to 1) from its whole text alone.

    A null or empty text has no terms and gets the score of the bias.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scorer(batch["text"])})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def keep_below(documents: DataFrame, model: FactorizationMachine, limit: float) -> DataFrame:
    """The documents, with all their columns, whose text scores below ``limit``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer(texts))

    return documents.where(scores("text") < limit)
