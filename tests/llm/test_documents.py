"""Queries over documents against plain Python on a few odd rows; all texts are made up."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from marginlens.llm import queries
from marginlens.llm.queries import tokenizer_file

CARD = "4111 1111 1111 1111"  # a well-known test number
TEXTS = [
    None, "", "one", "A b  c\td\ne", "write to jo.doe@mail.example.org, or 10.0.0.1 and 300.1.1.1", f"card {CARD} or 1234 5678 9012 3456",
    "call +1 (555) 010-9999 now", "é 漢字 " * 40, "long text " * 900, "one", "a@b", "x" * 3000,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    rows = [(i * 7 + 1, t, "en", ["web", "book", None][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_packed_ids_are_those_of_the_document(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces, places = defaultdict(list), defaultdict(list)
    for p in queries.packed_sequences(spark, folder).collect():
        pieces[p["doc_id"]].append(p)
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for p in sorted(pieces[i * 7 + 1], key=lambda p: p["start"]):
            part = ids[at : at + p["length"]]
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += p["length"]
        assert at == len(ids)
    for own in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)]).tolist()]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048


def test_exact_personal_data(spark, folder):
    found = by_id(queries.personal_data(spark, folder))
    assert len(found) == len(TEXTS)
    want = {4: ["email:9:32", "ip:37:45"], 5: ["card:5:24"], 6: ["phone:5:22"]}
    kinds = ("email", "ip", "card", "phone")
    for i in range(len(TEXTS)):
        row, spans = found[i * 7 + 1], want.get(i, [])
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in kinds] == [sum(s.startswith(k) for s in spans) for k in kinds]
        assert set(spans) <= set(row["spans"].split(","))


def test_shards_hold_near_equal_bytes_and_equal_texts_together(spark, folder):
    found = by_id(queries.document_shards(spark, folder))
    for i, text in enumerate(TEXTS):
        data, row = (text or "").encode(), found[i * 7 + 1]
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data)) and 0 <= row["shard"] < 24
    slots = defaultdict(list)
    for row in found.values():
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert found[2 * 7 + 1]["shard"] == found[9 * 7 + 1]["shard"]


def test_mix_takes_words_near_each_target(spark, folder):
    found = by_id(queries.source_mix(spark, folder))
    sizes = [len(re.findall("[^\x20\x09-\x0d]+", t or "")) for t in TEXTS]
    taken, target = defaultdict(int), {}
    for i, size in enumerate(sizes):
        row = found[i * 7 + 1]
        assert row["size"] == size and row["source_size"] == sum(sizes[i % 3 :: 3]) and row["taken"] <= 3 * size
        taken[i % 3] += row["taken"]
        target[i % 3] = row["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes))
    assert all(abs(taken[s] - target[s]) <= max(sizes[s::3]) for s in target)
