"""Inputs that once ended a job or multiplied rows; all of them are made up."""

from __future__ import annotations

import numpy as np
import pytest

from marginlens.llm import chat, packing, vectors
from marginlens.llm.queries import tokenizer_file


@pytest.mark.parametrize("run", [" " * 12_000, "\n" * 11_000 + " ", " \t" * 9000 + " " * 9000, "\x1c" * 12_000, " " * 12_000 + "\x1c"])
def test_long_white_space_has_the_ids_of_the_plain_encoder(run):
    from tokenizers import Tokenizer

    text = f"one{run}two <|endoftext|>{run}3{run}"
    with open(tokenizer_file(), encoding="utf-8") as file:
        ids = packing.encode(packing.byte_bpe(file.read()), text)
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids


def test_a_million_spaces_do_not_end_the_job(spark):
    docs = spark.createDataFrame([(1, " " * 1_500_000 + "a"), (2, "b")], "doc_id long, text string")
    pieces = packing.pack(docs, tokenizer_file()).collect()
    assert {p["doc_id"] for p in pieces} == {1, 2}
    assert all(sum(len(p["ids"]) // 4 for p in pieces if p["doc_id"] == i) == n for i, n in ((1, 1_500_001), (2, 2)))


def test_repeated_messages_do_not_multiply(spark):
    chain = [(1, i, i - 1 if i else None, "user", f"t{i}", 1.0) for i in range(8)]
    frame = spark.createDataFrame(chain * 2, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    assert chat.branches(frame).count() == 8
    assert chat.format_trees(frame).first()["n_turns"] == 16


def test_vectors_link_within_their_length(spark):
    random = np.random.default_rng(0)
    long, short = random.normal(size=(20, 8)), random.normal(size=(5, 3))
    rows = [*long.tolist(), *short.tolist(), long[3].tolist(), short[2].tolist(), (short[2] * 2).tolist(), [], None, [0.0, 0.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(frame, 0.9999).collect()}
    assert len(found) == len(rows)
    assert found[3] == found[25] == (1, 3) and found[22] == found[26] == found[27] == (2, 22)
    assert all(found[i] == (0, i) for i in (28, 29, 30))
