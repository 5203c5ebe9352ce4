"""Language identification on made-up prose; all texts here are invented for the tests."""

from __future__ import annotations

import random
import zlib

import pytest

from marginlens.llm import language, queries

WORDS = {
    "en": "the of and that with river house walking through morning people water light thing over under".split(),
    "de": "der und nicht mit fluss haus morgen leute wasser licht über unter schnell zwischen straße gehen".split(),
    "fr": "le et que pas avec rivière maison matin gens lumière sous dans rapide entre rue marcher être".split(),
}


def prose(lang: str, words: int, seed: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice(WORDS[lang]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + j, prose(lang, 60, i), lang, 1.0) for i in range(60) for j, lang in enumerate(WORDS)]
    rows += [(1000, None, "en", 1.0), (1001, "", "en", 1.0), (1002, "12 34 !?", "en", 1.0), (1003, prose("fr", 9, 1).upper(), None, 1.0)]
    rows += [(1004, prose("de", 40_000, 2), None, 1.0), (None, prose("en", 50, 3), None, 1.0), rows[0]]
    # margin clashes with a column of the result
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, margin double").repartition(5)


def test_held_out_documents_get_their_language(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert len(found) == 186  # the repeated row has the same id as its twin
    for i, row in found.items():
        assert row["held_out"] == (i is not None and zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
    assert all(found[i]["lang_pred"] == list(WORDS)[i % 3] for i in range(180))
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003, 1004, None)] == ["und", "und", "und", "fr", "de", "en"]


def test_narrow_margins_are_rejected(spark, docs):
    model = language.train(docs)
    other = "".join(random.Random(1).choice("абвгдежзик ") for _ in range(400))  # none of the languages learned
    rows = spark.createDataFrame([(1, other), (2, prose("fr", 80, 9))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify(rows, model).collect()}
    assert found[1]["lang"] == "und" and found[1]["nearest"] in WORDS and found[2]["lang"] == "fr"


def test_a_copied_text_does_not_fill_the_dictionary(spark):
    copies = [(prose("en", 50, 1), "en")] * 500 + [(prose("en", 50, i), "en") for i in range(2, 12)]
    model = language.train(spark.createDataFrame(copies, "text string, lang string"), passages=11)
    assert all(language.letters(prose("en", 50, i)) in model["en"] for i in range(1, 12))


def test_nothing_learned_or_given(docs):
    assert language.train(docs.where("false")) == {}
    assert {r["lang"] for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.identify(docs.where("false"), {}).count() == 0
