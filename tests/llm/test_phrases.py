"""Phrase mining against a plain count of every phrase; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from marginlens.llm import phrases, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least=30, most=2000, longest=4):
    """Every phrase counted and compared with every longer one."""
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for i in range(len(own)):
                for size in range(1, longest + 1):
                    if i + size <= len(own):
                        found[lang or "und"][tuple(own[i : i + size])] += 1
    result = []
    for lang, count in found.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        parts = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        dropped = {p for p, a in parts if 100 * a >= 80 * count[p]}
        ranked = []
        for p, a in often.items():
            if p not in dropped:
                score, cut = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def made_rows(seed: int = 1) -> list[tuple[str | None, str | None]]:
    pick = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "York", "city", "é", "É", "漢字", "x\xa0y", "a-b", "\x1c", *(f"w{i}" for i in range(30))]
    marks = [*[" "] * 40, "  ", "\t", ". ", ", ", "\n", "\x0b", "!?", " : "]
    texts = []
    for i in range(600):
        words = [pick.choice(vocabulary[: 4 + i % 9]) for _ in range(pick.randint(0, 80))]
        if i % 3 == 0:
            words += ["grand", "old", "stone", "bridge"]  # always together, so its parts drop out
        texts.append(("".join(w + pick.choice(marks) for w in words), ["en", "de", None, "und"][i % 4]))
    return [*texts, (None, "en"), ("", "fr"), (" . ", "fr"), texts[5], ("ab " * 40_000, "en")]


def test_query_matches_a_plain_count(spark, tmp_path):
    rows = made_rows()
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, count int")
    docs.repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.collocations(spark, str(tmp_path))
    assert found.columns == COLUMNS
    got = sorted(tuple(r) for r in found.collect())
    assert got == plain(rows) and len(got) > 100 and "grand old stone bridge" in {r[2] for r in got}


def test_other_limits(spark):
    rows = made_rows(2)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = phrases.collocations(docs, least=3, longest=3, most=25, subsumed_pct=80)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 3, 25, 3)


def test_stripes_sent_in_several_goes_hold_the_same_counts():
    one, two = phrases.Counter(1, None), phrases.Counter(1, None)
    texts = [text.encode() for text, _ in made_rows(3) if text]
    totals = []
    for counter, step in ((one, len(texts)), (two, 7)):
        total = Counter()
        for i in range(0, len(texts), step):
            for text in texts[i : i + step]:
                counter.add("en", text)
            for stripe in [r for b in counter.stripes() for r in b.to_pylist()]:
                for word, count in zip(stripe["next"].split(" "), stripe["count"].split(" "), strict=True):
                    total[stripe["prefix"], word] += int(count)
        totals.append(total)
    assert totals[0] == totals[1]


def test_no_texts(spark):
    docs = spark.createDataFrame([(None, "en"), ("", None)], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.where("false")).count() == 0
