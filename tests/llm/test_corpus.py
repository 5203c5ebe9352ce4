"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginlens.llm import chat, extraction, fingerprints, mixing, packing, personal, sharding, similarity, toxicity, vectors
from marginlens.llm.common import checkpointed, components, key_filter
from marginlens.llm.queries import tokenizer_file

DOCS = "doc_id long, text string, source string, size int, shard int"  # the last two clash with result columns
LONG = " ".join(f"word{i % 977}x{i}" for i in range(6000))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n ", "one", LONG, LONG, LONG + " end", "a b c d e f g", "é ñ 漢字 <|turn|> \\", "x" * 5000]
    rows = [(i, t, ["web", None, "book"][i % 3], 1, 1) for i, t in enumerate(texts)]
    rows += [rows[4], (None, "no id", "web", 1, 1)]  # a repeated row and a missing id
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack(docs, tokenizer_file(), size=256).toPandas()
    by_doc = {}
    for p in pieces.sort_values("start").itertuples():
        if p.doc_id in (0, 4, 8, 9) and p.start == len(by_doc.get(p.doc_id, b"")) // 4:
            by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + p.ids
    for r in docs.where("doc_id in (0, 4, 8, 9)").collect():
        want = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(by_doc[r["doc_id"]], dtype="<u4").tolist() == want
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        ends = own["offset"] + own["ids"].str.len() // 4
        assert own["offset"].tolist() == [0, *ends.tolist()[:-1]] and ends.iloc[-1] <= 256


def test_packing_reads_special_tokens_as_one_id(spark):
    from tokenizers import Tokenizer

    texts = ["one<|endoftext|> two <|endoftext|><|endoftext|>\n", "<|endoftext|>", "<|endoftext |>"]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file())
    found = {p["doc_id"]: np.frombuffer(p["ids"], dtype="<u4").tolist() for p in pieces.collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_sum_of_squares_chooses_the_smallest_growth():
    state = packing.SumOfSquares(10)
    for length in (3, 3, 6):
        assert state.add((0, 0, np.zeros(length), length)) == []
    # the second 3 joined the first, so two windows stand at 6: 4 fills one of them, 5 fits in neither
    assert state.level.nonzero()[0].tolist() == [6] and state.level[6] == 2
    assert state.choose(4) == 6
    assert state.choose(5) == 0


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    rows = sharding.shard_by_size(docs, shards=3).toPandas()
    assert len(rows) == docs.count()
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.least_loaded([(7, 1), (5, 2), (4, 3), (3, 4)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_mix_targets_and_copies(spark):
    sizes = {"a": 1000, "b": 1000, None: 10}
    targets = mixing.targets(sizes, (5, 2, 1), 3)
    assert targets[None] == 30 and math.isclose(sum(targets.values()), 2010)
    assert math.isclose(targets["a"] / targets["b"], 2.5)
    rows = [(i, " ".join(["w"] * (1 + i % 20)), "ab"[i % 2]) for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(frame).toPandas()
    for _, own in mixed.groupby("source"):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 20
        assert own["copies"].max() <= 3
    again = mixing.mix(frame).toPandas()
    assert mixed.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())


def jaccard_classes(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(width, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {row[0]: rows[label[i]][0] for i, row in enumerate(rows)}


def test_similarity_join_equals_brute_force(spark):
    random = np.random.default_rng(1)
    rows = []
    for group in range(12):
        words = [f"g{group}w{i}" for i in random.integers(0, 400, 120)]
        for _ in range(5):
            changed = list(words)
            for at in random.integers(0, 120, random.integers(0, 9)):
                changed[at] = "changed"
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows) + i, t) for i, t in enumerate([None, "", "one two", "One TWO", LONG, LONG + " tail"])]
    found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert dict(zip(found["doc_id"], found["component_id"], strict=True)) == jaccard_classes(rows, 5, 80)


def test_large_class_in_blocks_equals_brute_force(spark):
    # chains of small edits: the ends of a chain are far apart, and some neighbours lie just outside the limit
    random = np.random.default_rng(2)
    words, rows = [f"w{i}" for i in range(150)], []
    for i in range(90):
        for at in random.integers(0, 150, 5 if i % 45 == 0 else 2):
            words[at] = f"new{i}at{at}"
        rows.append((i, " ".join(words)))
    want = jaccard_classes(rows, 5, 80)
    assert max(list(want.values()).count(c) for c in set(want.values())) > 32
    found = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=40).toPandas()
    assert dict(zip(found["doc_id"], found["component_id"], strict=True)) == want


def test_one_of_each_class_is_kept(docs):
    kept = similarity.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 1, 2, 3, 4, 7, 8, 9]


def test_texts_stay_in_place_while_copies_are_dropped(spark, tmp_path, monkeypatch):
    """With too many copies for a broadcast, rows that stay are still read from their file and not shuffled."""
    texts = [" ".join(f"t{i % 40}w{w}" for w in range(30)) for i in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(similarity, "small", checkpointed)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = similarity.keep_one(spark.read.parquet(f"{tmp_path}/docs"))
        found = kept.select("doc_id", (F.input_file_name() != "").alias("in_place")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["doc_id"] for r in found) == list(range(40))
    assert all(r["in_place"] for r in found)


def test_key_filter_misses_no_key(spark):
    keys = spark.range(0, 300_000, 3)
    held = key_filter(keys)
    passed = spark.range(300_000).where(held(F.col("id")))
    assert passed.where("id % 3 = 0").count() == 100_000
    assert passed.count() < 102_000


def test_key_filter_takes_room_by_its_keys(spark, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(value.nbytes) or broadcast(self, value))
    held = key_filter(spark.range(100))
    assert spark.range(100).where(held(F.col("id"))).count() == 100
    assert sent and max(sent) <= 1 << 13


def test_components_of_a_chain(spark):
    edges = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    found = components(edges.union(spark.createDataFrame([(101, 100)], "a long, b long"))).toPandas()
    assert found.groupby("component")["node"].count().to_dict() == {0: 60, 100: 2}


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(40, 8))
    data = np.vstack([base, base[:20] + random.normal(scale=0.15, size=(20, 8)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    want = ((unit @ unit.T) >= 0.95).sum(axis=1) - 1
    for block in (4096, 7):
        found = vectors.near_vectors(frame, block=block).toPandas().set_index("vec_id")["n_links"].sort_index()
        assert found.loc[: len(data) - 1].tolist() == want.tolist()
        assert found.loc[900:].sum() == 0
    assert vectors.near_vectors(frame.where("false")).count() == 0


def test_vectors_are_sent_once_however_many_blocks_meet(spark, monkeypatch):
    plans = {}

    def noted(frame):
        plans[tuple(frame.columns)] = frame._jdf.queryExecution().executedPlan().toString()
        return checkpointed(frame)

    monkeypatch.setattr(vectors, "checkpointed", noted)
    data = np.random.default_rng(3).normal(size=(60, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    assert vectors.near_vectors(frame, block=7).count() == 60
    assert "Exchange" not in plans["a", "b", "links"]


def test_personal_data_spans_and_redaction(spark):
    texts = [
        "mail a.b@c.de_x@y.org now",
        "ip 1.2.3.4 and 300.1.1.1 and 001.002.003.255",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "call +1 (017) 555-7713 é 漢 +12",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find(frame)
    keyed = frame.select("*", *personal.text_key(F.col("text"))).join(found, ["key", "key2"], "left")
    rows = {r["doc_id"]: r for r in keyed.select("*", personal.redacted(F.col("text"), F.col("cuts")).alias("safe")).collect()}
    exact = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in r["spans"] or [] if s["exact"]] for i, r in rows.items()}
    assert exact[0] == [("email", "a.b@c.de"), ("email", "_x@y.org")]
    assert exact[1] == [("ip", "1.2.3.4"), ("ip", "001.002.003.255")]
    assert exact[2] == [("card", "4111 1111 1111 1111")]
    assert exact[3] == [("phone", "+1 (017) 555-7713")] and exact[4] == []
    assert rows[3]["safe"].startswith("call <phone> é 漢")


def test_personal_data_in_other_forms_is_found_however_common(spark):
    # names and numbers are made up
    texts = [f"you can reach us under (555) 01{i % 10}-44{i % 90 + 10} all day" for i in range(300)]
    texts += [f"write to jo.doe{i} (at) example (dot) org. Then wait" for i in range(300)]
    texts += [f"built on 2024-05-{i % 20 + 10} as part {7000000 + i} of 1.250.000" for i in range(300)]
    texts += ["call +1 (555) 010-4477 or mail jo@example.org"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keyed = frame.select("*", *personal.text_key(F.col("text"))).join(personal.find(frame), ["key", "key2"], "left")
    safe = {r[0]: r[1] for r in keyed.select("doc_id", personal.redacted(F.col("text"), F.col("cuts"))).collect()}
    assert {safe[i] for i in range(300)} == {"you can reach us under <number> all day"}
    assert {safe[i] for i in range(300, 600)} == {"write to <address>. Then wait"}
    assert all((safe[i] or texts[i]) == texts[i] for i in range(600, 900))
    assert safe[900] == "call <phone> or mail <email>"


def test_personal_data_learns_from_every_find(spark):
    # numbers are made up
    found = spark.range(21000).selectExpr(
        "id AS key", "id AS key2", "IF(id % 2 = 0, 'phone', 'number') AS kind", "0 AS start", "16 AS end",
        "IF(id % 2 = 0, concat('+1 555 010 ', id + 10000), '2024-05-31') AS found", "'at ' AS before", "' ' AS after",
        "id % 2 = 0 AS exact", "false AS covers",
    )
    written = personal.examples(found.where("false")).count()
    by_label = {r["label"]: r["count"] for r in personal.examples(found).groupBy("label").count().collect()}
    assert by_label[0.0] > 10500 and by_label[1.0] >= 10500 * 5 and written < 10500


def test_fingerprints_keep_anchors_of_shared_passages(spark, docs):
    text = " ".join(f"t{i * 7919 % 1000}" for i in range(300))
    frame = spark.createDataFrame([(text, "new words here " + text), (text, text), ("", None)], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    near = [r[0] for r in frame.select(fingerprints.likeness(a, b)).collect()]
    assert near[0] > 0.9 and near[1:] == [1.0, 1.0]
    assert docs.select(fingerprints.anchors(F.col("text"))).count() == docs.count()


def test_fingerprints_show_a_short_passage_of_long_texts(spark):
    a, b = ([f"{name}{i}" for i in range(20000)] for name in "ab")
    b[15000:15050] = a[3000:3050]
    frame = spark.createDataFrame([(" ".join(a), " ".join(b), " ".join(a[10000:] + a[:10000]))], "a string, b string, c string")
    a, b, c = (fingerprints.fingerprint(F.col(name)) for name in "abc")
    row = frame.select(a.alias("a"), b.alias("b"), fingerprints.likeness(a, b).alias("near"), fingerprints.likeness(a, c).alias("moved")).first()
    places = {x["anchor"]: x["at"] for x in row["a"]}
    shared = [(places[x["anchor"]], x["at"]) for x in row["b"] if x["anchor"] in places]
    assert len(shared) > 10 and all(y - x == 12000 and 3000 <= x < 3050 for x, y in shared)
    assert row["near"] == 2 * len(shared) / (len(row["a"]) + len(row["b"]))
    assert 0.99 < row["moved"] < 1


def test_chat_round_trip_and_best_branch(spark):
    rows = [
        (1, 1, None, "user", "<|end|> \\<|says|>", 1.0),
        (1, 2, 1, "assistant", "worse", 0.0),
        (1, 3, 1, "assistant", "better \\", 3.0),
        (1, 4, 3, "user", None, 1.0),
        (2, 1, None, None, "alone", None),
    ]
    frame = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    assert chat.branches(frame).groupBy("tree_id", "leaf_id").count().count() == 3
    done = chat.format_trees(frame)
    read = done.select(
        "tree_id", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")
    )
    found = {r["tree_id"]: (([tuple(t) for t in r["turns"]]), r["learned"]) for r in read.collect()}
    assert found[1] == ([("user", "<|end|> \\<|says|>"), ("assistant", "better \\"), ("user", "")], "better \\")
    assert found[2] == ([("", "alone")], "")


PAGE = """<html><body class="with-sidebar"><nav><a href=/>Home</a></nav><div class="cookie-notice">We use them</div>
<div class="post-{n} entry"><h1>Title &amp; more</h1><p>First <b>bold</b> text that is long enough.<p>Second<br>line.
<form><input>Search</form><script>"<p>no</p>"</script></div><div class="comments"><p>{long}</p></div></body>"""


def test_extraction_follows_the_host(spark):
    pages = [(i, f"https://a.example/{i}", PAGE.replace("{n}", str(i)).replace("{long}", "reader " * 50)) for i in range(4)]
    pages += [(8, None, None), (9, "https://b.example", "plain")]
    found = {r[0]: r[2] for r in extraction.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == "Title & more\n\nFirst bold text that is long enough.\n\nSecond line."
    assert found[8] == "" and found[9] == "plain"


def test_pages_follow_their_template_on_a_host_with_many(spark):
    # made-up pages: 30 templates with three pages each, and one page of the last whose reader list is longer
    page = "<body><div class='t{}'><p>Text of the page.</p></div><div class='readers'><p>{}</p></div></body>"
    names = [a + b for a in "abcdef" for b in "vwxyz"]
    rows = [(i, None, page.format(name, "few")) for i, name in enumerate(names * 3)]
    rows += [(100 + i, None, page.format(name, "reader " * 50)) for i, name in enumerate(names[-1:])]
    found = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 91 and {r["text"] for r in found} == {"Text of the page."}


def test_deeply_nested_pages_keep_their_text_and_lose_their_menus():
    # a made-up broken page: hundreds of containers inside the article, with a menu below them
    deep = "<div>" * 500 + "<p>Deep text.</p><nav>Menu</nav>" + "</div>" * 500
    page = f"<body><div class='entry'><p>Start of the article.</p>{deep}<p>End of the article.</p></div><p>Other</p></body>"
    assert extraction.main_text(page, None) == "Start of the article.\n\nDeep text.\n\nEnd of the article."


def test_toxicity_learns_pairs_that_no_single_word_decides():
    random = np.random.default_rng(3)
    docs, labels = [], []
    for _ in range(3000):
        insult, group = random.integers(0, 2, 2)
        docs.append(np.unique([*random.integers(10, 200, 5), *([1] if insult else []), *([2] if group else [])]))
        labels.append(int(insult and group))
    model = toxicity.fit(docs[:2000], np.array(labels[:2000]), np.mean(labels), 256)
    rows = [(r := model.slot[d])[r >= 0] for d in docs[2000:]]
    assert ((model.score(rows) >= 0.5) == np.array(labels[2000:])).mean() > 0.98


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = toxicity.score(texts, toxicity.train(texts, labels.where("doc_id % 5 > 0"))).join(labels, "doc_id").where("doc_id % 5 = 0")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables(nothing):
    for result in (
        packing.pack(nothing, tokenizer_file()),
        sharding.shard_by_size(nothing),
        mixing.mix(nothing),
        similarity.near_duplicates(nothing),
        personal.find(nothing),
    ):
        assert result.count() == 0


def test_patterns_equal_plain_ones():
    text = "a@b.c_d@e.f x.y@z 1.2.3.4.5.6.7.8 "
    assert re.findall(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text) == re.findall(personal.IP, text)


def test_a_source_at_its_cap_is_taken_three_times(spark):
    rows = [(i, "w " * 50, "big") for i in range(40)] + [(100, "a b c", "rare"), (101, None, "silent")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas().set_index("doc_id")
    assert mixed.loc[100, "copies"] == 3 and mixed.loc[100, "target"] == 9
    assert mixed.loc[101, "copies"] == 1
