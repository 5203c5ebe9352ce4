"""Format reply trees as training conversations, and read the formatted text back.

A reply tree holds messages that answer other messages.  Every path from a root
to a leaf is one possible conversation.  Paths are enumerated by self-joins that
double the distance covered each time, so a thread of a thousand replies needs
ten joins.  Branches are ranked by the score of their messages and the best ones
formatted.  Only DataFrame functions are used.

The template is ``<|turn|>role<|says|>text<|end|>`` per message.  In roles and texts a
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can contain a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.common import checkpointed

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame) -> DataFrame:
    """Root-to-leaf paths: one row per path and message on it.

    ``messages`` holds ``tree_id``, ``node_id`` (unique in its tree) and
    ``parent_id`` (null for a root).  A message whose parent is missing is a
    root.  Messages that answer each other in a circle have no leaf and are left
    out, as are those without a tree or an id.  A repeated row counts once here; of
    several parents the smallest counts.  Returns ``tree_id``, ``leaf_id``, ``node_id`` and ``up``, the steps
    from the leaf.
    """
    nodes = messages.groupBy("tree_id", "node_id").agg(F.min("parent_id").alias("parent_id"))
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    # hop k leads 2**k messages up
    hop = nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "node_id", F.col("parent_id").alias("above"))
    parents = hop.select("tree_id", F.col("above").alias("node_id")).distinct()
    paths = nodes.join(parents, ["tree_id", "node_id"], "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("up")
    )
    hops = []
    hop = checkpointed(hop)
    most = nodes.count()
    while (1 << len(hops)) <= most and not hop.isEmpty():
        hops.append(hop)
        further = hop.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("next"))
        hop = checkpointed(
            hop.join(further, ["tree_id", "above"]).select("tree_id", "node_id", F.col("next").alias("above"))
        )
    # from the longest hop down, each message found so far leads to one further up
    for k in reversed(range(len(hops))):
        higher = paths.join(hops[k], ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("up") + (1 << k)).alias("up")
        )
        paths = checkpointed(paths.union(higher))
    return paths


def format_trees(messages: DataFrame, best: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The ``best`` branches of each reply tree, each formatted as one conversation.

    ``messages`` holds ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``.  Null roles and texts count as empty, null scores as 0.  A
    branch's score is the mean over its messages; ties go to the longer branch,
    then to the smaller leaf.  Returns per conversation ``tree_id``, ``leaf_id``,
    ``place`` (1: best), ``n_turns``, ``formatted`` and ``loss_spans``, the start
    and length in code points of each text of ``learn_role``, the part to learn
    from.  Repeated rows of a node repeat its turn.  A conversation is one row,
    so its messages meet in one task.  An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(TURN), escaped(role), F.lit(SAYS)), escaped(text)
    said = messages.select(
        "tree_id",
        "node_id",
        F.concat(head, body, F.lit(END)).alias("turn"),
        (role == learn_role).alias("learn"),
        F.char_length(head).alias("head"),
        F.char_length(body).alias("length"),
    )
    slim = checkpointed(messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    paths = branches(slim)
    scored = (
        paths.join(slim.drop("parent_id"), ["tree_id", "node_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns"))
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("n_turns"), "leaf_id")
    chosen = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    turns = paths.join(chosen, ["tree_id", "leaf_id"]).join(said, ["tree_id", "node_id"])
    so_far = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("up"))
    turns = turns.withColumn("start", F.sum(F.char_length("turn")).over(so_far) - F.char_length("turn") + F.col("head"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "learn", "start", "length")))
    joined = turns.groupBy("tree_id", "leaf_id", "place", "n_turns").agg(ordered.alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"]))
    return joined.select(
        "tree_id",
        "leaf_id",
        "place",
        "n_turns",
        F.array_join(F.col("turns")["turn"], "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: an array of (role, text), unescaped."""
    # the part after the last end mark is empty
    turns = F.split(formatted, r"\Q" + END + r"\E", -1)
    turns = F.slice(turns, 1, F.greatest(F.size(turns) - 1, F.lit(0)))

    def turn(raw: Column) -> Column:
        parts = F.split(F.substring(raw, len(TURN) + 1, 2**31 - 1), r"\Q" + SAYS + r"\E", 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(parts[1]).alias("text"))

    return F.transform(turns, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    texts = F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"])))
    return F.array_join(texts, "")
