"""Conversations from reply trees, formatted with a loss mask, in Spark expressions only.

A reply tree is a table of messages that name the message they answer. Its
root-to-leaf paths are found by joining the table of answers with itself, which
doubles the distance a link spans each time: a path of n messages takes log2(n)
joins. The best-scored branches of each tree are then written as one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.tables import written

TURN, END = "<|turn|>", "<|end|>\n"
#: What a model may read as control: anything in <| |> and the marks <s>, </s>, [INST], [/INST].
#: A word joiner behind the first bracket disarms it; joiners already there are kept and one more is added.
_JOINER = "⁠"
_OPENING = r"([<\[])"
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, f"{_OPENING}({_JOINER}*){_CONTROL}", f"$1$2{_JOINER}")


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, f"{_OPENING}{_JOINER}({_JOINER}*){_CONTROL}", "$1$2")


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations: each row of (conv_id, turn, role, text) answers the one before it.

    Rows that repeat a turn follow each other in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    answers = F.when(F.col("message") > 1, F.col("message") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "message", answers.alias("answers"), "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree, leaf, message, position) of the ``keep`` best root-to-leaf paths of every tree.

    ``messages`` holds tree, message, answers and score. A path's score is the
    sum of its messages' scores, null counting as 0; ties go to the smaller
    leaf. A message that answers nothing, an unknown message or a later one
    starts its own path, so no path runs in circles. A null tree is a tree.
    """
    nodes = messages.select(F.struct("tree", "message").alias("node"), F.struct("tree", F.col("answers").alias("message")).alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("node").alias("up")).distinct()
    links = nodes.filter(F.col("up.message") < F.col("node.message")).select("node", "up").dropDuplicates(["node"]).join(known, "up")
    links = written(links.select("node", "up"), "replies")
    leaves = known.withColumnRenamed("up", "node").join(links.select(F.col("up").alias("node")), "node", "left_anti")
    paths = written(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps")), "paths")
    span = 1
    while links.limit(1).count():
        further = paths.join(links, "node").select("leaf", F.col("up").alias("node"), (F.col("steps") + span).alias("steps"))
        paths = paths.union(written(further, "paths"))
        onward = links.select(F.col("node").alias("up"), F.col("up").alias("far"))
        links = written(links.join(onward, "up").select("node", F.col("far").alias("up")), "replies")
        span *= 2
    scores = nodes.groupBy("node").agg(F.sum("score").alias("score"))
    ranked = paths.join(scores, "node").groupBy("leaf").agg(F.sum("score").alias("score"), F.max("steps").alias("length"))
    order = Window.partitionBy("leaf.tree").orderBy(F.desc("score"), "leaf.message")
    best = ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)
    chosen = paths.join(best.select("leaf", "length"), "leaf")
    return chosen.select("leaf.tree", F.col("leaf.message").alias("leaf"), "node.message", (F.col("length") - F.col("steps")).alias("position"))


def format_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """(tree, leaf, formatted, loss_spans): one text per chosen branch.

    loss_spans lists (start, size) in bytes of the formatted text's UTF-8, one
    span for each assistant text. Null roles and texts count as empty.
    """
    branches = best_branches(messages, keep)
    key = lambda rows: F.struct(rows["tree"], rows["message"])
    turns = branches.join(messages, key(branches) == key(messages)).select(branches["tree"], "leaf", "position", "role", "text")
    role = F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", " ")
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    pieces = turns.select("tree", "leaf", "position", "role", head.alias("head"), text.alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("tree", "leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)) + F.octet_length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.octet_length("body").alias("size")))
    placed = pieces.select("tree", "leaf", "position", "piece", span.alias("span"))
    grouped = placed.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(F.struct("position", "piece", "span"))).alias("turns"))
    return grouped.select(
        "tree", "leaf", F.array_join("turns.piece", "").alias("formatted"), F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text holds."""
    pieces = F.split(formatted, F.lit(END.replace("|", r"\|")))
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)
    role = lambda p: F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), "\n", 1)
    text = lambda p: F.substr(p, F.instr(p, "\n") + 1)
    return F.transform(pieces, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(text(p)).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    part = lambda s: F.substring(formatted.cast("binary"), s["start"] + 1, s["size"]).cast("string")
    return F.array_join(F.transform(spans, lambda s: unescaped(part(s))), "")
