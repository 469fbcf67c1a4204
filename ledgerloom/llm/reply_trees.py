"""Format reply trees as training conversations.

A conversation is a tree: a message may have several replies.  Its root-to-leaf
paths are found by self-joins that double in reach: after k joins every
message knows its 2^k-th ancestor, so a thread of a thousand turns takes ten
joins.  The paths of a tree are ranked by the mean score of their messages, and
each chosen one becomes a conversation of its own.

The template marks turns with control strings.  Where a message's own text holds
the beginning of such a string it gets a backslash, which reading takes away again,
so no text can pass for a mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ROLE_BREAK = "<|br|>"  # a line break within a role
ESCAPED = re.compile(r"<\\(\\*)\|")
LEARNED_ROLES = ("assistant",)
READ = "conv_id {id}, branch int, turns array<struct<role: string, text: string>>, learned string, chars long"


def _jumps(replies: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Every message with its way to the root (length, total score), and tables of the ancestors 1, 2, 4, ... above.

    Messages whose ancestors form a circle have no root and are left out.
    """
    known = replies.select("conv_id", F.col("id").alias("parent"), F.lit(True).alias("known"))
    reach = (replies.join(known, ["conv_id", "parent"], "left")
             .select("conv_id", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("length"),
                     "score").checkpoint())
    longest = reach.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    tables, ended, going = [], reach.filter("up is null"), reach.filter("up is not null")
    while not going.isEmpty() and 1 << len(tables) <= longest:
        tables.append(going.select("conv_id", "id", "up"))
        above = ended.unionByName(going).select("conv_id", F.col("id").alias("up"), F.col("up").alias("next"),
                                                F.col("length").alias("more"), F.col("score").alias("extra"))
        reach = (going.join(above, ["conv_id", "up"])
                 .select("conv_id", "id", F.col("next").alias("up"), (F.col("length") + F.col("more")).alias("length"),
                         (F.col("score") + F.col("extra")).alias("score")).checkpoint())
        ended, going = ended.unionByName(reach.filter("up is null")), reach.filter("up is not null")
    return ended.drop("up"), tables


def reply_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every conversation: (conv_id, branch, id, depth).

    ``replies`` has (conv_id, id, parent, score), one row per message.  A message
    whose parent is NULL or absent is a root.  Paths rank by mean score, a NULL
    score counting as 0, and then by the id of their leaf; ``branch`` starts at 1,
    ``depth`` at 1 for the root.
    """
    replies = replies.select("conv_id", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    reach, tables = _jumps(replies)
    inner = replies.filter("parent is not null").select("conv_id", F.col("parent").alias("id"))
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("length")), "id")
    paths = (reach.join(inner, ["conv_id", "id"], "left_anti").withColumn("branch", F.row_number().over(best))
             .filter(F.col("branch") <= branches).select("conv_id", "branch", "id", F.col("length").alias("depth")))
    # From the widest jump to the narrowest, each message on a path adds the one that many turns above it.
    for k in reversed(range(len(tables))):
        here = F.struct("id", "depth")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("depth") - (1 << k)).alias("depth")))
        paths = (paths.join(tables[k], ["conv_id", "id"], "left")
                 .select("conv_id", "branch", F.explode(F.array_compact(F.array(here, there))).alias("message"))
                 .select("conv_id", "branch", "message.*"))
    return paths


def escape(text: str | Column) -> Column:
    """``text`` without the beginning of a control string: ``<|`` becomes ``<\\|``, ``<\\|`` one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_conversations(messages: DataFrame, replies: DataFrame, branches: int = 1,
                         learned_roles: Sequence[str] = LEARNED_ROLES) -> DataFrame:
    """One formatted conversation per chosen path: (conv_id, branch, text, loss).

    ``messages`` has (conv_id, id, role, text) and ``replies`` is as for
    ``reply_paths``.  Rows that share an id are said one after the other, by role and
    text; messages without an id or a row in ``replies`` are left out.  NULL roles and
    texts are empty.  ``loss`` lists the spans of ``text``, in code points, that a
    model learns from: the texts of ``learned_roles``.  Other columns are ignored, and
    empty tables give an empty one.
    """
    said = messages.select("conv_id", "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    head = F.concat(F.lit(START), F.regexp_replace(escape("role"), "\n", ROLE_BREAK), F.lit("\n"))
    body = escape("said")
    order = Window.partitionBy("conv_id", "branch").orderBy("depth", "role", "said")
    turns = (reply_paths(replies, branches).join(said, ["conv_id", "id"])
             .withColumn("turn", F.row_number().over(order))
             .withColumns({"head": head, "body": body, "learned": F.col("role").isin(*learned_roles)})
             .withColumn("turn_text", F.concat("head", "body", F.lit(END + "\n")))
             .withColumn("ahead", F.sum(F.char_length("turn_text")).over(order.rowsBetween(Window.unboundedPreceding, -1))))
    span = F.struct((F.coalesce("ahead", F.lit(0)) + F.char_length("head")).cast("long").alias("start"),
                    F.char_length("body").cast("long").alias("length"))
    whole = turns.groupBy("conv_id", "branch").agg(
        F.array_sort(F.collect_list(F.struct("turn", "turn_text"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("learned"), span))).alias("loss"))
    return whole.select("conv_id", "branch", F.array_join("turns.turn_text", "").alias("text"), "loss")


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        turns, learned = [], []
        for text, loss in zip(batch["text"], batch["loss"]):
            parts = (turn.removeprefix(START).partition("\n") for turn in text.split(END + "\n")[:-1])
            turns.append([{"role": _unescape(role.replace(ROLE_BREAK, "\n")), "text": _unescape(said)} for role, _, said in parts])
            learned.append("".join(_unescape(text[s["start"]:s["start"] + s["length"]]) for s in loss))
        yield pd.DataFrame({"conv_id": batch["conv_id"], "branch": batch["branch"], "turns": turns, "learned": learned,
                            "chars": batch["text"].str.len()})


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: (conv_id, branch, turns, learned, chars).

    ``turns`` holds each role and text as they were before formatting, ``learned`` the
    texts under the loss spans one after the other, ``chars`` the length of the whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "branch", "text", "loss").mapInPandas(_read, READ.format(id=kind))


def threads(conversations: DataFrame) -> DataFrame:
    """Reply table of conversations without branches: each turn answers the one before it."""
    before = Window.partitionBy("conv_id").orderBy("id")
    return (conversations.select("conv_id", "id").distinct()
            .select("conv_id", "id", F.lag("id").over(before).alias("parent"), F.lit(0.0).alias("score")))
