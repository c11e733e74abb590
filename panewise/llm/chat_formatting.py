"""Formats reply trees as conversations, one per chosen branch.

Messages point to the message they answer. Self-joins double the distance that
every message can see towards its root, so a tree of depth ``d`` needs about
``log2(d)`` joins; they also add up the scores along the way. Leaves are ranked
by the score of their whole branch, and only the chosen branches are then
expanded, from the longest jumps to the shortest, into their messages.

A formatted turn is ``<turn role="ROLE">TEXT</turn>``, turns end in a newline.
``&``, ``<`` and ``"`` are escaped inside roles and texts, so no text can forge
a control string and the original comes back exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm.common import saved

ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))
TURN_PATTERN = r'<turn role="([^"]*)">([^<]*)</turn>\n'


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def as_replies(turns: DataFrame) -> DataFrame:
    """Reply messages from a table of plain conversations: each turn answers the one before it.

    Turns that share a number follow each other by role and text; turns without one come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "message_id",
                           F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                           "role", "text", F.lit(0.0).alias("score"))


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """Tables (tree_id, message_id, up, score, steps): entry ``k`` looks ``2 ** k`` messages up, null past the root."""
    table = saved(messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score"))
    tables, largest = [table], table.count()
    for _ in range(math.ceil(math.log2(largest + 1)) + 1):
        if tables[-1].filter(F.col("up").isNotNull()).isEmpty():
            break
        # Messages that see past their root are done; only the others are joined again.
        lower = tables[-1]
        upper = lower.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        moved = lower.filter("up IS NOT NULL").join(upper, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"))
        tables.append(saved(moved.union(lower.filter("up IS NULL"))))
    return tables


def branches(messages: DataFrame, per_tree: int) -> DataFrame:
    """The messages of the best ``per_tree`` root-to-leaf paths of each tree.

    ``messages`` needs ``tree_id, message_id, parent_id, role, text, score``.
    Returns ``tree_id, branch`` (from 1, best first), ``above`` (distance from
    the leaf), ``message_id, role, text``. A null score counts as 0, a parent
    that does not exist as none; of rows that repeat an id the smallest is used.
    Rows without a tree or message id, and messages that only answer each other
    in a circle, have no root-to-leaf path and give no rows.
    """
    clean = saved(messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL").groupBy("tree_id", "message_id").agg(
        F.min(F.struct("parent_id", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m")
    ).select("tree_id", "message_id", "m.*"))
    ids = clean.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("exists"))
    known = clean.join(ids, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("exists"), F.col("parent_id")).alias("parent_id"), "score")
    jumps = _jumps(known)
    parents = jumps[0].select("tree_id", F.col("up").alias("message_id")).filter("message_id IS NOT NULL").distinct()
    leaves = jumps[-1].filter("up IS NULL").join(parents, ["tree_id", "message_id"], "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "message_id")
    path = leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= per_tree).select(
        "tree_id", "branch", "message_id", F.lit(0).alias("above"))
    for k in range(len(jumps) - 1, -1, -1):
        up = jumps[k].filter("up IS NOT NULL").select("tree_id", "message_id", "up")
        here = F.struct("message_id", "above")
        higher = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message_id"), (F.col("above") + (1 << k)).alias("above")))
        path = path.join(up, ["tree_id", "message_id"], "left").select(
            "tree_id", "branch", F.explode(F.array_compact(F.array(here, higher))).alias("m")).select("tree_id", "branch", "m.*")
    return path.join(clean.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])


def format_branches(messages: DataFrame, per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """One conversation per chosen branch: ``tree_id, branch, formatted, loss_spans``.

    ``loss_spans`` marks the escaped texts of ``learn_role`` in ``formatted``
    (``start`` from 0 and ``size``, in code points), which a trainer learns from.
    Null roles and texts count as empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit('<turn role="'), escaped(role), F.lit('">'))
    turns = branches(messages, per_tree).select(
        "tree_id", "branch", "above", (role == learn_role).alias("learn"), head.alias("head"), escaped(text).alias("body"))
    turn = F.concat("head", "body", F.lit("</turn>\n"))
    before = Window.partitionBy("tree_id", "branch").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("turn", turn).withColumn("at", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
    rows = placed.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list(F.struct(
        "at", "turn", "learn", (F.col("at") + F.length("head")).alias("start"), F.length("body").alias("size")))).alias("turns"))
    return rows.select(
        "tree_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["size"])).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds to formatted conversations their ``roles`` and ``texts``, and ``learned``, the texts under the loss mask."""
    part = lambda group: F.transform(F.regexp_extract_all("formatted", F.lit(TURN_PATTERN), F.lit(group)), unescaped)
    return formatted.withColumns({
        "roles": part(1), "texts": part(2),
        "learned": F.transform("loss_spans", lambda s: unescaped(
            F.col("formatted").substr((s["start"] + 1).cast("int"), s["size"]))),
    })
