"""Format chat messages as training conversations, one per path through a reply tree.

Messages answer other messages, so a conversation is a tree.  Joining the
replies with themselves doubles how far each message sees towards the root:
after *k* rounds it knows its ancestor ``2**k`` replies up and the score of the
path between.  Leaves are ranked by the mean score of their path.  The same
tables, walked from the longest jump to the shortest, then list every message
of the chosen paths exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.llm.tables import stored

LOSS_ROLE = "assistant"
#: A turn is START, its role, CLOSE, its text and END.  Inside roles and texts these strings are escaped.
START, CLOSE, END = "<|turn:", "|>\n", "<|end|>\n"
TURN = r"(?s)<\|turn:((?:[^\\|]|\\.)*+)\|>\n(.*?)<\|end\|>\n"


def escape(text: Column) -> Column:
    r"""Make ``text`` free of control strings: ``\`` becomes ``\\`` and ``|`` after ``<`` becomes ``\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Rows by ``turn`` as messages that each answer the row before, repeated turns included."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
            .withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1),
                          "score": F.length(F.coalesce("text", F.lit(""))).cast("double")}))


def chosen_paths(messages: DataFrame, branches: int) -> DataFrame:
    """``conv_id``, ``leaf``, ``node`` and ``back`` (replies before the leaf) of the best ``branches`` paths.

    An answer to a message that does not exist starts a path of its own.
    Answers that run in a circle have no start and belong to no path.
    """
    known = messages.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    jump = stored(messages.join(known, ["conv_id", "parent"], "left")
                  .select("conv_id", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
                          F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("steps")), "chat-jumps")
    jumps = [jump]
    most = messages.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(jumps) - 1 < most and not jump.where("up IS NOT NULL").isEmpty():
        above = jump.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("steps").alias("further"))
        jump = stored(jump.join(above, ["conv_id", "up"], "left")
                      .select("conv_id", "node", F.col("next").alias("up"),
                              (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                              (F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps")), "chat-jumps")
        jumps.append(jump)
    answered = jumps[0].where("up IS NOT NULL").select("conv_id", F.col("up").alias("node"))
    order = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    leaves = (jump.where("up IS NULL").join(answered, ["conv_id", "node"], "left_anti")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches))
    path = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).alias("back"))
    for k in range(len(jumps) - 1, -1, -1):
        ups = jumps[k].where("up IS NOT NULL").select("conv_id", "node", "up")
        path = stored(path.join(ups, ["conv_id", "node"], "left").select(
            "conv_id", "leaf", F.explode(F.array_compact(F.array(
                F.struct("node", "back"),
                F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("back") + (1 << k)).alias("back")))))).alias("at"))
            .select("conv_id", "leaf", "at.*"), "chat-paths")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``conv_id``, ``leaf``, ``text`` and ``segments``.

    ``messages`` needs ``conv_id``, ``node`` (unique in its conversation, not
    null), ``parent``, ``role``, ``text`` and ``score``.  ``segments`` are the
    parts of ``text`` in order, each with ``loss``, whether a model learns to
    write it: the texts of assistants are, their marks are not.  A null text
    or role counts as empty.  Messages with a null ``conv_id`` are left out.
    """
    messages = messages.where("conv_id IS NOT NULL")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.array(F.struct(F.concat(F.lit(START), escape_role(role), F.lit(CLOSE)).alias("text"), F.lit(False).alias("loss")),
                   F.struct(escape(text).alias("text"), (role == LOSS_ROLE).alias("loss")),
                   F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    parts = (chosen_paths(messages, branches).join(messages.select("conv_id", "node", turn.alias("turn")), ["conv_id", "node"])
             .groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "turn"))).alias("turns")))
    return (parts.select("conv_id", "leaf", F.flatten("turns.turn").alias("segments"))
            .select("conv_id", "leaf", F.array_join("segments.text", "").alias("text"), "segments"))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    roles, texts = (F.regexp_extract_all(text, F.lit(TURN), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text that a model learns to write, as its authors wrote it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
