"""Conversations rebuilt from the passages that messages quote.

Lines that begin with ``>`` are quoted, and each further ``>`` is one level deeper.  A quoted line
is matched by the hash of its normalised text with the latest earlier message of the
conversation that wrote it itself.  The message replies to the latest one it
quotes at the shallowest level that has an original.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation whose replies are followed at once.
BLOCK_TURNS = 128

_MARKS = r"^\s*((?:>\s?)*)"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def passage_key(line: Column) -> Column:
    """Hash of a line without its marks, with white space and case levelled."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " "))))


def _passages() -> Column:
    """Quote level and key of the text's lines that say something."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(F.regexp_replace(x, _MARKS, "")) != "")
    return F.array_distinct(F.transform(lines, lambda x: F.struct(quote_level(x).alias("level"), passage_key(x).alias("passage"))))


def _replies(messages: DataFrame) -> DataFrame:
    """Every (conv_id, turn) with reply_to, the turn of the message that it answers."""
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    replies = (messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.inline(_passages()))
               .withColumn("reply_to", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
               .where("level > 0 and reply_to is not null")
               .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "reply_to")).reply_to.alias("reply_to")))
    return (messages.select("conv_id", "turn", F.lit(None).cast("long").alias("reply_to")).unionByName(replies)
            .where("conv_id is not null and turn is not null")
            .groupBy("conv_id", "turn").agg(F.max("reply_to").alias("reply_to")))


def _threads(turns: DataFrame) -> DataFrame:
    """Each (conv_id, turn, reply_to) with the turn that its thread begins with and the
    number of replies in between.

    Replies are followed within blocks of turns first, which settles most conversations.  Those
    that lead out of a block are then followed by joins, twice as far each time.
    """
    def follow(done: Column, m: Column) -> Column:
        above = F.get(F.filter(done, lambda d: d.turn == m.reply_to), F.lit(0))
        depth = F.when(m.reply_to.isNull(), 0).otherwise(F.coalesce(above.depth, F.lit(0)) + 1)
        return F.concat(done, F.array(F.struct(m.turn.alias("turn"), m.reply_to.alias("reply_to"),
                                               F.coalesce(above.thread, m.reply_to, m.turn).alias("thread"),
                                               depth.cast("long").alias("depth"))))

    block = F.floor(F.col("turn") / BLOCK_TURNS)
    nothing = F.array().cast("array<struct<turn: bigint, reply_to: bigint, thread: bigint, depth: bigint>>")
    known = (turns.groupBy("conv_id", block.alias("block"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "reply_to"))).alias("turns"))
             .select("conv_id", "block", F.inline(F.aggregate("turns", nothing, follow)))
             .withColumn("open", F.floor(F.col("thread") / BLOCK_TURNS) != F.col("block")).drop("block").checkpoint())
    while not known.where("open").isEmpty():
        above = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"),
                             F.col("depth").alias("more"), F.col("open").alias("still"))
        moved = (known.where("open").join(above, ["conv_id", "thread"])
                 .select("conv_id", "turn", "reply_to", F.col("next").alias("thread"),
                         (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open")))
        known = known.where("not open").unionByName(moved).checkpoint()
    return known.drop("open")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Messages (conv_id, turn, role, text) as threads of replies, without quotations.

    Returns conv_id, thread (the turn that the thread begins with), depth (replies since
    then), turn, reply_to, role, text (its own lines) and chat (the text under its role's mark).
    Ordered by conv_id, thread and turn, each message follows the one that it answers.

    A message that quotes nothing known begins a thread.  Rows that are alike in all four columns
    count once; messages that share a turn are in one thread.  Without a conv_id or turn a
    message stands alone, with thread and depth null.  A null role is ``user``.
    Other columns are ignored.
    """
    messages = messages.select("conv_id", F.col("turn").cast("long"), "role", "text").distinct()
    own = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: quote_level(x) == 0), "\n")
    role = F.coalesce("role", F.lit("user"))
    return (messages.join(_threads(_replies(messages)), ["conv_id", "turn"], "left")
            .select("conv_id", "thread", "depth", "turn", "reply_to", role.alias("role"), F.trim(own).alias("text"))
            .withColumn("chat", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text")))
