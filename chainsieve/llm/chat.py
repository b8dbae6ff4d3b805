"""Render logged conversations for training, one text per conversation.

Chat services often log a conversation anew after every turn, so the log holds a snapshot
for each of its prefixes. A rolling hash over the turns names every prefix; a conversation
whose whole hash is a proper prefix of another one is a snapshot of it and is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.session import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _numbered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place in the conversation; roles and texts without nulls."""
    clean = turns.select(
        F.col("conv_id"), F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return clean.withColumn("print", F.xxhash64("role", "text"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, first_hash, second_hash)``: one row per prefix of each conversation.

    The hash of a prefix combines hashes of its turns, each made with the turn's place, so a
    running exclusive-or rolls it forward. Two independent hashes make 128 bits.
    """
    marks = _numbered_turns(turns).select(
        "conv_id", "turn", "print", F.xxhash64("text", "role").alias("check")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "print", "check")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.withColumn("place", F.row_number().over(order))
    return placed.select(
        "conv_id", "place", F.bit_xor(F.xxhash64("place", "print")).over(so_far).alias("first_hash"),
        F.bit_xor(F.xxhash64("check", "place")).over(so_far).alias("second_hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns)`` of conversations that are no prefix of another one.

    Of equal conversations the one with the smallest id stays. Rows without a ``conv_id``
    belong to no conversation and are left out; repeated rows count once.
    """
    prefixes = materialize(turn_prefixes(turns.where(F.col("conv_id").isNotNull())), "turn-prefixes")
    key = ["place", "first_hash", "second_hash"]
    lengths = prefixes.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    marked = materialize(prefixes.join(lengths, "conv_id"), "conversation-prefixes")
    whole = marked.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    shorter = marked.where("place < n_turns").select(*key).distinct()
    return whole.join(shorter, key, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"))


def rendered_turn(role: str | Column, text: str | Column) -> Column:
    """One turn between markers. Markers inside the text are broken up by a blank."""
    safe = lambda c: F.replace(F.col(c) if isinstance(c, str) else c, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(OPEN), safe(role), F.lit("\n"), safe(text), F.lit(CLOSE + "\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)`` of every maximal conversation, rendered turn by turn.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored. Turns are
    sorted by number, null numbers first. A null role reads "unknown", a null text is empty.
    Distinct turns that share a number are all kept, in a fixed order. A conversation
    becomes one row, so it must fit in a task.
    """
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    rows = _numbered_turns(turns).withColumn("check", F.xxhash64("text", "role"))
    parts = (rows.join(kept, F.col("conv_id") == F.col("kept_id"))
             .groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set(
                 F.struct("turn", "print", "check", rendered_turn("role", "text").alias("text")))).alias("turns")))
    return parts.select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"))
