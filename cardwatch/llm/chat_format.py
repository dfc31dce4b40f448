"""Rendering of logged conversations as training text.

A chat log often stores a conversation again after every turn, so that most
stored conversations are beginnings of longer ones.  Each turn gets a hash of
all turns up to it; a conversation whose last hash is an inner hash of another
one is such a beginning and goes.  What remains is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Position, number of turns and rolling prefix hash (``h1``, ``h2``) of
    every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``)."""
    narrow = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("order_hash"), F.sha1(F.to_json(F.struct("role", "text"))).alias("said")
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "order_hash", "said")
    placed = narrow.select("conv_id", F.row_number().over(in_order).alias("n"), "turn", "order_hash", "said")
    # Each turn is hashed with its position, so exclusive-or keeps the order.
    return placed.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64(F.lit(1), "n", "said")).over(in_order).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit(2), "n", "said")).over(in_order).alias("h2"),
        (F.lead("n").over(in_order)).isNull().alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that are neither a beginning
    of another one nor a copy of one with a smaller id."""
    hashes = prefix_hashes(turns)
    key = ["n", "h1", "h2"]
    whole = hashes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = hashes.where("NOT last").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each maximal conversation: ``conv_id``, ``n_turns`` and
    ``text``, its turns in order between turn markers.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; others
    are not read.  Rows repeated as a whole count once.  Rows that share a turn
    number follow each other in a fixed order; a null turn comes first.  A null
    role is rendered as user, a null text as an empty one.  Markers inside a text
    lose their bars, so that no text can end its own turn.  Rows without a
    conversation id can't be put together and are left out.
    """
    said = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = (
        conversations.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce(F.col("role"), F.lit("user")).alias("role"), said.alias("text"))
        .distinct()
    )
    kept = turns.join(maximal_conversations(turns), "conv_id")
    safe = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<$1>")
    block = F.concat(F.lit(TURN_START), "role", F.lit("\n"), safe, F.lit(f"{TURN_END}\n"))
    ordered = F.struct("turn", F.xxhash64("role", "text").alias("order_hash"), block.alias("block"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(ordered)), lambda t: t["block"]), "")
    return kept.groupBy("conv_id", "n_turns").agg(joined.alias("text"))
