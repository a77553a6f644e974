"""Collapse logged snapshots of growing chats and render what remains.

Chat logs often hold a conversation again after every turn.  Each turn gets a
hash of everything up to it; a conversation whose whole hash is the hash of a
longer one's beginning is only a snapshot of that one and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def maximal_conversations(turns: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """Ids of the conversations that no longer one begins with; of equal ones the smallest id.

    Only hashes of turns are shuffled.  Beginnings are made distinct before they are joined, so
    one that very many conversations share weighs no more than any other.
    """
    said = [F.col(f"`{role}`"), F.col(f"`{text}`")]
    # A null differs from an empty text, though hashing skips nulls.
    said = [*said, F.concat(*[c.isNull().cast("string") for c in said])]
    hashed = turns.select(F.col(f"`{id_column}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                          F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b"))
    # Clustered by conversation once, for dropping repeated rows and for both windows.
    once = hashed.repartition("conversation").dropDuplicates()
    whole = Window.partitionBy("conversation")
    so_far = whole.orderBy("turn", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    placed = once.withColumn("place", F.row_number().over(whole.orderBy("turn", "a", "b")))
    prefixes = placed.select(
        "conversation", "place", F.count("*").over(whole).alias("turns"),
        *[F.bit_xor(F.xxhash64(F.lit(part), "place", "a", "b")).over(so_far).alias(part) for part in ("p", "q")])
    key = ["place", "p", "q"]
    ends = prefixes.where("place = turns").groupBy(*key).agg(F.min("conversation").alias("conversation"))
    begins = prefixes.where("place < turns").select(*key).distinct()
    return ends.join(begins, key, "left_anti").select("conversation")


def render_chats(turns: DataFrame, id_column: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", template: str = TURN_TEMPLATE) -> DataFrame:
    """One row per maximal conversation: its id, ``n_turns`` and the rendered ``chat``.

    Turns are in order of their number, then of role and text; repeated rows count once.
    A null text is rendered as an empty one and a null role as ``unknown``.
    Turns without a conversation's id are left out.
    """
    turns = turns.select(id_column, turn, role, text).where(F.col(f"`{id_column}`").isNotNull())
    kept = maximal_conversations(turns, id_column, turn, role, text)
    said = F.struct(F.col(f"`{turn}`").alias("turn"), F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text"))
    whole = (turns.join(kept, F.col(f"`{id_column}`") == F.col("conversation"), "left_semi")
             .groupBy(F.col(f"`{id_column}`").alias(id_column)).agg(F.array_sort(F.collect_set(said)).alias("said")))
    rendered = F.transform("said", lambda t: F.format_string(
        template, F.coalesce(t["role"], F.lit("unknown")), F.coalesce(t["text"], F.lit(""))))
    return whole.select(id_column, F.size("said").alias("n_turns"), F.array_join(rendered, "").alias("chat"))
