"""Preference pairs for chat training: a shared prompt and two masked completions.

The turns that a chosen and a rejected conversation have in common from the
start are rendered once as the prompt. What follows on either side becomes a
completion whose assistant turns alone are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_A_ROW = 64


def rendered(turn: Column) -> Column:
    """One turn in the ChatML layout; a null role or text is empty."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables (``conv_id``, ``turn``, ``role``, ``text``) by id.

    Returns ``conv_id``, ``part``, ``n_prompt_turns``, ``prompt``, and the
    completions ``chosen`` and ``rejected`` as arrays of ``(text, trained)`` in
    turn order. Up to 64 turns make a row, so most pairs are one row (part 0)
    and a conversation of any length is never gathered whole; the parts of a
    pair continue each other.

    Equal conversations give a prompt and empty completions; one that is
    missing on a side has an empty completion there. A turn given more than
    once counts once, by the smallest role and text. Rows without an id or a
    turn number belong to no conversation and are left out.
    """

    def side(turns: DataFrame, name: str) -> DataFrame:
        placed = turns.where("conv_id is not null and turn is not null")
        return placed.groupBy("conv_id", "turn").agg(F.min(F.struct("role", "text")).alias(name))

    turns = side(chosen, "c").join(side(rejected, "r"), ["conv_id", "turn"], "full")
    differs = ~F.col("c").eqNullSafe(F.col("r"))
    splits = turns.groupBy("conv_id").agg(
        F.min(F.when(differs, F.col("turn"))).alias("split"),
    )
    placed = turns.join(splits, "conv_id").withColumn(
        "shared", F.col("split").isNull() | (F.col("turn") < F.col("split"))
    )

    def completion(side: str) -> Column:
        own = F.filter("turns", lambda t: ~t["shared"] & t[side].isNotNull())
        return F.transform(
            own,
            lambda t: F.struct(
                rendered(t[side]).alias("text"),
                F.coalesce(t[side]["role"] == "assistant", F.lit(False)).alias("trained"),
            ),
        ).alias({"c": "chosen", "r": "rejected"}[side])

    parts = placed.groupBy("conv_id", F.floor(F.col("turn") / TURNS_A_ROW).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "shared", "c", "r"))).alias("turns")
    )
    prompt = F.filter("turns", lambda t: t["shared"])
    return parts.select(
        "conv_id",
        "part",
        F.size(prompt).alias("n_prompt_turns"),
        F.array_join(F.transform(prompt, lambda t: rendered(t["c"])), "").alias("prompt"),
        completion("c"),
        completion("r"),
    )
