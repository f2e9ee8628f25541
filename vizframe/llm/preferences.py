"""Preference pairs for training: one prompt and two masked completions.

A chosen and a rejected conversation mostly begin with the same turns.  The
longest common run of turns is rendered once, as the prompt; what follows in
each is its completion.  Only what the assistant says counts for the loss, so
each completion comes with the spans of those characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
SPANS = "array<struct<start: int, end: int>>"


def heading(turn: Column) -> Column:
    """What stands before a turn's text."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(heading(t), body(t))), "")


def assistant_spans(turns: Column) -> Column:
    """Start and end (exclusive) of the assistant's words, line end included, in the rendered turns."""

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(heading(turn))
        end = begin + F.length(body(turn))
        said = F.array_append(state["said"], F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == ASSISTANT, said).otherwise(state["said"]).alias("said"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("said"))
    return F.aggregate(turns, start, step, lambda state: state["said"])


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations have in common from the beginning: same role and same text."""
    same = F.zip_with(chosen, rejected, lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                      & a["turn"].isNotNull() & b["turn"].isNotNull())
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair conversations (conv_id, turn, role, text) that share a conv_id in both tables.

    Returns conv_id, prompt_turns, prompt, chosen, rejected, chosen_spans and
    rejected_spans.  Conversations that are equal have only a prompt, and one
    that is in one table only has no prompt and an empty other completion.
    Turns without a number come first in a conversation; repeated turns stay,
    in the order of their roles and texts.  Each turn without a conv_id
    is a conversation of its own.  Other columns are ignored.
    """
    turns = [t.select("conv_id", F.lit(side).alias("side"), F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), F.col("role"), F.col("text")).alias("said"))
        for side, t in enumerate((chosen, rejected))]
    every = turns[0].unionByName(turns[1])
    own = [F.when(F.col("side") == side, F.col("said")) for side in (0, 1)]
    gathered = every.where("conv_id is not null").groupBy("conv_id").agg(
        *[F.array_sort(F.collect_list(said)).alias(name) for said, name in zip(own, ("chosen", "rejected"))])
    # There can be any number of turns without a conv_id, so they are never gathered.
    single = every.where("conv_id is null").select(
        "conv_id", *[F.array_compact(F.array(said)).alias(name) for said, name in zip(own, ("chosen", "rejected"))])
    pairs = gathered.unionByName(single)
    cut = pairs.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = [F.slice(name, F.col("prompt_turns") + 1, F.size(name)).alias(name) for name in ("chosen", "rejected")]
    return cut.select("conv_id", "prompt_turns", rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
                      *rest).select(
        "conv_id", "prompt_turns", "prompt", rendered(F.col("chosen")).alias("chosen"),
        rendered(F.col("rejected")).alias("rejected"), assistant_spans(F.col("chosen")).alias("chosen_spans"),
        assistant_spans(F.col("rejected")).alias("rejected_spans"))
