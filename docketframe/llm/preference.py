"""Preference data: a shared prompt and two completions from paired conversations.

The turns that the chosen and the rejected conversation have in common from the start
are rendered once as the prompt. What follows is rendered for each side, with the spans
that training should learn from: the assistant's texts and their closing marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SPANS = "array<struct<start:int,end:int>>"


def render_turn(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE + "\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id`` with ``prompt``, ``common_turns``, and text and spans of both sides.

    ``turns`` holds ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and
    ``text``; other columns are ignored, as are rows of another side. Turns go by number,
    ties by role and text; repeated rows count once. A null role or text is empty. Marks
    inside a text are broken up by a space. Equal conversations leave two empty
    completions; a missing side leaves an empty prompt and completion. Spans count code
    points of the completion, end exclusive.
    """
    clean = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_(?:start|end)\|>)", "< |$1")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), clean.alias("text"))
    sides = [
        F.array_sort(F.collect_set(F.when(F.col("side") == side, turn))).alias(side) for side in ("chosen", "rejected")
    ]
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(*sides)
    same = F.zip_with(
        "chosen",
        "rejected",
        lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    first_other = F.array_position(same, False)
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen")).cast("int")
    pairs = pairs.withColumn("common_turns", common)
    prompt = F.array_join(F.transform(F.slice("chosen", 1, F.col("common_turns")), render_turn), "")
    columns = [prompt.alias("prompt"), "common_turns"]
    for side in ("chosen", "rejected"):
        rest = F.slice(side, F.col("common_turns") + 1, F.size(side))
        columns += [F.array_join(F.transform(rest, render_turn), "").alias(side), learned_spans(rest).alias(f"{side}_spans")]
    return pairs.select("pair_id", *columns)


def learned_spans(turns: Column) -> Column:
    """Where the assistant's texts, with their closing marks, lie in the rendered turns."""

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + len(OPEN) + F.length(turn["role"]) + 1
        end = start + F.length(turn["text"]) + len(CLOSE)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(turns, start, step, lambda state: state["spans"])
