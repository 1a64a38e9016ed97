"""Preference pairs of conversations as one prompt and two masked completions.

The turns that the chosen and the rejected conversation have in common at the
beginning are rendered once, as the prompt. What follows in each is its
completion. The mask of a completion lists the spans of characters that count
for training: the text and end mark of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import prepare

START, BREAK, END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("user")), F.lit(BREAK))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def render(turns: Column) -> Column:
    """The turns as text: ``<|role|>``, a line break, the text and ``<|end|>`` each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """``(start, length)`` in characters of what counts for training in ``render(turns)``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin, length = state["at"] + F.length(_head(turn)), F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + length).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with the two conversations replaced by their formatted parts.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and ``text``.
    New columns: ``shared_turns`` (length of the longest common prefix),
    ``prompt``, ``chosen`` and ``rejected`` (completions), ``chosen_mask`` and
    ``rejected_mask`` (spans that count for training). Turns are equal if role
    and text are, null included. A null conversation counts as empty, a null
    role as ``user`` and a null text as empty. Where one conversation begins with
    the whole other one, the shorter has an empty completion; equal ones both
    do. All other columns and repeated rows pass through, but for columns named
    like the new ones, which are replaced.
    """
    prepare(pairs.sparkSession)
    turns = "array<struct<role:string,text:string>>"
    none = F.array().cast(turns)
    good, bad = F.col("_chosen"), F.col("_rejected")
    differs = F.array_position(F.zip_with(good, bad, lambda a, b: a.eqNullSafe(b)), False)
    same = F.col("shared_turns")

    def rest(conversation: Column) -> Column:
        return F.slice(conversation, same + 1, F.greatest(F.size(conversation) - same, F.lit(0)))

    parted = (
        pairs.withColumns({"_chosen": F.coalesce(chosen, none), "_rejected": F.coalesce(rejected, none)})
        .withColumn("shared_turns", F.when(differs == 0, F.size(good)).otherwise(differs - 1).cast("int"))
        .withColumns({"prompt": render(F.slice(good, 1, same)), "_chosen": rest(good), "_rejected": rest(bad)})
    )
    formatted = {"chosen": render(good), "rejected": render(bad)}
    masks = {"chosen_mask": trained_spans(good), "rejected_mask": trained_spans(bad)}
    return parted.drop(chosen, rejected).withColumns(formatted | masks).drop("_chosen", "_rejected")
