"""Preference pairs as training text: one prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulo.llm.expressions import let

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"

_SPANS = "array<struct<start:int,end:int>>"


def gathered(turns: DataFrame) -> DataFrame:
    """Gather ``turns(conv_id, turn, role, text)`` into one row per conversation: ``conv_id`` and ``turns`` in order.

    Rows that repeat a turn exactly count once; different rows with one turn number stand by role and text. A
    conversation has to fit in a row. Turns without a conversation id are one conversation.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render ``pairs`` with the columns ``chosen`` and ``rejected``, each an array of (role, text).

    The longest common prefix of turns becomes ``prompt``, rendered once. The turns after it become the texts ``chosen``
    and ``rejected``. ``chosen_mask`` and ``rejected_mask`` hold the spans (code points, end exclusive) that a
    loss should count: what the assistant wrote, with its end mark. ``prompt_turns`` is the length of the prefix.

    If one conversation is the start of the other, its completion is empty; so are both if they are equal or NULL. Other
    columns stay, except those named like a new one.
    """
    chosen, rejected = (F.coalesce(side, F.array().cast("array<struct<role:string,text:string>>")) for side in ("chosen", "rejected"))
    differ = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), F.lit(False))
    common = F.when(differ == 0, F.size(chosen)).otherwise(differ - 1).cast("int")
    rest = [F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in (chosen, rejected)]
    return pairs.drop("prompt", "chosen_mask", "rejected_mask").withColumn("prompt_turns", common).withColumns({
        "prompt": _rendered(F.slice(chosen, F.lit(1), F.col("prompt_turns"))),
        "chosen_mask": _learned(rest[0]), "rejected_mask": _learned(rest[1]), "chosen": _rendered(rest[0]), "rejected": _rendered(rest[1])})


def _opening(turn: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), turn.role, F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t.text, F.lit(CLOSE))), "")


def _learned(turns: Column) -> Column:
    """Spans of the assistant's words in the rendered turns."""
    start = F.struct(F.lit(0).alias("upto"), F.array().cast(_SPANS).alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        return let(seen.upto + F.length(_opening(turn)), lambda first: let(first + F.length(turn.text) + len(CLOSE), lambda end: F.struct(
            end.alias("upto"), F.when(turn.role == LEARNED_ROLE, F.concat(seen.spans, F.array(F.struct(first.alias("start"), end.alias("end")))))
            .otherwise(seen.spans).alias("spans"))))
    return F.aggregate(turns, start, step, lambda seen: seen.spans)
