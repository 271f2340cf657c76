"""Preference formatting: a shared prompt and two masked completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered: before its role, between role and text, and after the text.
TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")
#: Only turns of this role are learnt from.
LEARNT_ROLE = "assistant"


def conversations_as_rows(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: key and turns, an array of (role, text) in order.

    Repeated rows count once; different rows for one turn follow each other in
    order of role and text.  A missing turn number comes first, and missing
    roles and texts are empty.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_set(row))
    return turns.groupBy(key).agg(ordered.alias("turns")).select(
        key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _render(turns: Column) -> Column:
    start, middle, end = map(F.lit, TEMPLATE)
    return F.array_join(F.transform(turns, lambda t: F.concat(start, t["role"], middle, t["text"], end)), "")


def _masked(turns: Column) -> Column:
    """The rendered pieces of a completion, each with whether it is learnt from: the text and end of the learnt role's turns."""
    start, middle, end = map(F.lit, TEMPLATE)
    learnt = lambda t: t["role"] == LEARNT_ROLE
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(start, t["role"], middle).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], end).alias("text"), learnt(t).alias("learn")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace two columns of conversations by prompt, chosen, rejected and prompt_turns.

    Both columns are arrays of (role, text).  The longest run of equal turns at
    their start becomes the prompt, rendered once.  What follows in each is an
    array of (text, learn) whose texts joined give the rendered completion; it
    is empty if the conversation ends with the prompt.  A null conversation has
    no turns.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    a, b = (F.coalesce(F.col(c), none) for c in (chosen, rejected))
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, F.lit(False))
    prefix = F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")
    rest = lambda turns: F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns) - F.col("prompt_turns"), F.lit(0)))
    others = [c for c in pairs.columns if c not in (chosen, rejected, "prompt", "prompt_turns")]
    return pairs.withColumn("prompt_turns", prefix).select(
        *others, "prompt_turns", _render(F.slice(a, F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _masked(rest(a)).alias("chosen"), _masked(rest(b)).alias("rejected"))
