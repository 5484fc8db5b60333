"""Format preference pairs for training.

A pair holds a chosen and a rejected conversation.  The longest prefix of
turns that both share is rendered once as the prompt; what follows is given as
one completion per side, cut into segments that say whether they count in the
loss (the assistant's turns) or are masked.

A null conversation counts as empty, a null role or text as an empty string
(two nulls in the same turn agree).  Equal conversations give two empty
completions.  Marker signs inside a role or a text are escaped, so neither can end
its own turn or start another; ``unescaped`` gives the original back.  Repeated rows
and ids are formatted each on their own.  All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
ASSISTANT = "assistant"


def escaped(value: Column) -> Column:
    """Text without marker signs; null counts as empty."""
    value = F.replace(F.coalesce(value, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(value, F.lit(OPEN), F.lit("<\\|")), F.lit(CLOSE), F.lit("|\\>"))


def unescaped(value: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(value, r"\\([\\|>])", "$1")


def _marker(role: Column) -> Column:
    return F.concat(F.lit(OPEN), escaped(role), F.lit(CLOSE + "\n"))


def _content(text: Column) -> Column:
    return F.concat(escaped(text), F.lit(END))


def render(turns: Column) -> Column:
    """All turns as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_marker(t["role"]), _content(t["text"]))), "")


def segments(turns: Column) -> Column:
    """The turns as (text, in_loss): only what an assistant writes counts in the loss."""
    pairs = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_marker(t["role"]).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(_content(t["text"]).alias("text"), F.coalesce(t["role"] == ASSISTANT, F.lit(False)).alias("in_loss")),
        ),
    )
    return F.flatten(pairs)


def preference_pairs(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Render every pair: (id, shared_turns, prompt, chosen, rejected).

    ``chosen`` and ``rejected`` are arrays of (text, in_loss); joined to the
    prompt they give the whole conversation.
    """
    none = F.array().cast(TURNS)
    sides = pairs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(chosen_col).cast(TURNS), none).alias("good"),
        F.coalesce(F.col(rejected_col).cast(TURNS), none).alias("bad"),
    )
    # Where the shorter side has ended, the comparison is with null and fails.
    differs = F.array_position(F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int")
    rest = {side: F.slice(side, F.col("shared_turns") + 1, F.size(side)) for side in ("good", "bad")}
    return sides.withColumn("shared_turns", shared).select(
        "id",
        "shared_turns",
        render(F.slice("good", 1, F.col("shared_turns"))).alias("prompt"),
        segments(rest["good"]).alias("chosen"),
        segments(rest["bad"]).alias("rejected"),
    )
