"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.llm.common import bound

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations share from their start; null fields are equal."""
    same = F.zip_with(a, b, lambda x, y: x.isNotNull() & y.isNotNull() & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def _parts(turns: Column) -> Column:
    """Each turn as head and body; the head names the role and is never trained on."""
    role, text = lambda t: F.coalesce(t["role"], F.lit("")), lambda t: F.coalesce(t["text"], F.lit(""))
    return F.transform(
        turns,
        lambda t: F.struct(F.concat(F.lit(TURN_START), role(t), F.lit("\n")).alias("head"), F.concat(text(t), F.lit(TURN_END)).alias("body"), (role(t) == "assistant").alias("trained")),
    )


def _rendered(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"])), "")


def _mask(parts: Column) -> Column:
    """Character ranges ``start`` to ``end`` (exclusive) of the assistant's words and end marks."""
    empty = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        start = state["length"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("length"), F.when(p["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(parts, empty, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Render each pair's common turns once as prompt, and both endings as masked completions.

    ``pairs`` needs ``pair_id`` and the arrays ``chosen`` and ``rejected`` of turns (``role``,
    ``text``) in order. Returns one row for each pair: ``pair_id``, ``prompt_turns``, ``prompt``,
    ``chosen``, ``rejected`` (completions, to be put behind the prompt) and ``chosen_mask``,
    ``rejected_mask`` (character ranges of the completion that count for training: what the
    assistant says). A null conversation counts as one without turns. Where one conversation
    is the start of the other, or both are equal, the shorter one's completion is empty.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    plain = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), none)
    rows = pairs.select("pair_id", plain(F.col("chosen")).alias("c"), plain(F.col("rejected")).alias("r"))
    rows = rows.withColumn("prompt_turns", common_turns(F.col("c"), F.col("r")))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1)))
    ending = lambda c: bound(_parts(rest(c)), lambda p: F.struct(_rendered(p).alias("text"), _mask(p).alias("mask")))
    rows = rows.select(
        "pair_id", "prompt_turns", _rendered(_parts(F.slice("c", F.lit(1), F.col("prompt_turns")))).alias("prompt"),
        ending(F.col("c")).alias("c"), ending(F.col("r")).alias("r"),
    )
    return rows.select(
        "pair_id", "prompt_turns", "prompt", F.col("c.text").alias("chosen"), F.col("r.text").alias("rejected"),
        F.col("c.mask").alias("chosen_mask"), F.col("r.mask").alias("rejected_mask"),
    )
