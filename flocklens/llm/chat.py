"""Render logged conversations for training, without the snapshots of longer ones.

A chat log often stores a conversation again after every turn.  A running hash
of the turns names each prefix of a conversation; one that equals a proper
prefix of another is a snapshot and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.operators.common import materialize

SEGMENT_TURNS = 256  # turns that are hashed or rendered together


def _chat_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text: conv_id, part, n_turns, copies, rendered.

    ``turns`` has conv_id, turn, role and text.  Turns stand in order of their
    number; two with one number in order of role and text, and an exact repeat
    of a row counts once.  A null role, text or number is a value like any
    other and renders as an empty text.  Of equal conversations the smallest
    conv_id stays and ``copies`` says how many there are.

    A conversation has one row per 256 turns, numbered by ``part``; their
    texts joined in order are the whole.  ``n_turns`` is that of the row.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    # Numbering within segments first: no task has to sort one endless conversation.
    rows = rows.withColumn("segment", F.floor(F.coalesce("turn", F.lit(-1)) / SEGMENT_TURNS))
    inside = Window.partitionBy("conv_id", "segment").orderBy(*order)
    rows = materialize(rows.withColumn("place", F.row_number().over(inside)))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = rows.groupBy("conv_id", "segment").agg(F.count(F.lit(1)).alias("n"))
    placed = (_join(rows, sizes.select("conv_id", "segment", F.coalesce(
        F.sum("n").over(before), F.lit(0)).alias("base")), "conv_id", "segment")
        .withColumn("nth", F.col("base") + F.col("place")))
    # Each turn's hash holds its place, so their XOR names the turns up to there in order.
    wide = [F.xxhash64(F.lit(seed), "nth", F.col("role").isNull(), "role",
                       F.col("text").isNull(), "text") for seed in (1, 2)]
    hashed = placed.select("conv_id", "segment", "nth", "role", "text",
                           wide[0].alias("h1"), wide[1].alias("h2"))
    running = Window.partitionBy("conv_id", "segment").orderBy("nth")
    totals = hashed.groupBy("conv_id", "segment").agg(
        F.bit_xor("h1").alias("t1"), F.bit_xor("h2").alias("t2"))
    bases = totals.select("conv_id", "segment", *(F.coalesce(
        F.bit_xor(f"t{k}").over(before), F.lit(0)).alias(f"b{k}") for k in (1, 2)))
    prefixes = materialize(_join(
        hashed.select("conv_id", "segment", "nth", *(
            F.bit_xor(f"h{k}").over(running).alias(f"h{k}") for k in (1, 2))),
        bases, "conv_id", "segment")
        .select("conv_id", "nth", *(F.col(f"h{k}").bitwiseXOR(F.col(f"b{k}")).alias(f"h{k}")
                                    for k in (1, 2))))
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("nth", "h1", "h2")).alias("end"))
    whole = (ends.groupBy("end.nth", "end.h1", "end.h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    proper = (_join(prefixes, ends, "conv_id").where(F.col("nth") < F.col("end.nth"))
              .select("nth", "h1", "h2").distinct())
    maximal = whole.join(proper, ["nth", "h1", "h2"], "left_anti").select("conv_id", "copies")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    part = F.floor((F.col("nth") - 1) / SEGMENT_TURNS).alias("part")
    return (_join(placed.select("conv_id", "nth", part, _chat_turn(role, text).alias("turn")),
                  maximal, "conv_id")
            .groupBy("conv_id", "copies", "part")
            .agg(F.count(F.lit(1)).alias("n_turns"),
                 F.array_sort(F.collect_list(F.struct("nth", "turn"))).alias("turns"))
            .select("conv_id", "part", "n_turns", "copies",
                    F.array_join("turns.turn", "").alias("rendered")))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys that may be null."""
    renamed = right.withColumnsRenamed({k: f"right {k}" for k in keys})
    match = [left[k].eqNullSafe(renamed[f"right {k}"]) for k in keys]
    return left.join(renamed, match).drop(*(f"right {k}" for k in keys))
