"""Repair the structure of conversations with the fewest and cheapest edits.

Turns are put in order over the whole table and cut into segments of bounded
length, so a conversation of any length is spread over many tasks.  Segments
are joined through the small matrices of ``minplus``: first the costs to the
end pass from the last segment to the first, then the states the other way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm import minplus
from flocklens.llm.columns import ROW_KEY, with_row_key
from flocklens.operators.common import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
SEGMENT_BITS = 14  # a segment has 2**14 turns at most

# What the functions on segments return.
MATRIX = "array<array<long>>"
PLAN = "cost long, pieces array<struct<piece:long,after:array<long>,last:boolean>>"
WAYS = "array<struct<letters:string,then:int>>"
STATES = "array<struct<piece:long,state:int>>"
EDITS = "array<struct<edit:string,new_role:string,row_key:long>>"


class Repair(NamedTuple):
    """``edits``: one row per edit, in order of conv_id, piece and step;
    ``conversations``: one row per conversation with its faults and the cost of its repair."""

    edits: DataFrame
    conversations: DataFrame


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault (blank, duplicate, truncated or null) and its symbol."""
    rows = with_row_key(turns.select("conv_id", F.col("turn").cast("long"),
                                     *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))))
    content = F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256)
    # The first turn of each content, found by its own key: a hot text is no hot join key.
    firsts = (rows.groupBy("conv_id", content).agg(F.min(F.struct("turn", ROW_KEY)).alias("first"))
              .select(F.col(f"first.{ROW_KEY}").alias(ROW_KEY), F.lit(True).alias("is_first")))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), minplus.DELETED)
            .when(F.col("fault") == "truncated", minplus.TRUNCATED).otherwise(minplus.SOUND))
    initial = F.instr(F.lit(minplus.ROLES[:3]), F.left("role", F.lit(1)))
    role = F.when((initial > 0) & (F.col("role") != ""), initial - 1).otherwise(3)
    return materialize(rows.join(firsts, ROW_KEY, "left").withColumn("fault", fault).select(
        "conv_id", "turn", "role", "text", ROW_KEY, "fault", F.char(F.lit(ord("a")) + 3 * role + kind).alias("symbol")))


def _segments(rows: DataFrame) -> DataFrame:
    """Consecutive turns of one conversation: their symbols and row keys, in order."""
    order = ["conv_id", "turn", ROW_KEY]  # nulls first
    placed = materialize(rows.select(*order, "symbol").repartitionByRange(*order)
                         .sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()))
    turns = F.array_sort(F.collect_list(F.struct("place", "symbol", ROW_KEY)))
    return materialize(
        placed.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
        .agg(turns.alias("turns"))
        .select("conv_id", F.col("turns")[0]["place"].alias("piece"),
                F.array_join("turns.symbol", "").alias("symbols"),
                F.col(f"turns.{ROW_KEY}").alias("row_keys")))


def _run(function: Callable, returns: str, *columns: str | Column) -> Column:
    return F.udf(function, returns, useArrow=True)(*columns)


def _transition(symbols: str):
    return minplus.transition(symbols)


def _illegal_pairs(symbols: str):
    return minplus.illegal_pairs(symbols)


def _costs_to_the_end(pieces):
    after, found = minplus.FINISH, []
    for k in range(len(pieces) - 1, -1, -1):
        found.append((pieces[k]["piece"], after, k == len(pieces) - 1))
        after = minplus.costs_before(pieces[k]["matrix"], after)
    return after[minplus.START], found


def _edits_from_each_state(symbols: str, after, last: bool):
    return [minplus.cheapest_edits(symbols, state, tuple(after), last) for state in minplus.STATES]


def _states(pieces):
    state, found = minplus.START, []
    for piece in pieces:
        found.append((piece["piece"], state))
        state = piece["then"][state]
    return found


def _edit_rows(letters: str, state: int, symbols: str, row_keys):
    found, used = [], 0
    for letter in letters:
        role = None
        if letter in "IR":
            state = minplus.NEXT[state]
            role = "assistant" if state == minplus.ASSISTANT else "user"
        elif letter == "K":
            state = next(s for e, _, s in minplus.choices(symbols[used], state) if e == "K")
        found.append((letter, role, None if letter == "I" else row_keys[used]))
        used += letter != "I"
    return found


def _in_order(*columns: str | Column) -> Column:
    return F.array_sort(F.collect_list(F.struct("piece", *columns)))


def repair_conversations(turns: DataFrame) -> Repair:
    """Edits that give each conversation the role initials ``(s?(ua)+)?`` at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by ``turn``, nulls first, then in the table's order.
    A turn's first fault counts: blank (white space alone), duplicate (role and text
    seen earlier in the conversation), truncated (its last character isn't . ! or ?).

    Edits are K (keep, 0), R (give the role user or assistant, 2), D (delete, 3;
    blank and duplicate turns must go) and I (insert an empty turn, 2); a
    truncated turn that stays costs 1 more.  Of equally cheap sequences the
    first in ASCII order is taken.

    A null role or text counts as empty, and rows with a null ``conv_id`` are one
    conversation.  An empty table gives empty results.  Columns of
    ``conversations``: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours with the wrong roles) and cost.
    """
    rows = _faults(turns)
    pieces = _segments(rows)
    symbols = F.col("symbols")
    joined = materialize(
        pieces.select("conv_id", "piece", _run(_transition, MATRIX, "symbols").alias("matrix"),
                      _run(_illegal_pairs, "long", "symbols").alias("illegal"),
                      F.left(symbols, F.lit(1)).alias("first"), F.right(symbols, F.lit(1)).alias("last"))
        .groupBy("conv_id").agg(
            _in_order("matrix").alias("chain"), F.sum("illegal").alias("illegal"),
            _in_order("first", "last").alias("ends"))
        .select("conv_id", "illegal", _run(_costs_to_the_end, PLAN, "chain").alias("plan"),
                F.transform(F.sequence(F.lit(2), F.greatest(F.size("ends"), F.lit(2))), lambda k: F.concat(
                    F.get("ends", k - 2)["last"], F.get("ends", k - 1)["first"])).alias("seams")))
    edits = materialize(
        pieces.join(joined.select(F.inline("plan.pieces")), "piece")
        .withColumn("ways", _run(_edits_from_each_state, WAYS, "symbols", "after", "last"))
        .select("conv_id", "piece", "symbols", "row_keys", "ways"))
    states = (edits.groupBy("conv_id").agg(_in_order(F.col("ways.then").alias("then")).alias("chain"))
              .select(F.inline(_run(_states, STATES, "chain"))))
    steps = (edits.join(states, "piece")
             .select("conv_id", "piece", F.posexplode(_run(
                 _edit_rows, EDITS, F.col("ways")[F.col("state")]["letters"], "state", "symbols", "row_keys"))
                     .alias("step", "e"))
             .select("conv_id", "piece", "step", "e.edit", "e.new_role", F.col("e.row_key").alias(ROW_KEY)))
    repaired = (steps.join(rows.select(ROW_KEY, "turn", "role", "text", "fault"), ROW_KEY, "left")
                .select("conv_id", "piece", "step", "edit", "turn",
                        F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), "fault"))

    seams = F.aggregate("seams", F.lit(0).cast("long"), lambda n, pair: n + _wrong_seam(pair))
    counts = (rows.groupBy("conv_id", "turn").agg(
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
        .groupBy(F.col("conv_id").alias("id")).agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
            *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated"))))
    conversations = counts.join(joined, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.col("illegal") + seams).alias("illegal"), F.col("plan.cost").alias("cost"))
    return Repair(repaired, conversations)


def _wrong_seam(pair: Column) -> Column:
    """1 where the turns on both sides of a segment's end don't follow each other."""
    legal = [a + b for a, b in ((minplus.symbol(minplus.ROLES.index(x), f), minplus.symbol(
        minplus.ROLES.index(y), g)) for x, y in minplus.LEGAL for f in range(3) for g in range(3))]
    return F.when(pair.isNull() | pair.isin(*legal), 0).otherwise(1).cast("long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit and digest of each conversation, from its edits in order."""
    open_, found = None, []  # of the current conversation: id, letters, hash, whether it has lines

    def close():
        found.append((open_[0], "".join(open_[1]), open_[2].hexdigest()))

    def rows(kind: pa.DataType) -> pa.RecordBatch:
        ids, *texts = zip(*found) if found else ((), (), ())
        found.clear()
        return pa.record_batch([pa.array(ids, kind), *(pa.array(t, pa.string()) for t in texts)],
                               ["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        for conv, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if open_ is None or conv != open_[0]:
                if open_:
                    close()
                open_ = [conv, [], hashlib.sha256(), False]
            open_[1].append(edit)
            if edit != "D":
                open_[2].update(f"{chr(10) * open_[3]}{role}:{text}".encode())
                open_[3] = True
        kind = batch.column(0).type
        yield rows(kind)
    if open_:
        close()
        yield rows(kind)


def conversation_digests(edits: DataFrame) -> DataFrame:
    """conv_id, audit (all edits' letters) and the SHA-256 of the repaired ``role:text`` lines.

    Both run over a whole conversation, turn by turn, so its task reads it as a
    stream and never holds it.
    """
    identity = edits.schema["conv_id"].dataType.simpleString()
    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
            .select("conv_id", "edit", "role", "text")
            .mapInArrow(_digest, f"conv_id {identity}, audit string, repaired_sha256 string"))


def repair_report(turns: DataFrame, listed: DataFrame) -> DataFrame:
    """Faults, cost, audit and digest of every conversation of ``listed`` (conv_id).

    One without turns has no faults, an empty audit and the digest of an empty text.
    """
    found = repair_conversations(turns)
    digests = conversation_digests(found.edits).withColumnRenamed("conv_id", "id")
    report = found.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    wanted = listed.select(F.col("conv_id").alias("listed_id")).distinct()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return wanted.join(report, F.col("listed_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
