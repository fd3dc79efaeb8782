"""Repaired conversations against a plain version that tries every edit at every turn."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flocklens.llm import repair
from tests.llm import plain

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def _made_up_turns() -> list[tuple]:
    """Invented turns with every kind of fault, and one very long conversation."""
    random = np.random.default_rng(11)
    rows = []
    for conv in range(150):
        for turn in range(random.integers(1, 12)):
            role = ["user", "assistant", "system", "tool", ""][random.choice(5, p=[.4, .35, .1, .1, .05])]
            text = ["", " \n", "Yes.", "No", "More? ", f"Text {turn}!", f"Cut {turn}"][random.integers(7)]
            rows.append((conv, None if random.random() < 0.02 else turn + turn // 4, role, text, "x"))
    rows += [(999, k, ["user", "assistant"][k // 90 % 2], f"Turn {k}" + "." * (k % 7 > 0), "x")
             for k in range(1500)]
    return rows


def _unambiguous(rows):
    """Without turns that have the same place as another one."""
    seen = set()
    return [r for r in rows if (r[0], r[1]) not in seen and not seen.add((r[0], r[1]))]


@pytest.mark.parametrize("bits", [14, 3])  # the second cuts conversations into many segments
def test_repairs_equal_the_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    rows = _unambiguous(_made_up_turns())
    found = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    digests = repair.conversation_digests(found.edits)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.conversations.join(digests, "conv_id").collect()}
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, role, text))
    assert got == {conv: plain.repaired(own) for conv, own in by_conv.items()}


def test_odd_conversations(spark):
    # Made-up turns: no id, no role, no text, a whole conversation repeated.
    rows = [(None, None, None, None, "x"), (None, 1, "user", "Hi.", "x")]
    rows += [(5, 0, "user", "Hi.", "x"), (5, 1, "assistant", "Yes.", "x")] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    found = repair.repair_conversations(table)
    digests = {r["conv_id"]: r["audit"] for r in repair.conversation_digests(found.edits).collect()}
    assert digests == {None: "DKI", 5: "KDKD"}
    assert {r["conv_id"]: r["cost"] for r in found.conversations.collect()} == {None: 5, 5: 6}
    assert repair.repair_conversations(table.where("false")).conversations.count() == 0
    report = repair.repair_report(table, table.select("conv_id").union(spark.createDataFrame([(8,)], "id long")))
    assert report.count() == 3
    assert tuple(report.where("conv_id = 8").first()) == (8, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    inserted = found.edits.where(F.col("edit") == "I").first()
    assert (inserted["role"], inserted["text"]) == ("assistant", "")
