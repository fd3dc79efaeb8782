"""The four count readings against a plain-Python statement of the rules."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.sources.tables import read_sightings

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")


def _number(raw):
    if raw is None:
        return None
    t = raw.strip(" ")
    return Decimal(t) if NUMBER.fullmatch(t) else None


def reference(raw):
    n = _number(raw)
    if raw == "X":
        ci, cd = 1, 1.0
    elif n is None:
        ci, cd = 1, 1.0
    elif math.isinf(float(n)):
        n, ci, cd = None, 1, 1.0
    else:
        r = int(n.quantize(Decimal(1), ROUND_HALF_UP))
        ci = r if -2**31 <= r < 2**31 else 1
        cd = float(n)
    w = float(n) if n is not None and n != 0 else 1.0
    sk = float(n) if n is not None else 0.0
    return ci, cd, w, sk


def test_golden_table(spark):
    raws = ["12", "X", None, "", "many", "0", "-3", "2.5", "3000000000", " 3 ", "1e2", "NaN",
            "12+", "12\n", "1e400", "５", "-2.5", "5.", "+7"]
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = df.select("raw", counts.count_int("raw").alias("i"), counts.count_double("raw").alias("d"),
                    counts.weight("raw").alias("w"), counts.sort_key("raw").alias("s")).collect()
    for row in got:
        assert (row["i"], row["d"], row["w"], row["s"]) == reference(row["raw"]), row


def test_rules_table_examples(spark):
    df = spark.createDataFrame([("0",), ("2.5",), ("3000000000",), ("X",)], "raw string")
    rows = {r["raw"]: r for r in df.select(
        "raw", counts.count_int("raw").alias("i"), counts.weight("raw").alias("w"),
        counts.sort_key("raw").alias("s")).collect()}
    assert rows["0"]["i"] == 0 and rows["0"]["w"] == 1.0
    assert rows["2.5"]["i"] == 3
    assert rows["3000000000"]["i"] == 1 and rows["3000000000"]["w"] == 3e9
    assert rows["X"]["s"] == 0.0


def test_every_odd_count_text(spark, odd):
    texts = (read_sightings(spark, odd).select("observation_count").distinct()
             .select("observation_count", counts.count_int("observation_count").alias("i"),
                     counts.count_double("observation_count").alias("d"),
                     counts.weight("observation_count").alias("w"),
                     counts.sort_key("observation_count").alias("s")).collect())
    assert len(texts) > 10
    for row in texts:
        exp = reference(row["observation_count"])
        got = (row["i"], row["d"], row["w"], row["s"])
        for g, e in zip(got, exp):
            assert g == e or (isinstance(e, float) and math.isclose(g, e)), (row, exp)


def test_readings_stay_in_codegen(spark, sf001):
    s = read_sightings(spark, sf001).select(counts.count_int("observation_count").alias("c"))
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
