"""Vector codes against plain versions that compare every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from flocklens.llm import vector_codes
from flocklens.llm.gnat import NearestEntries
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_tree_finds_the_first_of_the_nearest_entries():
    random = np.random.default_rng(8)
    for size, spread in ((1, 3), (7, 2), (64, 2), (64, 60), (300, 5), (64, 2 ** 26)):
        entries = random.integers(-spread, spread + 1, (size, 4))
        queries = np.concatenate([random.integers(-spread, spread + 1, (500, 4)), entries])
        squared = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
        which, best = NearestEntries(entries).search(queries)
        assert (which == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()


def test_tree_leaves_out_far_entries():
    tree = NearestEntries(np.arange(1000)[:, None] * 10, degree=8)
    seen = []
    visit = tree._visit
    tree._visit = lambda node, *a: (seen.append(len(node.splits)), visit(node, *a))
    tree.search(np.array([[5001]]))
    assert sum(seen) < 200


def test_codes_equal_the_plain_version(spark):
    random = np.random.default_rng(9)
    rows = [(k, (random.integers(-9, 9, 8) / 64).tolist(), [None, 1, 2][k % 3], "x") for k in range(400)]
    rows += [(k, rows[3][1], 1, "x") for k in range(400, 700)]  # many copies of one vector
    rows += [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [None] * 8, 1, "x"),
             (-4, [float("nan")] * 8, 1, "x"), (-5, [1.0] * 7 + [float("-inf")], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = vector_codes.compress_vectors(table, parts=4, entries=16, rounds=2)
    want, books = plain.vector_codes([r[:2] for r in rows], 4, 16, 2)
    assert found.codebooks.tolist() == books
    got = vector_codes.with_label_error(found.rows).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == 700
    sums = {}
    for r in got:
        sums[r["label"]] = sums.get(r["label"], 0) + r["error"]
    assert all(r["label_error"] == sums[r["label"]] for r in got)


def test_odd_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    found = vector_codes.compress_vectors(empty)
    assert found.rows.count() == 0 and found.codebooks.size == 0
    few = spark.createDataFrame([(1, [0.5] * 16, None, "x"), (1, [0.5] * 16, None, "x"),
                                 (None, [9.0] * 16, None, "x"), (7, [1.0] * 32, 1, "x")], SCHEMA)
    got = vector_codes.compress_vectors(few)
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in got.rows.collect()) == [
        (0, "02" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(few, parts=3)
