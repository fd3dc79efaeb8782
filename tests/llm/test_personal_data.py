"""Personal data: patterns against plain ones, the field against all labellings, held-out finds."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from flocklens.llm import jobs, personal_data
from flocklens.llm.skipchain import UNKNOWN, SkipChain
from tests.llm import plain


def test_patterns_equal_the_plain_ones():
    random = np.random.default_rng(6)
    parts = ["1", "23", "255", "256", "4", "0", ".", ".", "-", " ", "+", "@", "a", "b.c", "(", ")", "_", "é", "４"]
    for _ in range(20_000):
        text = "".join(random.choice(parts, random.integers(25)))
        assert personal_data.pattern_spans(text) == plain.personal_data(text)


@pytest.mark.parametrize("part", ["a", "1", "1-", "1.", "@a.b ", "a@", "+1 ", "+(", "1 (1) ", " "])
def test_long_texts_take_linear_time(part):
    text = part * (1_000_000 // len(part))
    personal_data.other_mentions(text, personal_data.pattern_spans(text))


def test_chances_equal_those_over_all_labellings():
    random = np.random.default_rng(7)
    model = SkipChain(3)
    model.features[:] = random.normal(size=model.features.shape)
    for potential in (model.chain, model.skip):
        potential += random.normal(size=(3, 3))
        potential += potential.T.copy()
    features = np.arange(10).reshape(5, 2)
    known = np.array([UNKNOWN, 2, UNKNOWN, UNKNOWN, UNKNOWN])
    neighbours, repeats = np.array([[0, 1], [1, 2], [3, 4]]), np.array([[0, 3]])
    own, want = model.features[features].sum(axis=1), np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        if labels[1] == 2:
            score = sum(own[k, y] for k, y in enumerate(labels) if k != 1)
            score += sum(model.chain[labels[a], labels[b]] for a, b in neighbours)
            score += sum(model.skip[labels[a], labels[b]] for a, b in repeats)
            want[range(5), labels] += np.exp(score)
    got = model.chances(features, known, neighbours, repeats)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True), atol=0.01)


def _number(random, digits: int) -> str:
    return "".join(map(str, random.integers(0, 10, digits)))


def test_repeated_numbers_are_found_without_their_full_form(spark):
    # Invented texts: phone numbers appear in full and later without their country code;
    # order numbers of the same shape appear twice, but never in full.
    random, rows, wanted = np.random.default_rng(12), [], {}
    for k in range(600):
        area, line = _number(random, 3), f"555-{_number(random, 4)}"
        words = [f"w{random.integers(200)}" for _ in range(30)]
        if k % 2:
            words[3], words[20] = f"+1 ({area}) {line}", f"({area}) {line}"
        else:
            words[3] = words[20] = f"({area}) {line}"
        text = " ".join(words)
        rows.append((k, text, "x"))
        wanted[k] = {text.rindex(words[20])} if k % 2 else set()
    docs = spark.createDataFrame(rows, "doc_id long, text string, picked string").repartition(3)
    model = personal_data.fit_personal_data(docs.where("doc_id < 400"))
    held_out = personal_data.find_personal_data(docs.where("doc_id >= 400"), model).collect()
    right = sum({s["start"] for s in r["personal_data"] if s["inferred"]} == wanted[r["doc_id"]]
                for r in held_out)
    assert right >= 0.95 * len(held_out) == 190


def test_job_and_odd_rows(spark, tmp_path):
    # Invented addresses and numbers.
    texts = [None, "", "no data", "me@a.example.com 10.0.0.1", "4111 1111 1111 1111 1 +1 (212) 555-0100",
             "me@a.example.com 10.0.0.1", "x" * 9_000 + " a@b.cd"]
    rows = [(k if k != 2 else None, t, 0.5) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_ip double").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = jobs.personal_data_spans(spark, str(tmp_path))
    assert got.count() == len(texts)
    for r in got.collect():
        found = plain.personal_data(texts[2 if r["doc_id"] is None else r["doc_id"]])
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [
            sum(kind == n for _, kind, _ in found) for n in range(4)]
        listed = ",".join(f"{personal_data.KINDS[kind]}:{a}:{b}" for a, kind, b in found)
        assert r["base_sha256"] == spark.range(1).select(F.sha2(F.lit(listed).cast("binary"), 256)).first()[0]
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = personal_data.fit_personal_data(empty)
    assert personal_data.find_personal_data(empty, model).count() == 0
