"""Toxic passages of documents, by maximum-scoring segments over word log-odds.

Words and their prefixes get log-odds of standing in a document labelled toxic,
with the whole corpus as Dirichlet prior.  A likelihood ratio tells which leans
are significant, also for words that no clean document has; words without one
share one slightly negative score.  A linear scan finds every maximal
segment of high score.  Chance alone gives the best segment of a clean text of
n words a score that grows with log n, so scores are compared with that, and a
logistic curve fitted on labelled documents turns the result into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flocklens.llm.columns import filtered
from flocklens.llm.slices import slices
from flocklens.llm.words import split_words
from flocklens.operators.common import materialize

PREFIXES = range(3, 9)  # characters; stems show more often than whole words
PRIOR_SHARE = 0.01  # weight of the prior against the labelled words
MIN_Z = 4.0
MAX_LABELS = 50_000  # labelled documents used for fitting, picked by a hash of their id
REJECT_FROM = 0.7
WORD_CACHE = 200_000

_SEGMENT = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
_SEGMENT_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("score", T.DoubleType())]))
_SCORED = pa.struct([("toxicity", pa.float64()), ("toxic_segments", pa.list_(_SEGMENT))])
_SCORED_TYPE = T.StructType([T.StructField("toxicity", T.DoubleType()),
                             T.StructField("toxic_segments", _SEGMENT_TYPE)])


@dataclass
class ToxicityModel:
    """Scores of features (``=word`` or a prefix), of neutral words, and the curve."""

    features: dict[str, float]
    neutral: float
    slope: float = 0.0
    offset: float = -10.0


class _WordScores(dict):
    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: bytes) -> float:
        text, get = word.decode(errors="replace"), self.features.get
        known = [get("=" + text), *(get(text[:k]) for k in PREFIXES if k <= len(text))]
        score = max((s for s in known if s is not None), default=0.0)
        if len(self) < WORD_CACHE:
            self[word] = score
        return score


def maximal_segments(places: list[int], scores: list[float],
                     neutral: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as start, end (exclusive) and score.

    ``places`` are the positions with a score of their own; every other
    position scores ``neutral``.  Runs in linear time.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, link
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total += neutral * (place - last - 1)
        low, high, start, end = total, total + score, place, place + 1
        total, last = high, place
        if score <= 0:
            continue
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, start, end, k))
                break
            low, start = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, high - low) for low, high, start, end, _ in found]


def excess(segments: list[tuple[int, int, float]], n_words: int) -> float:
    """How far the best segments of a text rise above what chance gives at its length."""
    chance, total, best = math.log(n_words + 1), 0.0, -math.log(n_words + 1)
    for k, score in enumerate(sorted((s for _, _, s in segments), reverse=True), 1):
        total += score - chance + math.log(k)
        best = max(best, total)
    return best


def _segments(text: bytes | None, scores: _WordScores,
              neutral: float) -> tuple[int, list[tuple[int, int, float]]]:
    words = split_words(text)
    values = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
    places = np.flatnonzero(values)
    return len(words), maximal_segments(places.tolist(), values[places].tolist(), neutral)


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    """The texts as UTF-8, of which few are in memory at once."""
    return (text for a, b in slices(column)
            for text in column.slice(a, b - a).cast(pa.large_binary()).to_pylist())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word stands: all, labelled toxic, labelled clean."""
    counts = {None: Counter(), 1: Counter(), 0: Counter()}

    def flush():
        everything, toxic, clean = counts[None] + counts[1] + counts[0], counts[1], counts[0]
        words = list(everything)
        for k in range(0, len(words), 50_000):
            part = words[k:k + 50_000]
            yield pa.record_batch(
                [pa.array([w.decode(errors="replace") for w in part], pa.string()),
                 *(pa.array([c[w] for w in part], pa.int64()) for c in (everything, toxic, clean))],
                ["word", "n", "toxic", "clean"])
        for c in counts.values():
            c.clear()

    for batch in batches:
        for text, label in zip(_texts(batch.column(0)), batch.column(1).to_pylist()):
            counts[label].update(set(split_words(text)))
        if sum(map(len, counts.values())) > 2 * WORD_CACHE:
            yield from flush()
    yield from flush()


def _count_scored(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """How often words with a score of their own stand in toxic and clean documents."""
    scores = _WordScores(shared.value)
    for batch in batches:
        known = np.array([scores[w] != 0 for w in batch.column(0).cast(pa.binary()).to_pylist()], bool)
        yield pa.record_batch([pa.array([int(c.to_numpy(zero_copy_only=False)[known].sum())], pa.int64())
                               for c in batch.columns[1:]], ["toxic", "clean"])


def _excesses(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    model = shared.value
    scores = _WordScores(model.features)
    for batch in batches:
        out = []
        for text in _texts(batch.column(0)):
            n_words, segments = _segments(text, scores, model.neutral)
            out.append(excess(segments, n_words))
        yield pa.record_batch([pa.array(out, pa.float64()), batch.column(1)], ["excess", "toxic"])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a slight pull to zero."""
    data = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (y - p) - 1e-2 * weights
        bend = (data * (p * (1 - p))[:, None]).T @ data + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    At most ``MAX_LABELS`` labels are used, picked by a hash of their id.  The
    prior counts the words of all documents.  Without labels of both kinds the
    model finds nothing toxic.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    picked = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS))
    picked = F.broadcast(materialize(picked).withColumnRenamed("doc_id", "labelled"))
    words = (docs.join(picked, docs["doc_id"] == picked["labelled"], "left")
             .select("text", "label")
             .mapInArrow(_count_words, "word string, n long, toxic long, clean long")
             .groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean"))))
    words = materialize(words)
    n_all, n_toxic, n_clean = (x or 0 for x in words.agg(
        F.sum("n"), F.sum("toxic"), F.sum("clean")).first())
    if not n_toxic or not n_clean:
        return ToxicityModel({}, 0.0)
    prefixes = F.transform(F.array(*(F.lit(k) for k in PREFIXES)),
                           lambda k: F.when(F.length("word") >= k, F.substring("word", F.lit(1), k)))
    weight = PRIOR_SHARE * (n_toxic + n_clean)
    prior = F.lit(weight / n_all) * F.col("n")

    def log_odds(count: str, total: int) -> Column:
        return F.log((F.col(count) + prior) / (F.lit(total + weight) - F.col(count) - prior))

    lean = log_odds("toxic", n_toxic) - log_odds("clean", n_clean)

    def surprise(count: str, total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * F.lit(total / (n_toxic + n_clean))
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    ratio = 2 * (surprise("toxic", n_toxic) + surprise("clean", n_clean))
    leaning = (words.select(F.explode(F.array_compact(F.concat(
        F.array(F.concat(F.lit("="), "word")), prefixes))).alias("feature"), "n", "toxic", "clean")
        .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean")))
        .where("toxic + clean > 0").where(ratio >= MIN_Z ** 2)
        .select("feature", lean.alias("lean")))
    features = {r["feature"]: r["lean"] for r in leaning.collect()}

    # Neutral words as one class: their share among the labelled toxic and clean words.
    table = spark.sparkContext.broadcast(features)
    in_toxic, in_clean = (x or 0 for x in words.where("toxic + clean > 0")
                          .select("word", "toxic", "clean")
                          .mapInArrow(partial(_count_scored, shared=table), "toxic long, clean long")
                          .agg(F.sum("toxic"), F.sum("clean")).first())
    neutral = min(-1e-3, math.log((1 - in_toxic / (n_toxic + 1)) / (1 - in_clean / (n_clean + 1))))
    model = ToxicityModel(features, neutral)
    shared = spark.sparkContext.broadcast(model)
    sample = (docs.join(picked, docs["doc_id"] == picked["labelled"]).select("text", "label")
              .mapInArrow(partial(_excesses, shared=shared), "excess double, toxic int")
              .toPandas())
    model.slope, model.offset = _fit_curve(sample["excess"].to_numpy(float),
                                           sample["toxic"].to_numpy(float))
    return model


def _score(columns: Iterator[pa.Array], shared) -> Iterator[pa.Array]:
    model = shared.value
    scores = _WordScores(model.features)
    for column in columns:
        found = []
        for text in _texts(column):
            n_words, segments = _segments(text, scores, model.neutral)
            x = model.slope * excess(segments, n_words) + model.offset
            found.append({"toxicity": 1 / (1 + math.exp(-max(-30.0, min(30.0, x)))),
                          "toxic_segments": [{"start": a, "end": b, "score": s} for a, b, s in segments
                                             if s > math.log(n_words + 1)]})
        yield pa.array(found, _SCORED)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and toxic_segments (word ranges and scores).

    Segments are those that chance is unlikely to give in a text of that
    length.  A null or empty text gets the lowest score; columns of ``docs``
    with one of the two names are replaced.  Only texts are sent to Python, and
    only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_SCORED_TYPE)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _score(texts, shared)

    scored = docs.withColumn("toxicity", score("text"))
    return scored.withColumns({"toxicity": F.col("toxicity.toxicity"),
                               "toxic_segments": F.col("toxicity.toxic_segments")})


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    return filtered(docs, ["toxicity", "toxic_segments"],
                    lambda d: score_toxicity(d, model).where(F.col("toxicity") < REJECT_FROM))
