"""Compress vectors into short codes: one codebook entry for each part of a vector.

Components become integers, so distances, ties and codebooks come out the same
on every machine and in every order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.gnat import NearestEntries
from flocklens.operators.common import materialize

SCALE = 256
LARGEST = 2.0 ** 18  # sums of squares of larger components might not fit 64 bits
PARTS, ENTRIES, ROUNDS = 16, 64, 2


class VectorCodes(NamedTuple):
    """``rows``: vec_id, label, code and error; ``codebooks``: [part, entry, component]."""

    rows: DataFrame
    codebooks: np.ndarray


def usable(vector: Column) -> Column:
    """Whether a vector is set and all its components are finite and at most ``LARGEST``."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Integer components as [row, part, component]."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), parts, -1)


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the parts nearest to each entry, once for the whole task."""
    parts, entries, width = codebooks.shape
    trees = [NearestEntries(book) for book in codebooks]
    counts = np.zeros((parts, entries), np.int64)
    sums = np.zeros(codebooks.shape, np.int64)
    for batch in batches:
        vectors = _parts(batch.column(0), parts)
        for p, tree in enumerate(trees):
            nearest, _ = tree.search(vectors[:, p])
            np.add.at(counts[p], nearest, 1)
            np.add.at(sums[p], nearest, vectors[:, p])
    place = np.flatnonzero(np.repeat(counts.ravel() > 0, width))
    yield pa.record_batch([pa.array(place), pa.array(np.repeat(counts.ravel(), width)[place]),
                           pa.array(sums.ravel()[place])], ["place", "n", "total"])


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    trees = [NearestEntries(book) for book in codebooks]
    digits = -(-(codebooks.shape[1] - 1).bit_length() // 8) * 2 or 2
    for batch in batches:
        vectors = _parts(batch.column(2), len(codebooks))
        found = [tree.search(vectors[:, p]) for p, tree in enumerate(trees)]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(f">u{digits // 2}")
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()),
             pa.array(sum(squared for _, squared in found), pa.int64())],
            ["vec_id", "label", "code", "error"])


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> VectorCodes:
    """Codes of all usable vectors, and the codebooks that they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored.  A component x counts as floor(256 x).  The codebooks start with the
    vectors of the smallest ids (null ids last).  Each round assigns every part
    to its nearest entry, the first of equally near ones, and moves the entry
    to the floored mean of its parts; an entry without parts stays.

    Left out: null and empty vectors, those with a null, infinite, NaN or very
    large component (over 2^18), and those whose length differs from the first one's.
    Repeated rows count each.  Without usable vectors there are no rows and
    no entries.  A length that ``parts`` doesn't divide is an error.
    """
    kept = vectors.select("vec_id", "label", "embedding").where(
        usable(F.col("embedding")) & (F.size("embedding") > 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        nothing = kept.select("vec_id", "label", F.lit("").alias("code"),
                              F.lit(0).cast("long").alias("error"))
        return VectorCodes(nothing, np.zeros((parts, 0, 0), np.int64))
    length = len(first[0]["embedding"])
    if length % parts:
        raise ValueError(f"{length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    seeds = np.array([r["embedding"] for r in first if len(r["embedding"]) == length])
    codebooks = np.floor(seeds * SCALE).astype(np.int64).reshape(
        len(seeds), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        # One number per component of the codebooks, whatever the number of vectors.
        moved = (kept.select("embedding")
                 .mapInArrow(partial(_sums, codebooks=codebooks), "place long, n long, total long")
                 .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
                 .toPandas())
        codebooks.reshape(-1)[moved["place"].to_numpy(np.int64)] = (
            moved["total"].to_numpy(np.int64) // moved["n"].to_numpy(np.int64))
    label = vectors.schema["label"].dataType.simpleString()
    identity = vectors.schema["vec_id"].dataType.simpleString()
    rows = kept.select("vec_id", "label", "embedding").mapInArrow(
        partial(_encode, codebooks=codebooks),
        f"vec_id {identity}, label {label}, code string, error long")
    return VectorCodes(materialize(rows), codebooks)


def with_label_error(rows: DataFrame) -> DataFrame:
    """``rows`` with the error summed over all rows of the same label, nulls together."""
    sums = rows.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("same_label"))).drop("same_label")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
