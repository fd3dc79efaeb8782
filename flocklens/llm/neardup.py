"""Near duplicates: documents whose sets of word 5-grams have a high Jaccard similarity.

MinHash banding proposes documents to compare: those that agree on all rows of
some band.  Documents with the same set of n-grams count as one class from the
start.  Chains of proposals form blocks, and each block compares the full
n-gram sets of its classes inside a task, so that no table of pairs is ever
written; a large block is cut into chunks that are compared two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.columns import ROW_KEY, filtered, with_row_key
from flocklens.llm.components import connected_components
from flocklens.llm.words import split_words
from flocklens.operators.common import materialize

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999  # share of pairs at the threshold that banding proposes
MAX_HASHES = 144
CHUNK_CLASSES = 768
CHUNK_BYTES = 8 << 20
WORD_CACHE = 200_000

_SETS = "doc_id long, n_grams long, set_key binary, bands array<long>, grams binary"
_SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_grams", pa.int64()), ("set_key", pa.binary()),
                         ("bands", pa.list_(pa.int64())), ("grams", pa.binary())])


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective choice that reaches the recall."""
    best = None
    for rows in range(1, max_hashes + 1):
        agree = threshold ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < WORD_CACHE:
            self[word] = value
        return value


_HASHES = _WordHashes()


def gram_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct 32-bit hashes of a text's word n-grams.

    A text of fewer than ``n`` words is one gram; a text without words has none.
    """
    words = split_words(text)
    if not words:
        return np.zeros(0, np.uint32)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    count = len(words) - width + 1
    mixed = np.zeros(count, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(32)).astype(np.uint32))


def min_hashes(grams: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set; in steps, for long texts."""
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(grams), 4096):
        part = grams[k:k + 4096]
        least = np.minimum(least, (factors[:, None] * (part ^ part >> np.uint32(15))
                                   + shifts[:, None]).min(axis=1))
    return least


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int, bands: int,
               rows: int) -> Iterator[pa.RecordBatch]:
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    for batch in batches:
        out = []
        for doc_id, text in zip(batch.column(0).to_pylist(),
                                batch.column(1).cast(pa.binary()).to_pylist()):
            grams = gram_set(text, n)
            if not grams.size:
                out.append((doc_id, 0, None, None, None))
                continue
            data = grams.tobytes()
            least = min_hashes(grams, factors, shifts).reshape(bands, rows)
            keys = [xxhash.xxh64_intdigest(band.tobytes(), k) - (1 << 63)
                    for k, band in enumerate(least)]
            out.append((doc_id, len(grams), xxhash.xxh128_digest(data), keys, data))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _SETS_ARROW)]
                              if out else [pa.array([], f.type) for f in _SETS_ARROW],
                              schema=_SETS_ARROW)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many grams each two of the sets share, as a square matrix."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    counts = np.diag(sizes).astype(np.float32)
    order = np.argsort(column, kind="stable")
    owner, starts = owner[order], np.concatenate(([0], np.cumsum(often)))
    for size in np.unique(often[(often > 1) & (often <= 16)]):  # rare grams: list their pairs
        held = owner[starts[:-1][often == size][:, None] + np.arange(size)]
        a, b = np.triu_indices(size, 1)
        for part in np.array_split(held, 1 + held.size * size // (1 << 22)):
            x, y = part[:, a].ravel(), part[:, b].ravel()
            np.add.at(counts, (x, y), 1)
            np.add.at(counts, (y, x), 1)
    common = np.flatnonzero(often > 16)  # common ones: a matrix product
    for k in range(0, len(common), 2048):
        held = np.zeros((n, min(2048, len(common) - k)), np.float32)
        for j, gram in enumerate(common[k:k + 2048]):
            held[owner[starts[gram]:starts[gram + 1]], j] = 1
        product = held @ held.T
        np.fill_diagonal(product, 0)
        counts += product
    return counts


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table, threshold: float) -> pa.Table:
    """Links between the classes of one block, summed up per class."""
    left, right = key[1].as_py(), key[2].as_py()
    nodes = table.column("node").to_numpy()
    weights = table.column("copies").to_numpy()
    chunk = table.column("chunk").to_numpy()
    sets = [np.frombuffer(b, np.uint32) for b in table.column("grams").to_pylist()]
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    near = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(near, False)
    if left != right:  # links inside a chunk are counted where it meets itself
        near &= chunk[:, None] != chunk
    linked = near.any(axis=1)
    label = np.arange(len(nodes))
    while True:  # smallest class reachable over links
        lower = np.minimum(label, np.where(near, label, len(nodes)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return pa.table({"node": nodes[linked], "head": nodes[label][linked],
                     "links": (near @ weights)[linked].astype(np.int64)})


def near_duplicates(docs: DataFrame, n: int = NGRAM_WORDS, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, kept.

    Two documents are linked when the Jaccard similarity of their sets of word
    ``n``-grams is at least ``threshold``.  ``n_links`` counts the documents
    linked to this one, exact copies included.  ``class_id`` is the smallest id
    among all documents connected to it over links, and that document is kept.

    A text of fewer than ``n`` words is a single gram.  A null text or one
    without words has no links and is its own class.  Rows that repeat an id
    count one by one but share its class.  Rows without an id have links like
    all others, but stand for a class only where it has no id at all.
    """
    bands, rows = choose_bands(threshold, recall)
    sets = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_gram_sets, n=n, bands=bands, rows=rows), _SETS)
        .withColumn("row", F.monotonically_increasing_id()))
    classes = materialize(sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"),
        F.count(F.lit(1)).alias("copies"), F.first("n_grams").alias("n_grams"),
        F.first("bands").alias("bands")))
    entries = classes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = (entries.groupBy("band", "value")
               .agg(F.min("node").alias("head"), F.max("node").alias("last"))
               .where("head <> last").drop("last"))
    blocks = materialize(connected_components(
        entries.join(buckets, ["band", "value"]).where("node <> head")
        .select(F.col("node").alias("a"), F.col("head").alias("b"))))
    members = (blocks.join(classes.select("node", "copies"), "node")
               .join(sets.select(F.col("row").alias("node"), "grams"), "node"))
    sizes = (blocks.join(classes.select("node", "n_grams"), "node")
             .groupBy("component").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(4 * F.col("n_grams")).alias("bytes"))
             .select("component", F.greatest(F.ceil(F.col("n") / CHUNK_CLASSES),
                                             F.ceil(F.col("bytes") / CHUNK_BYTES))
                     .cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    meetings = (members.join(sizes, "component").withColumn("chunk", chunk)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                .select("component", F.least("chunk", "other").alias("left_chunk"),
                        F.greatest("chunk", "other").alias("right_chunk"),
                        "node", "copies", "chunk", "grams"))
    found = materialize(meetings.groupBy("component", "left_chunk", "right_chunk").applyInArrow(
        lambda key, block: _compare(key, block, threshold), "node long, head long, links long"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("head").alias("b")))
    groups = materialize(groups.join(classes.select("node", "first_id"), "node"))
    heads = groups.groupBy("component").agg(F.min("first_id").alias("head_id"))
    groups = groups.join(heads, "component").select("node", "head_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.select("set_key", "node", "first_id", "copies").join(links, "node", "left")
             .join(groups, "node", "left")
             .select("set_key", F.coalesce("head_id", "first_id").alias("class"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    class_id = F.coalesce("class", "doc_id")
    return (sets.select("doc_id", "set_key").join(named, "set_key", "left")
            .select("doc_id", class_id.alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.col("doc_id").eqNullSafe(class_id).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``.

    The row with the smallest id stays, a null id only if there is no other.
    Rows are told apart by a key of their own, so null or repeated ids neither
    take other texts with them nor keep copies.
    """
    def one_per_group(docs: DataFrame) -> DataFrame:
        keyed = with_row_key(docs)
        found = near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"))
        grouped = materialize(found.where("n_links > 0")
                              .select(F.col("doc_id").alias(ROW_KEY), "class_id")
                              .join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY))
        best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))
        kept = grouped.groupBy("class_id").agg(best[ROW_KEY].alias(ROW_KEY))
        dropped = grouped.select(ROW_KEY).join(kept, ROW_KEY, "left_anti")
        return keyed.join(dropped, ROW_KEY, "left_anti")

    return filtered(docs, [ROW_KEY], one_per_group)
