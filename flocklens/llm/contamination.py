"""Benchmark phrases inside training documents.

Each benchmark item is cut into windows of consecutive words.  Tasks build an
FM-index over their shard of the documents, search all windows in it and merge
the spans found.  Only stretches made of word pairs that some window holds go
into an index: a window can't occur anywhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flocklens.llm.columns import filtered
from flocklens.llm.fmindex import FMIndex
from flocklens.llm.words import split_words

WINDOW_WORDS = 13
ITEM_WORDS_PER_PASS = 2_000_000  # benchmark words sent to the tasks at once
SHARD_SYMBOLS = 1 << 21
SHARD_BYTES = 32 << 20

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("start", T.LongType()),
                                      T.StructField("end", T.LongType())]))


class Phrases:
    """The windows of some benchmark items, as arrays of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in split_words(text)]
            for k in range(max(1, len(found) - window + 1) if found else 0):
                owners[tuple(found[k:k + window])].add(item_id)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(np.array(rows, np.int64), [owners[r] for r in rows])
                       for rows in by_length.values()]
        self.shortest = min(by_length, default=0)
        self.base = len(self.numbers) + 2
        pairs = [rows[:, k] * self.base + rows[:, k + 1] for rows, _ in self.groups
                 for k in range(rows.shape[1] - 1)]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)

    def stretches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that can take part in a match, and where a new stretch starts."""
        key = words[:-1] * self.base + words[1:]
        at = np.minimum(np.searchsorted(self.pairs, key), max(0, len(self.pairs) - 1))
        linked = (self.pairs[at] == key if len(self.pairs) else np.zeros(len(key), bool))
        linked &= (words[:-1] > 0) & (words[1:] > 0)
        first = np.concatenate(([True], ~linked))
        number = np.cumsum(first) - 1
        keep = (np.bincount(number)[number] >= self.shortest) & (words > 0)
        return np.flatnonzero(keep), first[keep]


def _search(phrases: Phrases, words: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and items of every window in a shard's words (0: none of the benchmark's)."""
    at, first = phrases.stretches(words)
    if not at.size:
        return
    # 1 separates stretches, so no match runs from one into the next.
    where = np.arange(len(at)) + np.cumsum(first) - 1
    text = np.ones(where[-1] + 1, np.int64)
    text[where] = words[at]
    source = np.zeros(len(text), np.int64)
    source[where] = at
    index = FMIndex(text)
    for rows, owners in phrases.groups:
        low, high = index.find(rows)
        counts = high - low
        hit = np.flatnonzero(counts)
        if not hit.size:
            continue
        each = counts[hit]
        suffixes = np.repeat(low[hit], each) + np.arange(each.sum()) - np.repeat(
            np.cumsum(each) - each, each)
        starts = source[index.locate(suffixes)]
        for phrase, start in zip(np.repeat(hit, each).tolist(), starts.tolist()):
            yield start, start + rows.shape[1], owners[phrase]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _scan(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    phrases: Phrases = shared.value

    def flush(shard):
        words = np.concatenate([w for _, w, _ in shard]) if shard else np.zeros(0, np.int64)
        sizes = np.array([n for _, _, counts in shard for n in counts], np.int64)
        ends = np.cumsum(sizes + 1)  # one blank after each document
        spans, items = defaultdict(list), defaultdict(set)
        if len(words) > 1 and phrases.shortest:
            for start, end, owners in _search(phrases, words):
                doc = int(np.searchsorted(ends, start, side="right"))
                begin = int(ends[doc] - sizes[doc] - 1)
                spans[doc].append((start - begin, end - begin))
                items[doc] |= owners
        doc = 0
        for batch, _, counts in shard:
            earlier = batch.column("hit_spans").to_pylist()
            named = batch.column("hit_items").to_pylist()
            out_spans, out_items = [], []
            for k in range(len(counts)):
                old = [(s["start"], s["end"]) for s in earlier[k] or []]
                merged = _merge(old + spans.get(doc, []))
                out_spans.append([{"start": a, "end": b} for a, b in merged])
                out_items.append(sorted(items.get(doc, set()) | set(named[k] or [])))
                doc += 1
            for name, column in (("n_words", pa.array(counts, pa.int64())),
                                 ("hit_spans", pa.array(out_spans, pa.list_(_SPAN))),
                                 ("hit_items", pa.array(out_items, pa.list_(pa.string())))):
                batch = batch.set_column(batch.schema.get_field_index(name), name, column)
            yield batch

    shard, symbols, size = [], 0, 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        split = [split_words(t) for t in texts]
        counts = [len(w) for w in split]
        blank = [b""]  # not a word, so it stands for a gap between documents
        numbers = np.fromiter(
            (phrases.numbers.get(w, 0) for w in chain.from_iterable(
                chain(words, blank) for words in split)), np.int64, sum(counts) + len(counts))
        shard.append((batch, numbers, counts))
        symbols += len(numbers)
        size += batch.nbytes
        if symbols >= SHARD_SYMBOLS or size >= SHARD_BYTES:
            yield from flush(shard)
            shard, symbols, size = [], 0, 0
    yield from flush(shard)


def _item_blocks(items: DataFrame, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    block, words = [], 0
    for row in (items.where("text is not null")
                .select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
                .toLocalIterator()):
        text = row[1].encode()
        block.append((row[0], text))
        words += text.count(b" ") + 1
        if words >= limit:
            yield block
            block, words = [], 0
    yield block


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                       words_per_pass: int = ITEM_WORDS_PER_PASS) -> DataFrame:
    """``docs`` with the columns n_words, hit_spans and hit_items.

    ``hit_spans`` are the merged word ranges (end exclusive) that lie in an
    occurrence of a window of ``window`` consecutive words of some item, or of
    a whole item that has fewer words.  ``hit_items`` are the sorted ids, as
    text, of the items found; a missing id counts as the empty text.

    A null or empty text has no words.  Repeated documents are judged each by
    themselves, repeated items count once, and columns of ``docs`` that have
    one of the three names are replaced.  A benchmark beyond
    ``words_per_pass`` words is searched in several passes.
    """
    spark = docs.sparkSession
    found = (docs.withColumn("n_words", F.lit(0).cast("long"))
             .withColumn("hit_spans", F.lit(None).cast(SPAN_TYPE))
             .withColumn("hit_items", F.lit(None).cast("array<string>")))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for block in _item_blocks(items, words_per_pass):
        shared = spark.sparkContext.broadcast(Phrases(block, window))
        found = found.mapInArrow(partial(_scan, shared=shared), schema)
    return found


def n_hit_words() -> Column:
    """How many words lie in ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"),
                       lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark window."""
    return (n_hit_words() > 0) & (20 * n_hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return filtered(docs, ["n_words", "hit_spans", "hit_items"],
                    lambda d: find_contamination(d, items).where(~is_contaminated()))
