"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what has the full form.  Other mentions (a number without its
country code, two card numbers side by side, an address cut short) are judged by
a skip-chain field that learns from the patterns' own finds: by their shape, the
words around them, and the same number or name elsewhere in the document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.skipchain import BUCKETS, UNKNOWN, SkipChain
from flocklens.llm.slices import slices

KINDS = ("email", "ip", "card", "phone")
MAX_DOCUMENTS = 20_000  # documents used for fitting, picked by a hash of their id
MAX_MENTIONS = 30_000  # of their mentions, picked by a hash as well
MIN_CHANCE = 0.9  # of a mention to be personal data

SPAN = "struct<start:bigint,kind:string,end:bigint,inferred:boolean>"
_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()),
                   ("inferred", pa.bool_())])

# The part from the @ on; what stands before it is taken from right to left.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
HANDLE = re.compile(r"@[A-Za-z0-9.-]++")

# Digits are taken whole, so a long run of them is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9A-Za-z])(?<![0-9][.-])(?:(?:\+?[0-9]{1,3} ?)?\([0-9]{1,5}\) ?)?"
                    r"[0-9]++(?:[.-][0-9]++)*+(?![0-9A-Za-z])")
NOT_DIGITS = re.compile(r"[^0-9]+")
LAST_WORD, NEXT_WORD = re.compile(r"(\w+)\W*\Z"), re.compile(r"\W*(\w+)")
N_FEATURES = 6  # of each mention
CONTEXT = 24  # characters on both sides in which the next word is looked for

Span = tuple[int, int, int]  # start, position of the kind in KINDS, end


def _addresses(text: str, rest: re.Pattern) -> Iterator[tuple[int, int]]:
    free = 0
    for m in rest.finditer(text):
        start = free + len(text[free:m.start()].rstrip(LOCAL))
        if start < m.start():
            yield start, m.end()
            free = m.end()
        else:
            free = m.start() + 1


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind.  Spans of different kinds may overlap."""
    found = [(a, 0, b) for a, b in _addresses(text, DOMAIN)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if _octets(m[0])]
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def other_mentions(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Numbers of 7 to 19 digits and names with an @ that no span touches."""
    mentions = [*_addresses(text, HANDLE)] if "@" in text else []
    mentions += [m.span() for m in NUMBER.finditer(text) if m.end() - m.start() >= 7
                 and 7 <= len(NOT_DIGITS.sub("", m[0])) <= 19]
    free, last, ahead = [], 0, 0
    for start, end in sorted(mentions):
        while ahead < len(spans) and spans[ahead][0] < end:
            last = max(last, spans[ahead][2])
            ahead += 1
        if start >= last:
            free.append((start, end))
            last = end
    return free


def _key(mention: str) -> str:
    """Mentions with the same key are likely the same number or name."""
    if "@" in mention:
        return mention[:mention.index("@")].lower()
    return NOT_DIGITS.sub("", mention)[-7:]


def _features(text: str, start: int, end: int) -> list[int]:
    """Shape, check digits and surrounding words, none of which a pattern insists on alone."""
    mention = text[start:end]
    digits = NOT_DIGITS.sub("", mention)
    if "@" in mention:
        shape = f"@{mention.partition('@')[2].count('.')}"
    else:
        shape = "-".join(str(len(p)) for p in NOT_DIGITS.split(mention) if p)
    valid = (mention.count(".") == 3 and _octets(mention) if "." in mention and "@" not in mention
             else len(digits) >= 14 and luhn(digits))
    before = LAST_WORD.search(text[max(0, start - CONTEXT):start])
    after = NEXT_WORD.match(text[end:end + CONTEXT])
    return [zlib.crc32(f"{name}={value}".encode()) % BUCKETS for name, value in (
        ("all", ""), ("shape", shape), ("digits", min(len(digits), 20)), ("valid", valid),
        ("before", before and before[1].lower()), ("after", after and after[1].lower()))]


class _Graph:
    """Mentions of many texts with their features, known labels and links."""

    def __init__(self):
        self.features, self.known, self.neighbours, self.repeats = [], [], [], []

    def add(self, text: str, spans: list[Span], free: list[tuple[int, int]]) -> list[int]:
        """Add one text; numbers of the free mentions."""
        mentions = sorted([(a, b, kind + 1) for a, kind, b in spans] + [(*m, UNKNOWN) for m in free])
        first, numbers = {}, []
        for k, (start, end, label) in enumerate(mentions):
            number = len(self.known)
            self.features.append(_features(text, start, end))
            self.known.append(label)
            if k:
                self.neighbours.append((number - 1, number))
            hub = first.setdefault(_key(text[start:end]), number)
            if hub != number:
                self.repeats.append((hub, number))
            if label == UNKNOWN:
                numbers.append(number)
        return numbers

    def arrays(self) -> tuple[np.ndarray, ...]:
        pairs = (np.array(p, np.int64).reshape(-1, 2) for p in (self.neighbours, self.repeats))
        return (np.array(self.features, np.int64).reshape(-1, N_FEATURES),
                np.array(self.known, np.int64), *pairs)


def _texts(column: pa.Array) -> Iterator[list[str]]:
    for a, b in slices(column):
        yield [t or "" for t in column.slice(a, b - a).to_pylist()]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mentions with their own and their neighbours' labels; 0 stands for no personal data.

    A free mention that repeats one found by a pattern gets that one's label.
    """
    names = ["features", "label", "before", "after", "same"]
    for batch in batches:
        for texts in _texts(batch.column(0)):
            graph = _Graph()
            for text in texts:
                spans = pattern_spans(text)
                graph.add(text, spans, other_mentions(text, spans))
            features, labels, neighbours, repeats = graph.arrays()
            labels = np.maximum(labels, 0)
            first, again = repeats.T
            np.maximum.at(labels, first, np.where(labels[first] == 0, labels[again], 0))
            labels[again] = np.where(labels[again] == 0, labels[first], labels[again])
            before, after, same = np.full((3, len(labels)), UNKNOWN)
            before[neighbours[:, 1]] = labels[neighbours[:, 0]]
            after[neighbours[:, 0]] = labels[neighbours[:, 1]]
            same[first], same[again] = labels[again], labels[first]
            yield pa.record_batch([pa.array(list(features), pa.list_(pa.int64())),
                                   *map(pa.array, (labels, before, after, same))], names)


def fit_personal_data(docs: DataFrame) -> SkipChain:
    """Learn from what the patterns find in a sample of ``docs`` (doc_id and text).

    Without any mention all labels stay equally likely, and nothing is inferred.
    """
    docs = docs.select("doc_id", "text")
    picked = (docs.where("doc_id is not null").select(F.col("doc_id").alias("picked"))
              .orderBy(F.xxhash64("picked"), "picked").limit(MAX_DOCUMENTS).distinct())
    found = (docs.join(F.broadcast(picked), F.col("doc_id") == F.col("picked"), "left_semi")
             .select("text").mapInArrow(_examples, "features array<long>, label long, before long, "
                                                   "after long, same long"))
    rows = found.orderBy(F.xxhash64(*found.columns), *found.columns).limit(MAX_MENTIONS).toPandas()
    model = SkipChain(len(KINDS) + 1)
    if len(rows):
        model.fit(np.stack(rows["features"].to_numpy()),
                  *(rows[c].to_numpy(np.int64) for c in found.columns[1:]))
    return model


def _find(columns: Iterator[pa.Array], shared) -> Iterator[pa.Array]:
    model: SkipChain = shared.value
    for column in columns:
        found: list[list[tuple]] = []
        for texts in _texts(column):
            graph, open_ = _Graph(), []
            for text in texts:
                spans = pattern_spans(text)
                free = other_mentions(text, spans)
                own = [(a, kind, b, False) for a, kind, b in spans]
                found.append(own)
                if free:
                    open_ += zip([own] * len(free), free, graph.add(text, spans, free))
            if open_:
                chances = model.chances(*graph.arrays())
                for own, (start, end), number in open_:
                    label = int(chances[number, 1:].argmax())
                    if chances[number, label + 1] >= MIN_CHANCE:
                        own.append((start, label, end, True))
        yield pa.array([[{"start": a, "kind": KINDS[kind], "end": b, "inferred": inferred}
                         for a, kind, b, inferred in sorted(own)] for own in found], pa.list_(_SPAN))


def find_personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``doc_id`` and ``personal_data``: (start, kind, end, inferred) of each span, by start.

    Positions count characters, ends are exclusive.  Spans of the patterns are
    always there; ``inferred`` ones come from the model and touch none of them.
    A null or empty text has none.  Repeated rows are searched each by themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"array<{SPAN}>")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _find(texts, shared)

    return docs.select("doc_id", find("text").alias("personal_data"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas; inferred kinds end in a question mark."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.concat(s["kind"], F.when(s["inferred"], "?").otherwise("")),
        s["start"].cast("string"), s["end"].cast("string"))), ",")
