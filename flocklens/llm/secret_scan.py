"""Find secrets in texts, with a trigram index that spares most texts most rules.

For each rule a Boolean query over trigrams is derived from its pattern: a text
that matches the rule holds all trigrams of one of its alternatives.  Posting lists (trigram, document) of these trigrams are
intersected per alternative, and only the documents that are left are verified
with the pattern.  Rules whose pattern needs no fixed text scan every text.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.literals import mandatory_texts
from flocklens.operators.common import materialize

BLOCK = 256  # pieces whose lengths are summed up at once


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` finds candidates from left to right.  A candidate counts when
    its group number ``value`` (0: all of it) has at least ``least``
    characters.
    """

    kind: str
    pattern: str
    value: int
    least: int

    @property
    def words(self) -> tuple[str, ...]:
        """Fixed texts of which each match holds one, in lower case."""
        return mandatory_texts(self.pattern)


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")


def trigrams(word: str) -> set[str]:
    return {word[k:k + 3] for k in range(len(word) - 2)}


def trigram_query(rule: Rule) -> list[set[str]]:
    """Alternatives, each the trigrams that a matching text must all hold."""
    return [trigrams(word) for word in rule.words]


def posting_lists(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """(trigram, doc_id) for the wanted trigrams, ignoring the case of A-Z."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array(*(F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in sorted(wanted)))
    return lower.select("doc_id", F.explode(F.array_compact(held)).alias("trigram")).distinct()


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and the kinds whose trigram query it satisfies."""
    alternatives = [(rule.kind, grams) for rule in rules for grams in trigram_query(rule)]
    held = F.collect_set("trigram").alias("held")  # no more than the rules' own trigrams
    kinds = F.array(*(F.when(F.size(F.array_intersect(
        "held", F.array(*(F.lit(g) for g in sorted(grams))))) == len(grams), F.lit(kind))
        for kind, grams in alternatives))
    return (postings.groupBy("doc_id").agg(held)
            .select("doc_id", F.array_distinct(F.array_compact(kinds)).alias("kinds"))
            .where(F.size("kinds") > 0))


def _mark(rule: Rule, text: Column) -> Column:
    """Pieces between and inside matches, by turns.

    A match is followed by the mark \\x02 and its value.  The text must not
    hold \\x01 or \\x02 itself.
    """
    pattern = f"({rule.pattern})"
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"\x01$1\x02${rule.value + 1}\x01"))
    return F.split(marked, "\x01", -1)


def _spans(rule: Rule, pieces: Column) -> Column:
    """kind, start and end of the matches among pieces, in characters."""
    lengths = F.transform(pieces, lambda p: F.length(F.substring_index(p, "\x02", 1)).cast("long"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    # Sums of whole blocks keep the start of a late match from adding up all pieces before it.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK)))
    sums = F.transform(blocks, total)

    def span(i: Column) -> Column:
        piece, block = F.get(pieces, i), F.floor(i / BLOCK).cast("int")
        start = (total(F.slice(sums, F.lit(1), block))
                 + total(F.slice(lengths, block * BLOCK + 1, i % BLOCK)))
        return F.when(F.length(F.substring_index(piece, "\x02", -1)) >= rule.least,
                      F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"),
                               (start + F.length(F.substring_index(piece, "\x02", 1)))
                               .alias("end")))

    matches = F.when(F.size(pieces) > 1, F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)))
    return F.array_compact(F.transform(matches, span))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``secrets``: an array of (start, kind, end), one row per document.

    Positions count characters, ends are exclusive.  Secrets are in order of
    their start, then of their rule in ``rules``.  Matches of one kind don't
    overlap; those of different kinds may.  A null or empty text has none.
    Repeated rows are searched each by themselves.
    """
    docs = docs.select("doc_id", "text")
    indexed = tuple(r for r in rules if r.words)
    wanted = set().union(*(g for r in indexed for g in trigram_query(r)))
    found = materialize(candidates(posting_lists(docs, wanted), indexed)
                        .select(F.col("doc_id").alias("candidate"), "kinds"))
    text = F.coalesce(F.col("text"), F.lit(""))
    for mark in "\x01\x02":
        text = F.replace(text, F.lit(mark), F.lit("\x03"))
    texts = (docs.join(found, docs["doc_id"].eqNullSafe(found["candidate"]), "left")
             .select("doc_id", "kinds", text.alias("text")))
    no_pieces = F.array().cast("array<string>")
    pieces = texts.select("doc_id", *(
        (F.when(F.array_contains("kinds", r.kind), _mark(r, F.col("text"))).otherwise(no_pieces)
         if r.words else _mark(r, F.col("text"))).alias(r.kind) for r in rules))
    order = F.array(*(F.lit(r.kind) for r in rules))
    spans = F.concat(*(F.coalesce(_spans(r, F.col(r.kind)), F.array().cast(
        "array<struct<start:bigint,kind:string,end:bigint>>")) for r in rules))
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return pieces.select("doc_id", F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
        .alias("secrets"))


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
