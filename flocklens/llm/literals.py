"""Texts that every match of a regular expression must hold one of.

The expression is taken apart by Python's own parser, so a changed or added
pattern needs no list of words beside it.
"""

from __future__ import annotations

import re._parser as parser
from functools import lru_cache

MOST_TEXTS = 64  # a part of a pattern with more possible texts counts as free text
MOST_LETTERS = 8  # likewise for a character class


def _letters(members: list) -> set[str] | None:
    """The characters of a small class of ASCII characters, in lower case."""
    found: set[str] = set()
    for kind, value in members:
        low, high = value if str(kind) == "RANGE" else (value, value)
        if str(kind) not in ("LITERAL", "RANGE") or high > 127 or high - low >= 2 * MOST_LETTERS:
            return None
        found |= {chr(c).lower() for c in range(low, high + 1)}
    return found if len(found) <= MOST_LETTERS else None


def _part(kind: str, value) -> tuple[set[str] | None, list[set[str]]]:
    """As :func:`_sequence`, for one part of a pattern."""
    if kind == "LITERAL":
        return _letters([(kind, value)]), []
    if kind == "IN":
        return _letters(value), []
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, []
    if kind == "SUBPATTERN":
        return _sequence(value[-1])
    if kind == "BRANCH":
        parts = [_sequence(p) for p in value[1]]
        if all(texts is not None for texts, _ in parts):
            union = set().union(*(texts for texts, _ in parts))
            if len(union) <= MOST_TEXTS:
                return union, []
        needed = [_longest(held) for _, held in parts]
        return None, [set().union(*needed)] if all(needed) else []
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, inner = value
        texts, held = _sequence(inner)
        if least == 0:
            return (texts | {""} if most == 1 and texts is not None else None), []
        return (texts if most == 1 else None), held
    return None, []


def _sequence(parts) -> tuple[set[str] | None, list[set[str]]]:
    """All texts that the parts can match (None: too many), and sets of which one text is always held."""
    run, held, whole = {""}, [], True
    for kind, value in parts:
        texts, inner = _part(str(kind), value)
        held += inner
        if texts is not None and len(run) * len(texts) <= MOST_TEXTS:
            run = {a + b for a in run for b in texts}
        else:
            held.append(run)
            run, whole = texts or {""}, False
    return (run if whole else None), [*held, run]


def _longest(held: list[set[str]]) -> set[str]:
    """The set whose shortest text is longest, then the smallest set; empty if that text is too short."""
    best = max(held, key=lambda texts: (min(map(len, texts), default=0), -len(texts)), default=set())
    return best if min(map(len, best), default=0) >= 3 else set()


@lru_cache
def mandatory_texts(pattern: str) -> tuple[str, ...]:
    """Texts in lower case of which every match holds one, ignoring case; none if there are no such texts.

    Each has at least three characters, and none contains another.
    """
    texts = _longest(_sequence(parser.parse(pattern))[1])
    return tuple(sorted(t for t in texts if not any(o != t and o in t for o in texts)))
