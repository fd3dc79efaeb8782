"""Cheapest edits that bring a sequence of chat turns into order, run by run.

A conversation is in order when its role initials read ``(s?(ua)+)?``.  A turn
can be kept, get another role, or be deleted, and turns can be inserted.  What
one turn does to the cost of being in each state is a small matrix; equal turns
in a row are one power of it, so a run of n turns takes about log n steps.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

ROLES = "sua?"  # initials of the roles; ? stands for all others
SOUND, TRUNCATED, DELETED = range(3)
KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1

# States: nothing yet, after the system's, the user's, the assistant's turn.
STATES = range(4)
START, USER, ASSISTANT = 0, 2, 3
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or changed turn leads
NEVER = 1 << 60
FINISH = (0, 2 * INSERT, INSERT, 0)  # cost of the turns that are missing at the end

LEGAL = {"su", "ua", "au"}

Costs = tuple[int, ...]


def symbol(role: int, fault: int) -> str:
    """One character for a turn: position of its initial in ``ROLES``, and its fault."""
    return chr(ord("a") + 3 * role + fault)


@lru_cache(None)
def _read(turn: str) -> tuple[str, int]:
    role, fault = divmod(ord(turn) - ord("a"), 3)
    return ROLES[role], fault


@lru_cache(None)
def choices(turn: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Letter, cost and next state of all edits that use up a turn, in order of their letters."""
    role, fault = _read(turn)
    found = [("D", DELETE, state)]
    if fault != DELETED:
        extra = LEFT_TRUNCATED * (fault == TRUNCATED)
        if role == "s" and state == START:
            found.append(("K", KEEP + extra, 1))
        if role == "ua"[state == USER]:
            found.append(("K", KEEP + extra, NEXT[state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return tuple(found)


def _times(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in STATES) for row in a)


def _before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(map(int.__add__, row, after)) for row in matrix)


@lru_cache(None)
def power(turn: str, k: int) -> tuple[Costs, ...]:
    """Costs from state to state over 2**k equal turns."""
    if k:
        return _times(power(turn, k - 1), power(turn, k - 1))
    rows = []
    for state in STATES:
        row, spent = [NEVER] * 4, 0
        for _ in range(3):  # a third inserted turn would lead back to the state after the first
            for _, cost, then in choices(turn, state):
                row[then] = min(row[then], spent + cost)
            state, spent = NEXT[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _blocks(turns: str) -> list[tuple[str, int]]:
    """Runs of equal turns, each cut into powers of two."""
    return [(turn, k) for turn, run in groupby(turns) for n in [sum(1 for _ in run)]
            for k in range(n.bit_length()) if n >> k & 1]


def transition(turns: str) -> tuple[Costs, ...]:
    """Costs from state to state over a sequence of turns."""
    found = tuple(tuple(NEVER * (i != j) for j in STATES) for i in STATES)
    for turn, k in _blocks(turns):
        found = tuple(tuple(min(c, NEVER) for c in row) for row in _times(found, power(turn, k)))
    return found


def costs_before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Cost from each state to the end, before the turns of ``matrix``."""
    return _before(matrix, after)


@lru_cache(4096)
def _unroll(turn: str, k: int, state: int, after: Costs) -> tuple[str, int]:
    if k:
        middle = _before(power(turn, k - 1), after)
        first, state = _unroll(turn, k - 1, state, _level(middle))
        second, state = _unroll(turn, k - 1, state, after)
        return first + second, state
    letters, before = "", _before(power(turn, 0), after)
    while True:
        options = [(letter, cost + after[then], then, True) for letter, cost, then in choices(turn, state)]
        options.append(("I", INSERT + before[NEXT[state]], NEXT[state], False))
        letter, state, used = min((o[0], o[2], o[3]) for o in options if o[1] == before[state])
        letters += letter
        if used:
            return letters, state


def _level(costs: Costs) -> Costs:
    """The same differences with a least cost of 0, so that equal cases meet in the cache."""
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(turns: str, state: int, after: Costs, last: bool) -> tuple[str, int]:
    """The first in ASCII order of the cheapest edit sequences, and the state it ends in.

    ``after`` has the cost from each state to the end of the conversation;
    ``last`` tells that the conversation ends here.
    """
    blocks, ahead = _blocks(turns), [after]
    for turn, k in reversed(blocks[1:]):
        ahead.append(_before(power(turn, k), ahead[-1]))
    parts = []
    for (turn, k), costs in zip(blocks, reversed(ahead)):
        letters, state = _unroll(turn, k, state, _level(costs))
        parts.append(letters)
    while last and FINISH[state]:
        parts.append("I")
        state = NEXT[state]
    return "".join(parts), state


def illegal_pairs(turns: str) -> int:
    """Neighbours whose role initials don't follow each other in an orderly conversation."""
    runs = [(_read(turn)[0], sum(1 for _ in run)) for turn, run in groupby(turns)]
    return (sum(n - 1 for _, n in runs)
            + sum(a + b not in LEGAL for (a, _), (b, _) in zip(runs, runs[1:])))
