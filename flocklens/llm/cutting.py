"""Cutting-stock planning: which sizes to put together so that little room is left.

Column generation: a linear program spreads demand over packing patterns, and
a knapsack over its dual prices finds the next pattern worth adding.  The plan
depends on the histogram of sizes only, never on the number of items.
"""

from __future__ import annotations

import numpy as np

GAP = 1e-3  # stop when the plan is proven to be within this share of the best one
STEP_GAIN = 1e-4  # or when as many steps as there are sizes save less than this share
REFRESH = 64  # basis changes between fresh inversions, against rounding errors


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits ``room`` (unbounded knapsack)."""
    order = np.argsort(sizes)
    sizes_up, prices_up = sizes[order], prices[order]
    fits = np.searchsorted(sizes_up, np.arange(room + 1), side="right")
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        value[c] = value[c - 1]
        if fits[c]:
            gains = value[c - sizes_up[:fits[c]]] + prices_up[:fits[c]]
            k = int(gains.argmax())
            if gains[k] > value[c] + 1e-12:
                value[c], choice[c] = gains[k], k
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            pattern[order[choice[c]]] += 1
            c -= sizes_up[choice[c]]
    return float(value[room]), pattern


def fractional_plan(sizes: np.ndarray, demand: np.ndarray,
                    room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, in fractions."""
    m = len(sizes)
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(patterns))
    # A slightly uneven demand keeps the simplex method from cycling on ties.
    wanted = demand * (1 + 1e-7 * np.arange(1, m + 1) / m)
    least, idle, step = np.inf, 0, 0
    while True:
        step += 1
        amounts = inverse @ wanted
        if amounts.sum() < least * (1 - STEP_GAIN):
            least, idle = amounts.sum(), 0
        idle += 1
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(np.maximum(prices, 0), sizes, room)
        if value <= 1 + GAP or idle > m:  # total / value is a lower bound of the best total
            break
        change = inverse @ pattern
        usable = change > 1e-9
        ratios = np.where(usable, np.maximum(amounts, 0) / np.where(usable, change, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out] = pattern
        if step % REFRESH:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(patterns)
    return patterns, np.maximum(amounts, 0)


def packing_plan(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns and their whole numbers of copies, for exactly the items of ``histogram``.

    The fractional plan is rounded down; the few items left over (no more than
    some per size) go, largest first, to the fullest pattern that has room.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram, reverse=True))
    left = np.array([histogram[s] for s in sizes], dtype=np.int64)
    patterns, amounts = fractional_plan(sizes, left.astype(float), room)
    plan = []
    for k in np.argsort(-amounts):
        used = np.rint(patterns[:, k]).astype(np.int64)
        inside = used > 0
        copies = min(int(amounts[k] + 1e-6), int((left[inside] // used[inside]).min()))
        if copies > 0:
            left -= copies * used
            plan.append(({int(sizes[i]): int(used[i]) for i in np.flatnonzero(used)}, copies))
    open_bins: dict[int, list[dict[int, int]]] = {}
    for size, count in zip(sizes.tolist(), left.tolist()):
        for _ in range(count):
            free = min((f for f in open_bins if f >= size), default=room)
            content = open_bins[free].pop() if free in open_bins else {}
            if free in open_bins and not open_bins[free]:
                del open_bins[free]
            content[size] = content.get(size, 0) + 1
            open_bins.setdefault(free - size, []).append(content)
    return plan + [(content, 1) for contents in open_bins.values() for content in contents]
