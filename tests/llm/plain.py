"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(A_TO_Z))


def contamination(text: str | None, items: list[tuple[str, str | None]], window: int = 13):
    """n_words, n_hit and the sorted ids of items with a window in the text."""
    found, hit, named = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        for k in range(max(1, len(parts) - window + 1) if parts else 0):
            piece = parts[k:k + window]
            for at in range(len(found) - len(piece) + 1):
                if found[at] == piece[0] and found[at:at + len(piece)] == piece:
                    hit.update(range(at, at + len(piece)))
                    named.add(item_id)
    return len(found), len(hit), sorted(named)


ASSIGN = re.compile(
    r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")


def secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """Start, order of the kind, kind, end of each base secret."""
    text = text or ""
    return sorted(
        [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        + [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        + [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24])


def exact_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    """doc_id to the id that stays, the size of the group and the digest."""
    groups: dict[str, list[tuple[int, int]]] = {}
    keys = {}
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keys[doc_id] = hashlib.sha256(plain.encode()).hexdigest()
        groups.setdefault(keys[doc_id], []).append((-len(text or ""), doc_id))
    return {d: (min(groups[k])[1], len(groups[k]), k) for d, k in keys.items()}


def gram_set(text: str | None, n: int = 5) -> frozenset[tuple[str, ...]]:
    found = words(text)
    return frozenset(tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))
                     ) if found else frozenset()


def near_groups(rows: list[tuple[int, str | None]], threshold: float = 0.8):
    """doc_id to its class and number of links, from all pairs."""
    sets = {d: gram_set(t) for d, t in rows}
    root, links = {d: d for d in sets}, dict.fromkeys(sets, 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and both >= threshold * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (find(d), links[d]) for d in ids}


def ids_crc32(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]):
    """host, path, rule and verdict."""
    if not url or "://" not in url:
        host, path = "", ""
    else:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(A_TO_Z)
    best = min(((-len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)), default=None)
    return host, path, best[1] if best else None, best[2] if best else "allow"


def vector_codes(rows, parts: int, entries: int, rounds: int):
    """Code and error by vec_id, and the codebooks, all distances computed one by one."""
    whole = {v: [math.floor(256 * x) for x in vector] for v, vector in rows
             if vector and all(x is not None and math.isfinite(x) for x in vector)}
    width = len(next(iter(whole.values()))) // parts
    cut = {v: [c[p * width:(p + 1) * width] for p in range(parts)] for v, c in whole.items()}
    books = [[cut[v][p] for v in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut:
                own[nearest(cut[v][p], book)[1]].append(cut[v][p])
            books[p] = [[sum(c) // len(c) for c in zip(*o)] if o else e for o, e in zip(own, book)]
    found = {v: [nearest(c[p], books[p]) for p in range(parts)] for v, c in cut.items()}
    return {v: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for v, f in found.items()}, books


def repaired(rows: list[tuple[int | None, str, str]]):
    """Faults, cost, audit and digest of one conversation, by trying every edit at every turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    # best[state]: cost, edits and lines from here to the end; states are the initials so far.
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def with_inserts(best):
        for _ in range(3):
            for state in following:
                for role in following[state].replace("s", ""):
                    cost, audit, lines = best[role]
                    best[state] = min(best[state], (cost + 2, "I" + audit, [names[role] + ":"] + lines))
        return best

    never = (10 ** 9, "", [])
    best = with_inserts({"": (0, "", []), "a": (0, "", []), "s": never, "u": never})
    for (_, role, text), fault in zip(reversed(rows), reversed(faults)):
        now = {}
        for state in following:
            options = [(best[state][0] + 3, "D" + best[state][1], best[state][2])]
            for then in following[state]:
                if fault in (None, "truncated"):
                    cost, audit, lines = best[then]
                    cost += fault == "truncated"
                    if role[:1] == then:
                        options.append((cost, "K" + audit, [f"{role}:{text}"] + lines))
                    if then != "s":
                        options.append((cost + 2, "R" + audit, [f"{names[then]}:{text}"] + lines))
            now[state] = min(options)
        best = with_inserts(now)
    cost, audit, lines = best[""]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


PERSONAL = [re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")]


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind (e-mail, IP, card, phone) and end of what the patterns find."""
    found = []
    for kind, pattern in enumerate(PERSONAL):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
                    or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)
