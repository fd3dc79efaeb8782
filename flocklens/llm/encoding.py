"""Encode whole texts with a tokenizer file, reusing the ids of words seen before.

A single space between two other characters always starts a new word for the
tokenizers used here, so a text can be cut there and each piece encoded by
itself.  Many texts are cut at once and every distinct piece among them is
encoded once; frequent pieces are kept for later texts.  Texts where the cut isn't
safe (runs of white space, special-token strings) are encoded whole.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from flocklens.llm.slices import slices

CACHE_ENTRIES = 300_000  # of words and of pieces, each about 120 bytes

# How byte-level tokenizers split text into words when their file names no pattern.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                    r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Byte-level models know each byte by a printable character: its own, or the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_NEW = object()  # marks a piece that isn't kept yet

# Many texts are split into words as one, each with this at its end.  No piece holds a zero or
# ends with white space, so it never merges with a word.  Normalizing may make the \n a space.
TEXT_END, TEXT_ENDS = "\n\0", ("\n\0", " \0")

SLICE_BYTES = 4 << 20  # the longer the slice, the fewer words are encoded again


class _Words(dict):
    """Ids of one word of the tokenizer's word pattern."""

    def __init__(self, owner: "Encoder"):
        super().__init__()
        self.owner = owner

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            chars = word.replace(" ", chr(BYTE_CHARS[32]))
        else:
            chars = word.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = array(self.owner.typecode, [t.id for t in self.owner.model.tokenize(chars)]).tobytes()
        if len(self) < self.owner.cache_entries:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of texts as packed little-endian integers of ``id_bytes`` bytes.

    Two-byte ids when the vocabulary fits them, else four-byte ids.  A task makes
    its own encoder, so its caches don't outlive it in a reused worker.
    """

    def __init__(self, path: str, cache_entries: int = CACHE_ENTRIES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache_entries = cache_entries
        self.model = self.tokenizer.model
        self.split = regex.compile(r"\s\0|" + word_pattern(self.tokenizer.to_str())).findall
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else None
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.id_bytes = id_bytes(self.tokenizer.get_vocab_size())
        self.typecode = "H" if self.id_bytes == 2 else "I"
        self.words = _Words(self)
        self.words.update(dict.fromkeys(TEXT_ENDS, b"\xff" * self.id_bytes))  # no token's id
        self.pieces: dict[str, bytes | None] = {}

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        for a, b in slices(texts, SLICE_BYTES):
            yield from self._encode_chunk(
                texts.slice(a, b - a).cast(pa.large_string()).fill_null(""))

    def _encode_chunk(self, texts: pa.Array) -> Iterator[bytes]:
        cut = pc.split_pattern(texts, " ")
        bounds = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        codes = coded.indices.to_numpy()
        counts = np.bincount(codes, minlength=len(coded.dictionary))
        known = self._known(coded.dictionary.to_numpy(zero_copy_only=False).tolist(),
                            (counts > 1).tolist())
        # Taken in the order of the texts, the ids of all pieces lie one after the other.
        ids = pa.array(known, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:]
        joined = memoryview(ids.buffers()[2] or b"")
        unsafe = np.concatenate([[0], np.cumsum(ids.is_null().to_numpy(zero_copy_only=False))])
        first, last = bounds[:-1] + 1, bounds[1:]
        whole = unsafe[last] > unsafe[first]
        for special in self.special:
            whole |= pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
        heads = self._encode_pieces(cut.values.take(pa.array(bounds[:-1])).to_pylist(), "")
        for k, (head, a, b, all_at_once) in enumerate(zip(
                heads, ends[first].tolist(), ends[last].tolist(), whole.tolist())):
            if all_at_once or head is None:
                yield self.whole(texts[k].as_py())
            else:
                yield head + joined[a:b]

    def _known(self, pieces: list[str], frequent: list[bool]) -> list[bytes | None]:
        """Ids of pieces that follow a space; the frequent ones are kept."""
        known = [self.pieces.get(p, _NEW) for p in pieces]
        new = [k for k, ids in enumerate(known) if ids is _NEW]
        for k, ids in zip(new, self._encode_pieces([pieces[k] for k in new], " ")):
            known[k] = ids
            if frequent[k] and len(self.pieces) < self.cache_entries:
                self.pieces[pieces[k]] = ids
        return known

    def _encode_pieces(self, pieces: list[str], lead: str) -> list[bytes | None]:
        """Ids of each piece after ``lead``; None for a piece that can't stand alone."""
        safe = [p != "" and p == p.strip() and "\0" not in p for p in pieces]
        text = "".join([f"{lead}{p}{TEXT_END}" for p, ok in zip(pieces, safe) if ok])
        if self.normalize and text:
            text = self.normalize(text)
        ids = b"".join(map(self.words.__getitem__, self.split(text)))
        numbers = np.frombuffer(ids, self.typecode)
        ends = np.flatnonzero(numbers == np.iinfo(numbers.dtype).max) * self.id_bytes
        bounds = zip([0, *(ends + self.id_bytes).tolist()], ends.tolist())
        found = (ids[a:b] for a, b in bounds)
        return [next(found) if ok else None for ok in safe]

    def whole(self, text: str) -> bytes:
        return array(self.typecode,
                     self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def word_pattern(tokenizer_json: str) -> str:
    """The pattern by which a tokenizer splits text before merging bytes."""
    found = json.loads(tokenizer_json)["pre_tokenizer"]
    for step in found.get("pretokenizers", [found]):
        if step["type"] == "Split":
            return step["pattern"]["Regex"]
    return BYTE_LEVEL_WORDS


def id_bytes(vocabulary: int) -> int:
    """Bytes that one id of a vocabulary of this size takes in packed form."""
    return 2 if vocabulary < 1 << 16 else 4
