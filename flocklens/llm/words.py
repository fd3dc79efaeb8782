"""Words of a text, as the corpus-wide comparisons here use them.

Letters A-Z count as lower case.  A word is a run of ASCII letters and digits
and of any characters outside ASCII.  Words are UTF-8 bytes: in that form one
table lookup per byte lower-cases a text and blanks everything between words.
"""

from __future__ import annotations

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
               else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """All words of a UTF-8 text in order; none for a missing text."""
    return text.translate(_TABLE).split() if text else []
