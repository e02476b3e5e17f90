"""Words and byte blocks of whole texts, shared by the corpus operators.

Texts arrive as UTF-8 bytes (a Spark string cast to binary), so that lower-casing and
splitting run at the speed of ``bytes.translate`` whatever the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def keep_bytes(kept: bytes) -> bytes:
    """A translation table: A-Z to a-z, then every ASCII byte outside ``kept`` to a blank."""
    lower = bytes(range(256)).lower()
    return bytes(b if b >= 128 or b in kept else 32 for b in lower)


#: Words are runs of ASCII letters, digits and any character beyond ASCII.
WORD_BYTES = keep_bytes(LETTERS + DIGITS)
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, cut at blanks, so that arrays made from a
    part stay small however long the text is."""
    start = 0
    while len(text) - start > size:
        cut = text.find(b" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes | None, table: bytes = WORD_BYTES) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; ``table`` maps what parts words to blanks."""
    if not text:
        return np.empty(0, np.uint64)
    found = []
    for part in pieces(text.translate(table)):
        data = np.frombuffer(b" " + part + b" ", np.uint8)
        gap = data == 32
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not len(edges):
            continue
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        offset = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
        powers = np.multiply.accumulate(np.full(int(offset.max()) + 1, _BASE, np.uint64))
        values = np.where(gap, np.uint64(0), mix(data.astype(np.uint64) + np.uint64(1)) * powers[offset])
        found.append(mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)
