"""Hashes of all words of many texts at once, with array operations on their bytes.

A word is a maximal run of bytes other than space and 0x09 to 0x0D; A-Z count as
a-z.  Its hash is a polynomial of its bytes in 64-bit arithmetic, so that one
running multiplication over a piece of text serves every word in it.
"""

from __future__ import annotations

import numpy as np

#: Bytes of text that are hashed at once.
PIECE = 1 << 20
SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
IS_WORD = ~np.isin(np.arange(256), SPACES)
_random = np.random.default_rng(2024)
#: A random number for every byte; 0 for white space, and lower-case letters' numbers for capitals.
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * IS_WORD
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = np.uint64(0x5851F42D4C957F2D)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_POWERS: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept for later pieces."""
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS[:] = [np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, x))) for x in (BASE, INVERSE)]
    return _POWERS


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit numbers over all of their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in their order, and where each text's words begin (one entry more than texts)."""
    parts = [(t or "").encode() for t in texts]
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        if end < len(data):  # no piece ends inside a word
            spaces = np.flatnonzero(~IS_WORD[data[at:end]])
            while not len(spaces):
                last, end = end, min(len(data), end + PIECE)
                spaces = np.flatnonzero(~IS_WORD[data[last:end]]) + last - at
            end = at + int(spaces[-1]) + 1
        piece = data[at:end]
        inside = IS_WORD[piece]
        first = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if len(first):
            powers, inverses = _powers(max(PIECE, len(piece)))
            sums = np.add.reduceat(BYTE_VALUES[piece] * powers[: len(piece)], first)
            hashes.append(mixed(sums * inverses[first]))
            places.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)
