"""Hashing the words and word shingles of one text with numpy.

A word is a run of bytes other than U+0020 and U+0009 to U+000D. Its 64-bit hash is a
polynomial of its bytes, taken from prefix sums over the whole text and then mixed, so one text
costs a few vector operations however many words it has.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SLICE = 1 << 22


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 1 << 12)
_DOWN = _powers(_INVERSE, 1 << 12)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One uint64 per word of `data` (UTF-8), in order; equal words have equal hashes."""
    global _UP, _DOWN
    if not data:
        return np.empty(0, dtype=np.uint64)
    b = np.frombuffer(data, dtype=np.uint8)
    space = np.empty(len(b) + 2, dtype=bool)
    space[0] = space[-1] = True
    space[1:-1] = _IS_SPACE[b]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    if len(b) > len(_UP) and len(_UP) < _SLICE:
        n = min(_SLICE, 1 << len(b).bit_length())
        _UP, _DOWN = _powers(_BASE, n), _powers(_INVERSE, n)
    if len(b) > len(_UP):
        return _long(b, starts, ends)
    total = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum((b.astype(np.uint64) + np.uint64(1)) * _UP[: len(b)], out=total[1:])
    return _mix((total[ends] - total[starts]) * _DOWN[starts])


def _long(b: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same for a text longer than the table of powers: whole words, slice by slice."""
    out, i = [], 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _SLICE, side="right")))
        part = b[at : ends[j - 1]]
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (_powers(_BASE, len(part)), _powers(_INVERSE, len(part)))
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        out.append(_mix((total[ends[i:j] - at] - total[starts[i:j] - at]) * down[starts[i:j] - at]))
        i = j
    return np.concatenate(out)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every `width` neighbouring words; a shorter text counts as one window."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    h = words[:n].copy()
    for k in range(1, width):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return _mix(h)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Hashes of the word shingles of `text` in order, with A to Z folded to lower case."""
    return windows(word_hashes((text or "").encode("utf-8", "replace").lower()), width)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values if len(values) < 2 else values[np.concatenate(([True], values[1:] != values[:-1]))]
