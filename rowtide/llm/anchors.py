"""Content anchors: places in texts that equal passages share.

Every window of ``length`` bytes picks one of the short strings inside it, the one with the
smallest hash.  Equal windows pick the same string at the same place, wherever they stand,
so passages can only repeat where their anchors do.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cache

import numpy as np

ANCHOR = 32

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


# Texts are read in pieces of this many windows, so very long ones need no more memory.
PIECE = 1 << 18


@cache
def _powers(factor: int) -> np.ndarray:
    """Powers of ``factor`` modulo 2**64, enough for one piece."""
    out = np.full(PIECE + 4096, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Anchors:
    """One row for each run of windows that share an anchor.

    ``key`` hashes the anchor, ``content`` all bytes that the run's windows cover.  ``text``
    numbers the text, ``start`` is the first window in it, ``count`` the number of windows,
    and the anchor stands ``offset`` bytes after ``start``.
    """

    key: np.ndarray
    content: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    offset: np.ndarray


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int) -> Anchors:
    """The anchors of texts that lie one after another in ``data``, up to ``ends``.

    No window reaches from one text into the next.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    pieces = [
        _anchors(data[at : at + PIECE + length - 1], at, begins, ends, length)
        for at in range(0, max(0, len(data) - length + 1), PIECE)
    ]
    if not pieces:
        return Anchors(*(np.zeros(0, np.int64) for _ in fields(Anchors)))
    return Anchors(*(np.concatenate([getattr(p, f.name) for p in pieces]) for f in fields(Anchors)))


def _anchors(data: np.ndarray, at: int, begins: np.ndarray, ends: np.ndarray, length: int) -> Anchors:
    windows = len(data) - length + 1
    values = _BYTE_VALUES[data]
    hashes, size = values, 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + hashes[size:]
        size *= 2
    hashes = _mix(hashes)

    # Each window's smallest hash, by doubling.
    choices = length - ANCHOR + 1
    least, size = hashes, 1
    while size < choices:
        step = min(size, choices - size)
        least = np.minimum(least[step:], least[:-step])
        size += step

    # A run ends where the smallest hash changes, where its leftmost place drops out, and with its text.
    changed = np.flatnonzero((least[1:] != least[:-1]) | (hashes[: windows - 1] == least[:-1])) + 1
    inside = begins[np.searchsorted(begins, at) : np.searchsorted(begins, at + windows)] - at
    start = np.unique(np.concatenate([[0], changed, inside]))
    text = np.searchsorted(ends, start + at, "right")
    count = np.minimum(np.append(start[1:], windows), ends[text] - at - length + 1) - start
    start, text, count = start[count > 0], text[count > 0], count[count > 0]
    key = least[start]
    offset = np.argmax(np.lib.stride_tricks.sliding_window_view(hashes, choices)[start] == key[:, None], axis=1)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_FACTOR)[: len(data)])])
    covered = (sums[start + count + length - 1] - sums[start]) * _powers(pow(_FACTOR, -1, 2**64))[start]
    content = _mix(covered + count.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    return Anchors(key.view(np.int64), content.view(np.int64), text, start + at - begins[text], count, offset)
