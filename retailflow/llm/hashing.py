"""Fast word hashing over Arrow text columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32

# Bytes that belong to words: letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
# Bytes that belong to words separated by ASCII white space only.
SOLID = np.array([not (c == 32 or 9 <= c <= 13) for c in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (in place)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


class Words(NamedTuple):
    """Words of consecutive texts: hashes, words per text, and byte bounds within the texts."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * CHUNK_BYTES + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            cls.up, cls.down = (np.cumprod(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(b)))
                                for b in (_BASE, inverse))
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def split_words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> Words:
    """The words of consecutive texts with a 64-bit hash each; A-Z count as a-z."""
    at = bounds - bounds[0]
    part = data[bounds[0]:bounds[-1]]
    if not len(part):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(at) - 1, np.int64), none, none)
    up, down = _Powers.upto(len(part) + 1)
    held = inside[part]
    edge = np.zeros(len(part) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(held & (edge[:-1] | ~np.concatenate([[False], held[:-1]])))
    ends = np.flatnonzero(held & (edge[1:] | ~np.concatenate([held[1:], [False]]))) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[part] * up[:len(part)])])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return Words(mix(hashes), np.diff(np.searchsorted(starts, at)), starts + bounds[0], ends + bounds[0])
