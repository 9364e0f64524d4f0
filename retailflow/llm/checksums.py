"""CRC-32 sums of many words at once, also of words joined into longer strings."""

from __future__ import annotations

import zlib

import numpy as np

SHORT = 32  # longer words are summed one by one
LOWER = np.arange(256, dtype=np.uint8)  # A-Z as a-z, every other byte as it is
LOWER[65:91] += 32


def _table() -> np.ndarray:
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = np.where(c & 1, c >> 1 ^ np.uint32(0xEDB88320), c >> 1)
    return c


_BYTE = _table()
_ONE = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]


def _through(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def _moves() -> tuple[np.ndarray, list[np.ndarray]]:
    """What 0 to 63 zero bytes do to each byte of a sum, and what 64, 128, ... zero bytes do."""
    near = [_ONE]
    for _ in range(64):
        near.append(_BYTE[near[-1] & 255] ^ near[-1] >> 8)
    far = [near.pop()]
    for _ in range(34):
        far.append(_through(far[-1], far[-1]))
    return np.stack(near), far


_NEAR, _FAR = _moves()


def moved(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``moved(sum(a), len(b)) ^ sum(b)`` is the sum of ``a + b``."""
    low = sizes & 63
    out = (_NEAR[low, 0, sums & 255] ^ _NEAR[low, 1, sums >> 8 & 255]
           ^ _NEAR[low, 2, sums >> 16 & 255] ^ _NEAR[low, 3, sums >> 24])
    for bit in range(6, int(sizes.max(initial=0)).bit_length()):
        some = np.flatnonzero(sizes >> bit & 1)
        out[some] = _through(_FAR[bit - 6], out[some])
    return out


def word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 sum of ``data[start:end]`` for every pair of bounds."""
    sizes = ends - starts
    sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.arange(len(starts))
    for k in range(SHORT):
        left = left[sizes[left] > k]
        c = sums[left]
        sums[left] = _BYTE[(c ^ data[starts[left] + k]) & 255] ^ c >> 8
    sums = ~sums
    for i in np.flatnonzero(sizes > SHORT):
        sums[i] = zlib.crc32(np.ascontiguousarray(data[starts[i]:ends[i]]))
    return sums


def runs(held: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes in consecutive texts, and the runs of each text.

    ``at`` holds the texts' bounds; a run never crosses one.
    """
    edge = np.zeros(len(held) + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(held & (edge[:-1] | ~np.concatenate([[False], held[:-1]])))
    ends = np.flatnonzero(held & (edge[1:] | ~np.concatenate([held[1:], [False]]))) + 1
    return starts, ends, np.diff(np.searchsorted(starts, at))
