"""Vectorised word hashing over Arrow text columns.

The helpers read the UTF-8 bytes of a whole Arrow batch as one NumPy array and
work through it in pieces cut at white space, so a very long text never needs
temporaries of its own size.  A word is a run of bytes other than space and
tab to carriage return; A-Z counts as a-z.  Hashes depend on the bytes alone,
so every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_POSITIONS = 1 << 12


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit numbers for ``seed``."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


_BYTE_CODE = seeded(256, 11) | np.uint64(1)
_POSITION_CODE = seeded(_POSITIONS, 12) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``len + 1`` offsets of its rows; NULL is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offs[0]:offs[-1]], offs - offs[0]


def pieces(data: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about ``size`` bytes, each ending at white space or at the end."""
    start, n = 0, len(data)
    while start < n:
        end = min(start + size, n)
        while end < n:
            gaps = np.flatnonzero(SPACE[data[end:end + size]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + size, n)
        yield start, end
        start = end


def token_starts(kind: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Positions where a token begins: a run of bytes of one kind other than 0, within one row."""
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    firsts = row_starts[row_starts < len(kind)]
    begins[firsts] = kind[firsts] != 0
    return np.flatnonzero(begins)


def token_hashes(part: np.ndarray, begins: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every token that starts at ``begins``; bytes not ``inside`` one don't count."""
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    first = np.concatenate([[0], begins])
    place = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
    codes = _BYTE_CODE[part] * _POSITION_CODE[place % _POSITIONS] + (place // _POSITIONS).astype(np.uint64)
    codes[~inside] = 0
    return mix64(np.add.reduceat(codes, begins))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word and, for each row, the index of its first word (``len + 1`` values)."""
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for lo, hi in pieces(data):
        part = LOWER[data[lo:hi]]
        inside = ~SPACE[part]
        begins = token_starts(inside.view(np.uint8), row_starts(offsets, lo, hi))
        hashes.append(token_hashes(part, begins, inside))
        starts.append(begins + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def row_starts(offsets: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Where rows start within the bytes ``lo`` to ``hi``, counted from ``lo``."""
    return offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
