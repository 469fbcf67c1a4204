"""Hashed word shingles of text columns: sets, set digests and MinHash collections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerloom.llm.text_arrays import mix64, seeded, utf8, word_hashes

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` that hold about ``size`` bytes of text each."""
    _, offsets = utf8(batch.column(text))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and the ``len + 1`` offsets of the rows.

    A row with fewer words than a shingle has its whole sequence as its one
    shingle; a row without words has none.
    """
    hashes, firsts = word_hashes(*utf8(texts))
    count = np.diff(firsts)
    code = seeded(words, 21) | np.uint64(1)
    windows = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for k in range(words):
        windows += hashes[k:k + len(windows)] * code[k]
    size = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(size)])
    out = np.zeros(at[-1], dtype=np.uint64)
    long_rows = np.flatnonzero(count >= words)
    out[ranges(at[long_rows], size[long_rows])] = windows[ranges(firsts[long_rows], size[long_rows])]
    for row in np.flatnonzero((count > 0) & (count < words)):
        own = hashes[firsts[row]:firsts[row + 1]]
        out[at[row]] = (own * code[:len(own)]).sum() + np.uint64(len(own))
    out = mix64(out)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        out[a:b].sort()
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[at[:-1][size > 0]] = True
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[at]


def set_digests(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit digests per row that depend on the set alone; 0 for an empty set."""
    filled = np.flatnonzero(np.diff(offsets))
    out = []
    for seed in seeded(2, 22):
        digest = np.zeros(len(offsets) - 1, dtype=np.uint64)
        if len(filled):
            digest[filled] = np.add.reduceat(mix64(values ^ seed), offsets[filled])
        out.append(digest)
    return out


def minhash_collections(values: np.ndarray, offsets: np.ndarray, collections: int, depth: int) -> np.ndarray:
    """One key per row and collection, made of ``depth`` minhashes; rows without shingles get 0."""
    filled = np.flatnonzero(np.diff(offsets))
    keys = np.zeros((len(offsets) - 1, collections), dtype=np.uint64)
    if not len(filled):
        return keys
    seeds = seeded(collections * depth, 23)
    for c in range(collections):
        key = np.zeros(len(filled), dtype=np.uint64)
        for seed in seeds[c * depth:(c + 1) * depth]:
            hashed = (values ^ seed) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(32)
            hashed *= np.uint64(0xD6E8FEB86659FD93)
            key = mix64(key + np.minimum.reduceat(hashed, offsets[filled]))
        keys[filled, c] = key
    return keys
