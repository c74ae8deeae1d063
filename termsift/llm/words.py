"""Words and shingles of Arrow text columns as 64-bit hashes, vectorised over bytes.

A word is a maximal run of characters other than space, tab and the line
breaks (``\\t \\n \\v \\f \\r``); A-Z count as a-z.  Hashes are the same in
every process, so tasks on different machines agree.  Two different words
share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: keeps the working arrays in cache and bounds memory
# (a longer text is hashed alone).
CHUNK_BYTES = 1 << 20

def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the ``n + 1`` offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Hashes the words of text columns; one instance serves one task.

    While a chunk is used, ``data``, ``starts`` and ``ends`` are its bytes and
    where its words begin and end.
    """

    def __init__(self) -> None:
        seed = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.value = mix(seed)
        self.value[65:91] = self.value[97:123]
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self._grow(CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        base = 0x9DDFEA08EB382D69
        for name, factor in (("power", base), ("inverse", pow(base, -1, 1 << 64))):
            steps = np.full(n + 1, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def chunks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, word hashes, row offsets into them)`` for runs of rows."""
        data, offsets = text_bytes(texts)
        row = 0
        while row < len(offsets) - 1:
            end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, row + 1), len(offsets) - 1)
            part = data[offsets[row] : offsets[end]]
            yield row, *self._words(part, offsets[row : end + 1] - offsets[row])
            row = end

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n >= len(self.power):
            self._grow(n)
        gap = np.ones(n + 1, bool)
        np.take(self.space, data, out=gap[:n])
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        before = np.empty(n, bool)
        if n:
            before[0] = True
            np.logical_or(gap[: n - 1], cut[1:n], out=before[1:])
        starts = np.flatnonzero(~gap[:n] & before)
        ends = np.flatnonzero(~gap[:n] & (gap[1:] | cut[1:])) + 1
        self.data, self.starts, self.ends = data, starts, ends
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverse[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words of each row, in order, and row offsets.

    A row with one to ``k - 1`` words has one shingle, the whole row; a row
    without words has none.
    """
    n, counts = len(hashes), np.diff(offsets)
    factor = np.uint64(0x2545F4914F6CDD1D)
    whole = np.zeros(max(n - k + 1, 0), np.uint64)
    for j in range(k):
        whole = whole * factor + hashes[j : j + len(whole)]
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(counts)), sizes)
    at = offsets[:-1][row] + np.arange(len(row)) - out_offsets[:-1][row]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if not len(short):
        return mix(whole[at]), out_offsets
    out = np.zeros(len(row), np.uint64)
    long = counts[row] >= k
    out[long] = whole[at[long]]
    for r in short:
        value = int(counts[r])
        for h in hashes[offsets[r] : offsets[r + 1]].tolist():
            value = (value ^ h) * int(factor) % (1 << 64)
        out[out_offsets[r]] = value
    return mix(out), out_offsets
