"""Words of whole text columns as flat numpy arrays, for use inside Arrow tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A batch of texts becomes one byte buffer; words are
found and hashed over the whole buffer at once, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial word hash, and the seed of its per-byte values.
HASH_BASE = 0x9E3779B97F4A7C15
BYTE_SEED = 20240229

#: Bytes hashed at a time; bounds the 64-bit temporaries to a few MB.
BLOCK_BYTES = 1 << 18

#: Rows handled at a time, so that a row number fits in 16 bits.
MAX_ROWS = 1 << 16

SEPARATORS = b" \t\n\x0b\x0c\r"

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_BYTE_VALUES = np.random.default_rng(BYTE_SEED).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.empty(count, dtype=np.uint64)
    out[0] = 1
    filled = 1
    while filled < count:
        step = np.uint64(pow(base, filled, 2**64))
        take = min(filled, count - filled)
        out[filled:filled + take] = out[:take] * step
        filled += take
    return out


class _Powers:
    """Powers of the hash base and of its inverse, built once per process."""

    up = np.empty(0, dtype=np.uint64)
    down = np.empty(0, dtype=np.uint64)

    @classmethod
    def get(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up = _powers(HASH_BASE, count)
            cls.down = _powers(pow(HASH_BASE, -1, 2**64), count)
        return cls.up, cls.down


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base."""
    return _Powers.get(count)[0][:count]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: word ``i`` is ``data[starts[i]:ends[i]]``.

    ``first[r]:first[r + 1]`` are the words of row ``r``, ``data[offsets[r]:offsets[r + 1]]``
    its bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, in blocks of whole spans."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        block = data[low:ends[to - 1]]
        up, down = _Powers.get(max(len(block) + 1, BLOCK_BYTES + 1))
        sums = np.empty(len(block) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUES[block] * up[:len(block)], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash every text of a string array; ``lower`` folds A-Z first."""
    data, offsets = buffer_of(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SEPARATOR[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[head] = inside[head]
    finishes[tail] = inside[tail]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets),
                 offsets)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Order-sensitive hash of every ``size`` consecutive words (one per start)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    base = HASH_BASE ^ (seed << 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out += hashes[i:i + count] * np.uint64(pow(base, i + 1, 2**64))
    return mix(out, seed)


def inside_row(first: np.ndarray, total: int, size: int) -> np.ndarray:
    """Which window starts keep all ``size`` words within one row."""
    ok = np.zeros(max(total - size + 1, 0), dtype=bool)
    counts = np.diff(first)
    long = counts >= size
    if long.any():
        marks = np.zeros(len(ok) + 1, dtype=np.int64)
        np.add.at(marks, first[:-1][long], 1)
        np.add.at(marks, first[1:][long] - size + 1, -1)
        ok = np.cumsum(marks[:-1]) > 0
    return ok


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``max_bytes`` of text each.

    A longer text stands alone; it is never cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = buffer_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            to = min(to, at + MAX_ROWS)
            yield batch.slice(at, to - at)
            at = to


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every ``size``-word shingle; a shorter text is one shingle.

    Texts without a word have none. Repeats within a text are kept.
    """
    total = len(words.hashes)
    starts = np.flatnonzero(inside_row(words.first, total, size))
    rows = words.rows()
    hashes, owners = window_hashes(words.hashes, size)[starts], rows[starts]
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        place = np.arange(total) - words.first[:-1][rows]
        mine = np.isin(rows, short)
        parts = mix(words.hashes[mine], 1) * powers(size + 1)[place[mine] + 1]
        ends = np.cumsum(counts[short])
        whole = np.add.reduceat(parts, np.r_[0, ends[:-1]])
        hashes, owners = np.r_[hashes, mix(whole, 3)], np.r_[owners, short]
    return hashes, owners


def order_in_rows(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions that sort ``values`` within each row (rows below 65,536, top 48 bits)."""
    return np.argsort((rows.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)), kind="stable")


def distinct_in_rows(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values, sorted by row and value."""
    order = order_in_rows(values, rows)
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[keep], rows[keep]
