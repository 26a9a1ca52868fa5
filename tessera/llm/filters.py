"""Bit filters of bounded size: they mark 64-bit keys and never miss a marked one.

A filter only saves work. As more keys are marked it lets more rows through, and the
exact step that follows it decides alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix

#: Words of a filter that are merged together (64 KB).
PART_WORDS = 1 << 13


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    place = mix(keys, 23) % np.uint64(bits)
    return place >> np.uint64(6), place & np.uint64(63)


def mark_keys(keys: DataFrame, bits: int) -> np.ndarray:
    """Words of a filter with ``bits`` bits that marks the only column (long, no nulls) of ``keys``.

    The bits are set in tasks and merged by the cluster; at most ``bits / 64`` rows reach
    the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = _places(batch.column(0).to_numpy().view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array((np.uint64(1) << bit).view(np.int64))], ["word", "bits"])

    merged = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64, dtype=np.uint64)
    words[merged.column("word").to_numpy()] = merged.column("bits").to_numpy().view(np.uint64)
    return words


def mark_batches(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """Like ``mark_keys``, for the many keys that ``keys_of`` finds in each record batch of ``rows``.

    A task sets the bits in a filter of its own, so no row is made for a key. The cluster
    merges these filters in parts. ``bits`` is a multiple of ``64 * PART_WORDS``.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(bits // 64, dtype=np.uint64)
        for batch in batches:
            word, bit = _places(keys_of(batch), bits)
            np.bitwise_or.at(words, word.view(np.int64), np.uint64(1) << bit)
        for part, marks in enumerate(words.reshape(-1, PART_WORDS)):
            if marks.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([zlib.compress(marks, 1)])], ["part", "marks"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, marks in zip(batch.column("part").to_pylist(), batch.column("marks")):
                merged[part] = merged.get(part, np.uint64(0)) | np.frombuffer(zlib.decompress(marks.as_buffer()), np.uint64)
        for part, marks in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([zlib.compress(marks, 1)])], ["part", "marks"])

    schema = "part long, marks binary"
    words = np.zeros(bits // 64, dtype=np.uint64)
    for row in rows.mapInArrow(mark, schema).repartition("part").mapInArrow(merge, schema).toLocalIterator():
        words[row.part * PART_WORDS:(row.part + 1) * PART_WORDS] = np.frombuffer(zlib.decompress(row.marks), np.uint64)
    return words


def is_marked(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may have been marked."""
    word, bit = _places(keys, 64 * len(words))
    return (words[word] >> bit) & np.uint64(1) == 1
