"""Long passages that several documents share, found with a sparse suffix array.

Only suffixes that start at content-selected anchors are kept: any shared passage of
``least`` words has the same anchor near its start in every document that holds it. Equal
beginnings bring suffixes together, sorting puts the best continuations side by side, and
neighbours are then compared word by word to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.anchors import exact_copies, first_of_equal_texts, select_anchors
from tessera.llm.filters import is_marked, mark_keys
from tessera.llm.repeated_windows import in_several_documents
from tessera.llm.tables import load
from tessera.llm.words import distinct_in_rows, find_words, slices, window_hashes

#: Words of an anchor, and among how many consecutive starts one is selected.
ANCHOR_WORDS = 5
ANCHOR_AMONG = 11

#: Bits of the filter of suffix beginnings that several documents have (8 MB).
FILTER_BITS = 1 << 26


def _context(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, at: np.ndarray, step: int) -> pa.Array:
    """The next ``ANCHOR_AMONG`` word hashes from ``at`` in direction ``step``; zero beyond the text."""
    places = at[:, None] + step * np.arange(ANCHOR_AMONG)
    inside = (places >= low[:, None]) & (places < high[:, None])
    found = np.where(inside, hashes[np.clip(places, 0, max(len(hashes) - 1, 0))], np.uint64(0)) if len(at) else places
    return pa.array([row.tobytes() for row in found], pa.binary())


def _suffixes(begin: int, shared=None):
    """Suffixes at anchors: the hash of their first ``begin`` words and their document.

    With ``shared``, only beginnings that several documents have, with position and the
    words after the beginning and before the anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            _, _, at = select_anchors(words, ANCHOR_WORDS, ANCHOR_AMONG)
            at = np.unique(at)
            rows = words.rows()[at]
            keep = (at + begin <= words.first[rows + 1]) & first_of_equal_texts(batch)[rows]
            at, rows = at[keep], rows[keep]
            key = window_hashes(words.hashes, begin)[at] if len(at) else np.empty(0, np.uint64)
            if shared is not None:
                keep = is_marked(shared.value, key)
                at, rows, key = at[keep], rows[keep], key[keep]
            else:
                key, rows = distinct_in_rows(key, rows)
            columns = {"key": pa.array(key.view(np.int64)), "doc_id": pa.array(batch.column("doc_id").to_numpy()[rows])}
            if shared is not None:
                low, high = words.first[rows], words.first[rows + 1]
                columns |= {"at": pa.array((at - low).astype(np.int32)),
                            "after": _context(words.hashes, low, high, at + begin, 1),
                            "before": _context(words.hashes, low, high, at - 1, -1)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Leading words that two contexts have in common."""
    return np.cumprod((x == y) & (x != 0), axis=1).sum(axis=1)


def _compare_neighbours(begin: int):
    """Extend each suffix against the nearest suffixes of other documents; rows sorted by key, words, doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            fixed = [batch.column(i).to_numpy() for i in range(3)]
            sides = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint64).reshape(-1, ANCHOR_AMONG)
                     for i in (3, 4)]
            columns = [*fixed, *sides]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            key, ids, at, after, before = columns
            new = np.r_[True, (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])]
            place = np.cumsum(new) - 1
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(key)]
            held = [c[first[-1] - 1 if first[-1] else 0:] for c in columns]
            here = np.arange(len(key))
            for other in (first[place] - 1, last[place]):
                ok = (other >= 0) & (other < len(key))
                ok[ok] = key[other[ok]] == key[ok]
                i, j = here[ok], other[ok]
                left, right = _common(before[i], before[j]), _common(after[i], after[j])
                # A shared passage of full length shows around the anchor of each of its windows.
                full = left + right >= ANCHOR_AMONG - 1
                i, j, left, right = i[full], j[full], left[full], right[full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i]), pa.array((at[i] - left).astype(np.int32)),
                     pa.array((begin + left + right).astype(np.int32)), pa.array(ids[j])],
                    ["doc_id", "at", "words", "other_id"])

    return run


def shared_passages(documents: DataFrame, least: int = 50) -> DataFrame:
    """Find the passages of at least ``least`` words that a document shares with others.

    Words are runs of non-blank characters, unchanged. Returns one row per passage:
    ``doc_id``, ``at`` (its first word, from 0), ``words`` (its length) and ``other_id``, the
    smallest doc_id among the documents it was compared with. Overlapping passages are
    merged. Each of several equal texts is one passage over its whole length: later copies
    name the first, and the first names the next. Null and short texts share nothing; rows
    without doc_id are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    begin = least - ANCHOR_AMONG + 1
    keys = texts.mapInArrow(_suffixes(begin), "key long, doc_id long")
    several = keys.repartition("key").sortWithinPartitions("key").mapInArrow(in_several_documents, "key long")
    shared = texts.sparkSession.sparkContext.broadcast(mark_keys(several, FILTER_BITS))
    suffixes = texts.mapInArrow(
        _suffixes(begin, shared), "key long, doc_id long, at int, after binary, before binary").repartition("key")
    # Text that many documents have can follow, or precede, what only a few share: sort by either side.
    by_after, by_before = (
        suffixes.sortWithinPartitions("key", side, "doc_id", "at").mapInArrow(
            _compare_neighbours(begin), "doc_id long, at int, words int, other_id long") for side in ("after", "before"))
    matches = by_after.union(by_before)

    # Merge overlapping matches: a passage starts where no earlier one reaches.
    ends = F.max(F.col("at") + F.col("words")).over(_earlier())
    numbered = (matches.groupBy("doc_id", "at").agg(F.max("words").alias("words"), F.min("other_id").alias("other_id"))
                .withColumn("new", F.when(ends > F.col("at"), 0).otherwise(1))
                .withColumn("passage", F.sum("new").over(_earlier(0))))
    merged = numbered.groupBy("doc_id", "passage").agg(
        F.min("at").alias("at"), (F.max(F.col("at") + F.col("words")) - F.min("at")).alias("words"),
        F.min("other_id").alias("other_id"))

    later = exact_copies(texts)
    originals = later.groupBy("original").agg(F.min("doc_id").alias("other_id"))
    copies = later.select("doc_id", F.col("original").alias("other_id")).union(originals)
    counts = texts.select("doc_id", F.size(F.array_remove(F.split("text", "[ \\t-\\r]+"), "")).alias("words"))
    whole = copies.join(counts.where(F.col("words") >= least), "doc_id").select(
        "doc_id", F.lit(0).alias("at"), "words", "other_id")
    return merged.join(copies, "doc_id", "left_anti").select("doc_id", "at", "words", "other_id").union(whole)


def _earlier(until: int = -1):
    return Window.partitionBy("doc_id").orderBy("at").rowsBetween(Window.unboundedPreceding, until)


def passages_shared_by_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents of the ``documents`` table share."""
    return shared_passages(load(spark, data_dir, "documents"))
