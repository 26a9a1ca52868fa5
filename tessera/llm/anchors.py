"""Content-selected positions: equal word sequences get the same positions wherever they stand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, inside_row, window_hashes


def select_anchors(words: Words, size: int, among: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pick the smallest hash among every ``among`` consecutive ``size``-word runs of a text.

    Returns the hash of each run, and for each start whose ``size + among - 1`` words lie
    in one text: that start and the position picked for it (the leftmost on ties).
    """
    total = len(words.hashes)
    runs = window_hashes(words.hashes, size)
    starts = np.flatnonzero(inside_row(words.first, total, size + among - 1))
    low = np.uint64(0xFFFFFF)
    least = (runs & ~low) | (np.arange(len(runs), dtype=np.uint64) & low)
    covered = 1
    while covered < among:
        step = min(covered, among - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    picked = least[starts] & low
    # Positions are kept modulo 2**24; the pick lies at most ``among`` after its start.
    return runs, starts, starts + ((picked - starts.astype(np.uint64)) & low).astype(np.int64)


def first_of_equal_texts(batch: pa.RecordBatch) -> np.ndarray:
    """Marks, among the equal texts of a batch, the row with the smallest doc_id."""
    codes = batch.column("text").dictionary_encode(null_encoding="encode").indices.to_numpy()
    ids = batch.column("doc_id").to_numpy()
    order = np.lexsort((ids, codes))
    chosen = np.zeros(len(ids), dtype=bool)
    chosen[order[np.r_[True, codes[order][1:] != codes[order][:-1]]]] = True
    return chosen


def exact_copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``original`` (the smallest doc_id with the same text) of every later copy."""
    keyed = texts.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("c"))
    originals = keyed.groupBy("a", "b", "c").agg(F.min("doc_id").alias("original"), F.count("*").alias("copies"))
    return (keyed.join(originals.where("copies > 1"), ["a", "b", "c"]).where("doc_id > original")
            .select("doc_id", "original").distinct())
