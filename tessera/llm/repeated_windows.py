"""Removal of word windows that an earlier document already has, on a de Bruijn graph.

Every window of ``size`` words is an edge of a de Bruijn graph whose nodes are the
``size - 1`` words two neighbouring windows share. An edge's source is its first
occurrence by doc_id. Repeated edges that follow one another both in a document and at
their source form a path without branches; paths are compacted to one span each, with the
coordinates of the source, before anything is joined with texts.

Edges are first narrowed down: a repeated window repeats the anchor chosen from its words,
so only windows whose anchor occurs in several documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.anchors import exact_copies, first_of_equal_texts, select_anchors
from tessera.llm.filters import is_marked, mark_keys
from tessera.llm.tables import load, materialize
from tessera.llm.words import distinct_in_rows, find_words, slices, window_hashes

#: Words of an anchor, and bits of the filter of anchors that several documents have (8 MB).
ANCHOR_WORDS = 5
FILTER_BITS = 1 << 26

#: Bits of the filter of documents that lose words (4 MB).
CHANGED_BITS = 1 << 25


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))


def _anchor_keys(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            runs, _, picked = select_anchors(words, ANCHOR_WORDS, size - ANCHOR_WORDS + 1)
            keys, rows = distinct_in_rows(runs[picked], words.rows()[picked])
            keep = first_of_equal_texts(batch)[rows]
            yield _batch(key=keys[keep].view(np.int64), doc_id=batch.column("doc_id").to_numpy()[rows[keep]])

    return run


def in_several_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys that occur with more than one doc_id; rows come sorted by key."""
    last_key, last_id = None, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
        if last_key is not None:
            key, ids = np.r_[last_key, key], np.r_[last_id, ids]
        yield _batch(key=np.unique(key[1:][(key[1:] == key[:-1]) & (ids[1:] != ids[:-1])]))
        last_key, last_id = key[-1], ids[-1]


def _edges(size: int, shared):
    """Windows whose anchor several documents have, with a second hash and their position.

    A run of equal windows, as one word repeated over and over has, is one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            runs, starts, picked = select_anchors(words, ANCHOR_WORDS, size - ANCHOR_WORDS + 1)
            rows = words.rows()[starts]
            keep = first_of_equal_texts(batch)[rows] & is_marked(shared.value, runs[picked])
            starts, rows = starts[keep], rows[keep]
            key = window_hashes(words.hashes, size)[starts] if len(starts) else np.empty(0, np.uint64)
            new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(key)])
            edges = np.diff(np.r_[new, len(key)])
            key, starts, rows = key[new], starts[new], rows[new]
            yield _batch(key=key.view(np.int64),
                         check=window_hashes(words.hashes, size, seed=1)[starts].astype(np.uint32).view(np.int32),
                         doc_id=batch.column("doc_id").to_numpy()[rows],
                         at=(starts - words.first[rows]).astype(np.int32), edges=edges.astype(np.int32))

    return run


def _with_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later occurrences of each edge with its first one; rows come sorted by edge, doc_id and position."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.r_[h, c] for h, c in zip(held, columns)]
        key, check, ids, at, edges = columns
        first = np.r_[True, (key[1:] != key[:-1]) | (check[1:] != check[:-1])]
        source = np.flatnonzero(first)[np.cumsum(first) - 1]
        held = [c[source[-1]:source[-1] + 1] for c in columns]
        later = ids != ids[source]
        yield _batch(doc_id=ids[later], at=at[later], edges=edges[later], source_id=ids[source][later], source_at=at[source][later])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compact edges that follow one another in the document and at the source, and list them by document.

    Rows come sorted by doc_id and position; a document may be spread over several batches.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids, at, edges, source, source_at = (c.to_numpy() for c in batch.columns)
        breaks = ((ids[1:] != ids[:-1]) | (source[1:] != source[:-1]) | (at[1:] != at[:-1] + edges[:-1])
                  | (source_at[1:] != source_at[:-1] + edges[:-1]))
        start = np.flatnonzero(np.r_[True, breaks])
        spans = _batch(at=at[start], edges=np.add.reduceat(edges, start).astype(np.int32),
                       source_id=source[start], source_at=source_at[start]).to_struct_array()
        ids = ids[start]
        new = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        offsets = pa.array(np.r_[new, len(ids)].astype(np.int32))
        yield _batch(doc_id=ids[new], spans=pa.ListArray.from_arrays(offsets, spans))


def repeated_paths(texts: DataFrame, size: int) -> DataFrame:
    """For each document, lists of ``spans`` (``at``, ``edges`` windows long) that an earlier document also has.

    Equal texts are represented by one of them; see ``exact_copies`` for the others.
    """
    keys = texts.mapInArrow(_anchor_keys(size), "key long, doc_id long")
    shared = keys.repartition("key").sortWithinPartitions("key").mapInArrow(in_several_documents, "key long")
    marked = texts.sparkSession.sparkContext.broadcast(mark_keys(shared, FILTER_BITS))
    edges = texts.mapInArrow(_edges(size, marked), "key long, check int, doc_id long, at int, edges int")
    later = edges.repartition("key").sortWithinPartitions("key", "check", "doc_id", "at").mapInArrow(
        _with_source, "doc_id long, at int, edges int, source_id long, source_at int")
    return later.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(
        _paths, "doc_id long, spans array<struct<at: int, edges: int, source_id: long, source_at: int>>")


def _kept_words(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans, copy in zip(*(batch.column(c) for c in ("text", "spans", "copy"))):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), dtype=bool)
                if copy.as_py() and len(words) >= size:
                    keep[:] = False
                for span in spans.as_py() or ():
                    keep[span["at"]:span["at"] + span["edges"] + size - 1] = False
                counts.append(len(words))
                removed.append(int(len(words) - keep.sum()))
                kept.append(b" ".join(words if removed[-1] == 0 else compress(words, keep)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def split_texts(texts: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts whose doc_id is in ``changed``, with a few others, and all the rest."""
    marked = texts.sparkSession.sparkContext.broadcast(mark_keys(changed.select("doc_id"), CHANGED_BITS))

    def part(wanted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = is_marked(marked.value, batch.column("doc_id").to_numpy().view(np.uint64))
                yield batch.filter(pa.array(found == wanted))

        return texts.mapInArrow(run, texts.schema)

    return part(True), part(False)


def remove_repeated_windows(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word that lies in a window which also starts in a document with a smaller doc_id.

    Words are runs of non-blank characters, unchanged; windows are judged on the input, not
    on what is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the kept
    words joined by one space), one row per input row. A null text has no words; texts of
    fewer than ``size`` words are kept whole. Rows without a doc_id are left out, and rows
    that repeat a doc_id with the same text count as one document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    spans = repeated_paths(texts, size).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    copies = exact_copies(texts).select("doc_id", F.lit(True).alias("copy"))
    changed = materialize(copies.join(spans, "doc_id", "full"), "repeated-windows")

    # Only texts that may lose words are shuffled.
    some, others = split_texts(texts, changed)
    return (some.join(changed, "doc_id", "left").unionByName(others, allowMissingColumns=True)
            .select("doc_id", "text", "spans", "copy")
            .mapInArrow(_kept_words(size), "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without repeated 13-word windows, as counts and a digest of the kept words."""
    kept = remove_repeated_windows(load(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
