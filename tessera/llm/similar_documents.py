"""Groups of near-identical documents: an exact set-similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
A pair that similar must share a token among the first few of each set, whatever total
order the tokens are put in. The join therefore indexes those prefixes under several
orders and keeps a pair only if every order proposes it; survivors are verified on their
whole sets. All orders put the most frequent shingles last, so a line that many documents
share does not bring them together.

Documents with equal sets are one node of the join. A large bucket first links its nodes
to the most central one; only nodes that are still in different groups are then compared
with each other, so a big group of copies costs about as many pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.filters import is_marked, mark_keys
from tessera.llm.tables import load, materialize
from tessera.llm.words import distinct_in_rows, find_words, mix, order_in_rows, shingles, slices

#: Shingles counted together when looking for frequent ones, and the least count reported.
COUNT_BLOCK = 4_000_000
COUNT_LEAST = 4

#: Documents that must hold a shingle before it sorts last, and how many such shingles are
#: kept at most (8 MB); any choice gives the same result, only at another speed.
FREQUENT_FROM = 32
FREQUENT_MOST = 1 << 20

#: Least bits of the summary by which a pair is screened, and bits of the filter that marks
#: wanted documents (4 MB). Both only save work: neither can turn away a similar pair.
SUMMARY_BITS = 1 << 11
WANTED_BITS = 1 << 25

#: Nodes of a bucket up to which all its pairs are listed.
SMALL_BUCKET = 64


def _sets(batch: pa.RecordBatch, size: int):
    """Distinct shingles with their rows, set sizes and a hash of each whole set."""
    hashes, rows = distinct_in_rows(*shingles(find_words(batch.column("text"), lower=True), size))
    n = np.bincount(rows, minlength=batch.num_rows)
    totals = np.r_[np.uint64(0), np.cumsum(mix(hashes, 11))]
    ends = np.cumsum(n)
    return hashes, rows, n, mix(totals[ends] - totals[ends - n], 13) ^ mix(n.astype(np.uint64), 17)


def _profile(size: int):
    """One row per document (id, set size, set hash) and, without id, frequent shingles."""

    def frequent(values):
        # Sorted in place: a value found often enough equals the one so many places on.
        values.sort()
        often = np.unique(values[COUNT_LEAST - 1:][values[COUNT_LEAST - 1:] == values[:1 - COUNT_LEAST]])
        counts = np.searchsorted(values, often, side="right") - np.searchsorted(values, often)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(often), pa.int64()), pa.array(counts), pa.array(often.view(np.int64))], ["doc_id", "n", "node"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = np.empty(COUNT_BLOCK, dtype=np.uint64), 0
        for batch in slices(batches):
            hashes, _, n, nodes = _sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(nodes.view(np.int64))], ["doc_id", "n", "node"])
            while len(hashes):
                taken = min(len(hashes), COUNT_BLOCK - held)
                block[held:held + taken] = hashes[:taken]
                held, hashes = held + taken, hashes[taken:]
                if held == COUNT_BLOCK:
                    yield frequent(block)
                    held = 0
        yield frequent(block[:held])

    return run


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set of ``n`` that any similar set must contain."""
    return -(-percent * n // 100)


def _prefixes(size: int, percent: int, orders: int, frequent):
    """(key, node) for the first tokens of every set under each order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        maybe = np.zeros(1 << 22, dtype=bool)
        maybe[common & np.uint64(len(maybe) - 1)] = True
        for batch in slices(batches):
            hashes, rows, n, nodes = _sets(batch, size)
            _, kept = np.unique(nodes, return_index=True)
            chosen = np.zeros(len(n), dtype=bool)
            chosen[kept] = True
            hashes, rows = hashes[chosen[rows]], rows[chosen[rows]]
            n = np.where(chosen, n, 0)
            last = maybe[hashes & np.uint64(len(maybe) - 1)]
            last[last] = np.isin(hashes[last], common)
            take = np.where(n > 0, n - _least_shared(n, percent) + 1, 0)
            firsts = np.cumsum(n) - n
            place = np.arange(len(rows)) - firsts[rows]
            wanted = place < take[rows]
            owners = nodes[rows[wanted]].view(np.int64)
            for k in range(orders):
                ranks = mix(hashes, 101 + k)
                order = order_in_rows((ranks >> np.uint64(1)) | (last.astype(np.uint64) << np.uint64(63)), rows)
                keys = ((ranks[order[wanted]] >> np.uint64(3)) << np.uint64(3)) | np.uint64(k)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners)], ["key", "node"])

    return run


def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of key-sorted batches, cut so that the rows of a key (first column) stay together."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        cut = int(np.searchsorted(columns[0], columns[0][-1], side="left"))
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            before = [*held, [c[:cut] for c in columns]]
            yield [np.concatenate(c) for c in zip(*before)]
            held = []
        held.append([c[cut:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop repeats and the keys of a single node; add how many nodes a key has."""
    for key, node in key_runs(batches):
        new_key = np.r_[True, key[1:] != key[:-1]]
        keep = new_key | np.r_[True, node[1:] != node[:-1]]
        key, node, new_key = key[keep], node[keep], new_key[keep]
        nodes = np.diff(np.r_[np.flatnonzero(new_key), len(key)])
        nodes = np.repeat(nodes, nodes)
        several = nodes > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[several]), pa.array(node[several]), pa.array(nodes[several])], ["key", "node", "nodes"])


def _could_match(i, j, n, most, percent):
    """Whether two sets can still share enough: ``most`` bounds what each has in common with others."""
    return -(-percent * (n[i] + n[j]) // (100 + percent)) <= np.minimum(most[i], most[j])


def _summary_bits(n: np.ndarray) -> np.ndarray:
    """Width of the summary of a set of ``n``: doubled until it has a bit for each token, so that none fills up."""
    return SUMMARY_BITS << np.ceil(np.log2(np.maximum(n / SUMMARY_BITS, 1))).astype(np.int64)


def _folded(summary: bytes, size: int) -> np.ndarray:
    """Words of the summary that the same set has at a width of only ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(summary, dtype=np.uint64).reshape(-1, size // 8))


def _close(differing: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Whether summaries differ in no more bits than similar sets can differ in tokens."""
    return (100 + percent) * differing <= (100 - percent) * total


def _pairs(percent: int):
    """Candidate pairs of each key: all of them, or those with the most central node of a large key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, node, n, most, wide in key_runs(batches):
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            two = starts[sizes == 2]
            found = [(two, two + 1)]
            for s, m in zip(starts[sizes > 2], sizes[sizes > 2]):
                if m <= SMALL_BUCKET:
                    i, j = np.triu_indices(m, 1)
                else:
                    centre = int(np.argmax(most[s:s + m] / n[s:s + m]))
                    i, j = np.full(m - 1, centre), np.delete(np.arange(m), centre)
                found.append((i + s, j + s))
            i, j = (np.concatenate(x) for x in zip(*found))
            good = _could_match(i, j, n, most, percent)
            i, j = i[good], j[good]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(node[i], node[j])), pa.array(np.maximum(node[i], node[j])),
                 pa.array(np.int64(1) << (key[i] & 7)), pa.array(wide[i] & wide[j])], ["a", "b", "orders", "wide"])

    return run


def _pairs_across(percent: int):
    """Pairs of a large key whose nodes are still in different groups and whose summaries are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, node, n, most, group, bits in key_runs(batches):
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            for s, e in zip(starts, np.r_[starts[1:], len(key)]):
                summary = np.stack([_folded(b, SUMMARY_BITS // 8) for b in bits[s:e]])
                for at in range(s, e):
                    j = np.arange(at + 1, e)
                    j = j[group[j] != group[at]]
                    j = j[_could_match(np.full(len(j), at), j, n, most, percent)]
                    differing = np.bitwise_count(summary[at - s] ^ summary[j - s]).sum(axis=-1, dtype=np.int64)
                    j = j[_close(differing, n[at] + n[j], percent)]
                    if len(j):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[at], node[j])),
                                                          pa.array(np.maximum(node[at], node[j]))], ["a", "b"])

    return run


def _screened(percent: int):
    """Pairs whose summaries are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = np.zeros(batch.num_rows, dtype=np.int64)
            for at, (x, y) in enumerate(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())):
                size = min(len(x), len(y))
                differing[at] = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()
            near = _close(differing, batch.column("total").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _wanted(batches: Iterator[pa.RecordBatch], marked) -> Iterator[pa.RecordBatch]:
    """Slices of the rows that may belong to a marked document.

    Filtering in the function that reads the rows spares each task a second Python process.
    """
    for batch in batches:
        ids = batch.column("doc_id").to_numpy().view(np.uint64)
        yield from slices(iter([batch.filter(pa.array(is_marked(marked.value, ids)))]))


def _summaries(size: int, marked):
    """For each marked document's set, which values an odd number of its shingles hash to.

    A shingle that only one of two sets has changes one bit, so summaries never differ in more bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _wanted(batches, marked):
            hashes, rows, n, nodes = _sets(batch, size)
            widths = _summary_bits(n)
            places = (mix(hashes, 19) % widths[rows].astype(np.uint64)).astype(np.int64)
            bits = [np.packbits(np.bincount(part, minlength=width) & 1).tobytes()
                    for part, width in zip(np.split(places, np.cumsum(n)[:-1]), widths)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes.view(np.int64)), pa.array(bits, pa.binary())],
                ["doc_id", "node", "bits"])

    return run


def _whole_sets(size: int, marked):
    """Sorted shingles of each marked document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _wanted(batches, marked):
            hashes, _, n, nodes = _sets(batch, size)
            tokens = [t.tobytes() for t in np.split(hashes, np.cumsum(n)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes.view(np.int64)), pa.array(tokens, pa.binary())],
                ["doc_id", "node", "tokens"])

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _marked(documents: DataFrame):
    """A filter that lets through the doc_ids of ``documents``, and a few others."""
    return documents.sparkSession.sparkContext.broadcast(mark_keys(documents.select("doc_id"), WANTED_BITS))


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The similar ones of stored ``pairs``. Only sets that occur in a pair are built whole."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = materialize(ends.join(nodes, "node").select("doc_id", "node"), "paired-sets")
    sets = materialize(texts.mapInArrow(_whole_sets(size, _marked(ends)), "doc_id long, node long, tokens binary")
                       .join(ends, ["doc_id", "node"]).select("node", "tokens"), "whole-sets")
    return materialize(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
                       .mapInArrow(_verified(percent), "a long, b long"), "set-links")


def similar_groups(documents: DataFrame, percent: int = 80, size: int = 5, orders: int = 2) -> DataFrame:
    """Give every document the smallest doc_id it reaches through similar documents.

    Words are runs of non-blank characters with A-Z lower-cased. A document's set holds its
    distinct ``size``-word shingles; a shorter text is one shingle. Documents link when
    shared shingles are at least ``percent`` per cent of the union. ``orders`` (up to 8)
    is the number of token orders that must all propose a pair.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, one row per input row. Null or
    blank texts have no shingles and link with nothing. Rows without a doc_id are left out.
    Only ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    profile = materialize(texts.mapInArrow(_profile(size), "doc_id long, n long, node long"), "set-profile")
    sizes = profile.where("doc_id is not null")
    frequent = (profile.where("doc_id is null").groupBy("node").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "node").limit(FREQUENT_MOST))
    common = np.sort(np.array([r.node for r in frequent.select("node").toLocalIterator()], np.int64).view(np.uint64))

    keys = texts.mapInArrow(_prefixes(size, percent, orders, spark.sparkContext.broadcast(common)),
                            "key long, node long")
    shared = materialize(keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        _shared_keys, "key long, node long, nodes long"), "shared-prefixes")

    # What a set can have in common with any other: all but the prefix tokens that only it has.
    nodes = sizes.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    found = shared.groupBy("node", F.col("key").bitwiseAND(7).alias("k")).agg(
        F.count("*").alias("met"), F.max("nodes").alias("nodes"))
    found = found.groupBy("node").agg(F.min("met").alias("met"), F.count("*").alias("seen"),
                                      (F.max("nodes") > SMALL_BUCKET).alias("wide")).where(F.col("seen") == orders)
    least = F.ceil(F.col("n") * percent / 100)
    candidates = materialize(
        found.join(nodes, "node").withColumn("most", least - 1 + F.col("met")).where(F.col("most") >= least)
        .select("node", "doc_id", "n", "most", "wide"), "join-candidates")
    summaries = materialize(
        texts.mapInArrow(_summaries(size, _marked(candidates)), "doc_id long, node long, bits binary")
        .join(candidates.select("doc_id", "node", "n"), ["doc_id", "node"]).select("node", "n", "bits"), "set-summaries")

    members = shared.join(candidates.select("node", "n", "most", "wide"), "node")
    proposed = (members.select("key", "node", "n", "most", "wide").repartition("key").sortWithinPartitions("key")
                .mapInArrow(_pairs(percent), "a long, b long, orders long, wide boolean")
                .groupBy("a", "b").agg(F.bit_or("orders").alias("orders"), F.first("wide").alias("wide"))
                .where((F.col("orders") == (1 << orders) - 1) | F.col("wide")).select("a", "b"))
    screened = (proposed.join(summaries.toDF("a", "na", "x"), "a").join(summaries.toDF("b", "nb", "y"), "b")
                .select("a", "b", (F.col("na") + F.col("nb")).alias("total"), "x", "y")
                .mapInArrow(_screened(percent), "a long, b long"))
    screened = materialize(screened, "close-pairs")
    groups = connected_components(_links(screened, candidates, texts, percent, size))

    # Large keys of one order are enough: similar sets share a key in each order.
    large = (members.where((F.col("nodes") > SMALL_BUCKET) & (F.col("key").bitwiseAND(7) == 0))
             .join(groups, "node", "left").join(summaries.select("node", "bits"), "node")
             .select("key", "node", "n", "most", F.coalesce("component", "node").alias("group"), "bits"))
    across = materialize(large.repartition("key").sortWithinPartitions("key")
                         .mapInArrow(_pairs_across(percent), "a long, b long").distinct(), "close-pairs")
    if not across.isEmpty():
        groups = connected_components(groups.union(_links(across, candidates, texts, percent, size)))

    grouped = sizes.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("group"))
    smallest = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical texts in the ``documents`` table."""
    return similar_groups(load(spark, data_dir, "documents"))
