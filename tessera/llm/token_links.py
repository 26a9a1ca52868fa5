"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences of a document spell the same bytes. Where a token ends in both, the
document is cut; the tokens between two cuts form a group, and each token of one side is
linked with each of the other side in its group. All documents of a batch are walked in
lockstep: each step moves one pair of pointers per document past the token that ends first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from tessera.llm.tables import load, materialize
from tessera.llm.words import slices

#: Text encoded and walked at a time; a longer text stands alone.
SLICE_BYTES = 1 << 21

#: Tokens after which a long document gets another pair of pointers, from the next cut on,
#: and how many tokens are searched for that cut.
STRETCH, REACH = 2048, 64

#: Distinct words whose ids a task remembers from slice to slice.
REMEMBERED = 1 << 18

#: Links of one group that are listed singly; a larger group is counted by distinct ids.
LARGE_GROUP = 1 << 12

#: Most id pairs that are sent to all tasks; the others are joined by key.
COMMON_PAIRS = 1 << 19


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and those from U+0100 on for the other bytes in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece BPE model (B), with the bytes of their tokens.

    B gets texts with their first space, so it must not add one.
    """

    a: Tokenizer
    b: SentencePieceProcessor

    @classmethod
    def from_files(cls, a: str, b: str) -> Tokenizers:
        model = sentencepiece_model_pb2.ModelProto()
        with open(b, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False
        return cls(Tokenizer.from_file(a), SentencePieceProcessor(model_proto=model.SerializeToString()))

    def __post_init__(self) -> None:
        to_byte = byte_characters()
        special = self.a.get_added_tokens_decoder()
        self.spelled_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.spelled_a[i] = token.encode() if i in special else bytes(to_byte[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelled_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                          for i, piece in enumerate(pieces)]


class _Encoder:
    """Token ids of texts under both tokenizers.

    Neither has tokens that reach from text into a space after it, so the stretches between such
    places, mostly a space and a word, are encoded once and remembered.
    """

    def __init__(self, tokenizers: Tokenizers) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # The task has one core.
        self.tokenizers = tokenizers
        self.tokenizers.a.encode_special_tokens = True
        self.split = re.compile(r"\s*+(?:\S++(?:[^\S ]\s*+)?+)++|\s++").findall
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def learn(self, words: list[str]) -> None:
        """Encode words, and find those that a tokenizer does not spell as they are."""
        data = [word.encode() for word in words]
        for known, table, ids in (
                (self.known_a, self.tokenizers.spelled_a,
                 [found.ids for found in self.tokenizers.a.encode_batch(words, add_special_tokens=False)]),
                (self.known_b, self.tokenizers.spelled_b, self.tokenizers.b.encode(words, num_threads=1))):
            packed = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
            ends = [0, *accumulate(4 * len(mine) for mine in ids)]
            known.update(zip(words, [packed[start:end] for start, end in pairwise(ends)]))
            # A line feed after each word shows where it ends.
            if b"\n".join([b"".join(map(table.__getitem__, mine)) for mine in ids]) != b"\n".join(data):
                self.changed.update(word for word, own, mine in zip(words, data, ids) if b"".join(map(table.__getitem__, mine)) != own)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of A and B for each text, as 32-bit integers; none where they don't spell a space and the text."""
        words = [self.split(" " + text) if text else [] for text in texts]
        if len(self.known_a) > REMEMBERED:
            for known in (self.known_a, self.known_b, self.changed):
                known.clear()
        self.learn(list(set(chain.from_iterable(words)).difference(self.known_a)))
        if self.changed:
            words = [row if self.changed.isdisjoint(row) else [] for row in words]
        return tuple([b"".join(map(known.__getitem__, row)) for row in words] for known in (self.known_a, self.known_b))


def _each(counts: np.ndarray) -> np.ndarray:
    """0 to ``counts[i] - 1`` for every i, in one array."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def _stretches(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens of A at which pointers start: each document's first and, in long ones, some after a cut."""
    at = np.arange(STRETCH, len(ends_a) - REACH, STRETCH)[:, None] + np.arange(REACH)
    cut = ends_b[np.minimum(np.searchsorted(ends_b, ends_a[at]), len(ends_b) - 1)] == ends_a[at]
    return np.union1d(starts, at[np.arange(len(at)), cut.argmax(axis=1)][cut.any(axis=1)] + 1)


def walk(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Groups of the documents of a batch, whose tokens end at these bytes of the batch.

    ``starts`` has the first A token of every document. A row of the result is a group: its
    first token of A and the one after its last, and the same of B.
    """
    groups = [np.empty((4, 0), np.int64)]
    a = from_a = _stretches(ends_a, ends_b, starts) if len(ends_a) else starts
    b = from_b = np.searchsorted(ends_b, np.r_[0, ends_a][a], side="right")
    stop = np.r_[a[1:], len(ends_a)]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        step_a, step_b = end_a <= end_b, end_b <= end_a
        a, b = a + step_a, b + step_b
        cut = np.flatnonzero(step_a & step_b)
        next_a, next_b = a[cut], b[cut]
        groups.append(np.array((from_a[cut], next_a, from_b[cut], next_b)))
        from_a[cut], from_b[cut] = next_a, next_b
        if (next_a == stop[cut]).any():
            going = a < stop
            a, b, from_a, from_b, stop = a[going], b[going], from_a[going], from_b[going], stop[going]
    groups = np.concatenate(groups, axis=1).T
    return groups[np.argsort(groups[:, 0])]


def distinct_links(rows: np.ndarray, a: np.ndarray, b: np.ndarray, groups: np.ndarray):
    """Each document's linked id pairs and how often it has them, sorted by document."""
    first_a, next_a, first_b, next_b = groups.T
    width, size = next_b - first_b, (next_a - first_a) * (next_b - first_b)
    large = size > LARGE_GROUP
    size = np.where(large, 0, size)
    down, across = np.divmod(_each(size), np.repeat(width, size))
    at = np.repeat(first_a, size) + down
    keys, times = np.unique((rows[at] << 48) | (a[at] << 24) | b[np.repeat(first_b, size) + across], return_counts=True)
    for first_a, next_a, first_b, next_b in groups[large]:
        ids_a, times_a = np.unique(a[first_a:next_a], return_counts=True)
        ids_b, times_b = np.unique(b[first_b:next_b], return_counts=True)
        more = (rows[first_a] << 48) | (ids_a[:, None] << 24) | ids_b
        keys, times = np.r_[keys, more.ravel()], np.r_[times, np.outer(times_a, times_b).ravel()]
    if large.any():
        keys, same = np.unique(keys, return_inverse=True)
        times = np.bincount(same, weights=times, minlength=len(keys)).astype(np.int64)
    return keys >> 48, keys & ((np.int64(1) << 48) - 1), times


def align(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Add the tokens and links of every text in ``documents``, replacing columns of these names.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are counts. ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``. ``links`` has each linked pair of ids (A's id times 2^24 plus B's) and how
    often it occurs. A text that is null or empty, or that a tokenizer changes, has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    kept = documents.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        spelled_a, spelled_b = encoder.tokenizers.spelled_a, encoder.tokenizers.spelled_b
        sizes_a, sizes_b = np.array([*map(len, spelled_a)]), np.array([*map(len, spelled_b)])
        # Every id with the sign that may follow it.
        signs = [f"{i}{sign}" for count, inner, last in ((len(spelled_a), ",", "|"), (len(spelled_b), ",", ";"))
                 for sign in (inner, last) for i in range(count)]
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            coded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) // 4 for ids in coded)
            a, b = (np.frombuffer(b"".join(ids), np.int32).astype(np.int64) for ids in coded)
            first = np.cumsum(n_a) - n_a
            found = walk(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]), first[n_a > 0])
            rows = np.repeat(np.arange(len(n_a)), n_a)
            owner, pairs, times = distinct_links(rows, a, b, found)

            # A group's tokens of A come before its tokens of B, and after those of earlier groups.
            first_a, next_a, first_b, next_b = found.T
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + np.repeat(first_b, next_a - first_a)] = a
            order[np.arange(len(b)) + np.repeat(next_a, next_b - first_b)] = b + 2 * len(spelled_a)
            order[next_a + first_b - 1] += len(spelled_a)
            order[next_a + next_b - 1] += len(spelled_b)
            ends = [0, *np.cumsum(n_a + n_b).tolist()]
            groups = ["".join(map(signs.__getitem__, order[start:end].tolist()))[:-1] for start, end in zip(ends, ends[1:])]

            offsets = np.searchsorted(owner, np.arange(len(n_a) + 1)).astype(np.int32)
            listed = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])
            n_groups = np.bincount(rows[first_a], minlength=len(n_a))
            n_links = np.bincount(owner, weights=times, minlength=len(n_a)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, (n_a, n_b, n_groups, n_links, groups)), pa.ListArray.from_arrays(offsets, listed)],
                [*batch.schema.names, *names])

    none = F.lit(0).cast("long")
    schema = kept.select("*", *(none.alias(name) for name in names[:4]), F.lit("").alias("groups"),
                         F.array().cast("array<struct<pair:bigint,times:bigint>>").alias("links")).schema
    return kept.mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents have each linked ``pair``, and whether its A id has no commoner one (``best``)."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 24)), "linked-pairs")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def rate_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to a stored result of ``align`` that has a unique column ``row``.

    ``n_best`` counts a document's links whose pair is the commonest of its A id, and
    ``count_sum`` adds up in how many documents each link's pair occurs. Pairs in many documents,
    ``common_pairs`` at most, are sent to all tasks; the rest have few rows each and are joined.
    """
    counts = materialize(count_pairs(aligned), "pair-counts")
    power = F.floor(F.log2("documents")).cast("int")
    classes = dict(counts.groupBy(power.alias("power")).count().collect())  # At most 64 rows.
    least, total = 64, 0
    while least > 0 and (total := total + classes.get(least - 1, 0)) <= common_pairs:
        least -= 1
    common, rare = F.broadcast(counts.where(power >= least)), counts.where(power < least)
    links = aligned.select("row", F.inline("links"))
    found = links.join(common, "pair").unionByName(
        links.join(common.select("pair"), "pair", "left_anti").join(rare, "pair"))
    totals = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.drop("n_best", "count_sum").join(totals, "row", "left").fillna(0, ["n_best", "count_sum"])


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` under the two tokenizers in the TOKENIZER_DIR folder."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.from_files(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align(load(spark, data_dir, "documents").select("doc_id", "text"), tokenizers).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
    return rate_links(materialize(aligned, "token-links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
