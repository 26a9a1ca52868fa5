"""Byte-level BPE: texts as token ids of a rank file, and back.

A text is split by a pattern, and within each piece the neighbours whose joined bytes have the
lowest rank merge first, the leftmost of equal ones. A segment tree over the byte positions
of a piece holds the rank of every pair at its left end, so the next merge is at the root
and changes three leaves. A long piece thus takes n log n steps. The trees of many pieces
stand side by side in one array and take their steps together.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.tables import load
from tessera.llm.words import slices

#: The pieces of English-centred byte-level vocabularies: endings, letters, digits, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text split at a time; a longer text stands alone.
SLICE_BYTES = 1 << 20

#: Distinct pieces whose ids a task remembers from slice to slice.
REMEMBERED = 1 << 18

#: Bytes of the longest piece that merges side by side with others, and the leaves of all trees that do.
LONG_PIECE = 64
LEAVES = 1 << 19

#: Tokens decoded at a time, so that their bytes stay within some dozen MB.
DECODED_TOKENS = 1 << 19

_NEVER = 1 << 62


@dataclass
class BytePairs:
    """Token ids by their bytes, which are also the ranks of merges, and the split pattern."""

    ranks: dict[bytes, int]
    pattern: str = PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> BytePairs:
        """Read lines of a base64-coded token and its rank."""
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
        return cls(ranks, pattern)

    def __post_init__(self) -> None:
        ranks = self.ranks
        if not all(bytes([i]) in ranks for i in range(256)):
            raise ValueError("the ranks lack some single bytes, so they cannot encode every text")
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        joined = {(ranks[token[:i]] << 32) + ranks[token[i:]]: rank for token, rank in ranks.items()
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[pair] for pair in self.pairs.tolist()] + [_NEVER])

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair of neighbours merges into, or ``_NEVER``."""
        if not len(self.pairs):
            return np.full(len(left), _NEVER)
        pair = (left << 32) + right
        place = np.searchsorted(self.pairs, pair)
        place[self.pairs[np.minimum(place, len(self.pairs) - 1)] != pair] = -1
        return self.joined[place]


class _Trees:
    """A segment tree of ``size`` leaves for each piece, with the least rank and its place at the root."""

    def __init__(self, pieces: list[bytes], size: int, pairs: BytePairs) -> None:
        self.pairs, self.size, self.count = pairs, size, len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.alive = np.arange(size) < lengths[:, None]
        tokens = np.zeros((len(pieces), size + 1), np.int64)
        tokens[:, :size][self.alive] = pairs.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        self.tokens, self.lengths = tokens.ravel(), lengths
        self.after = np.tile(np.arange(1, size + 2), len(pieces))
        self.before = np.tile(np.arange(-1, size), len(pieces))
        self.nodes = np.full((len(pieces), 2 * size), _NEVER)
        row, place = np.nonzero(np.arange(1, size + 1) < lengths[:, None])
        self.nodes[row, size + place] = self.ranks(row, place, place + 1)
        level = size
        while level > 1:
            below = self.nodes[:, level:2 * level]
            level //= 2
            np.minimum(below[:, ::2], below[:, 1::2], out=self.nodes[:, level:2 * level])
        self.nodes = self.nodes.ravel()

    def ranks(self, row: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair with its place in the piece, so that the leftmost of equal ones is least."""
        at = row * (self.size + 1)
        found = self.pairs.join(self.tokens[at + left], self.tokens[at + right])
        return np.where((found < _NEVER) & (right < self.lengths[row]), found * self.size + left, _NEVER)

    def put(self, row: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
        """Set one leaf of each row's tree and the nodes above it."""
        root = row * (2 * self.size)
        node = self.size + place
        self.nodes[root + node] = value
        while node[0] > 1:
            node = node >> 1
            below = root + 2 * node
            self.nodes[root + node] = np.minimum(self.nodes[below], self.nodes[below + 1])

    def merge(self) -> None:
        """Merge the least pair of every piece until none has one left."""
        row = np.arange(self.count)
        while len(row := row[self.nodes[row * (2 * self.size) + 1] < _NEVER]):
            token, start = np.divmod(self.nodes[row * (2 * self.size) + 1], self.size)
            at = row * (self.size + 1)
            gone = self.after[at + start]
            end = self.after[at + gone]
            self.tokens[at + start] = token
            self.after[at + start] = end
            self.before[at + end] = start
            self.alive[row, gone] = False
            self.put(row, gone, _NEVER)
            self.put(row, start, self.ranks(row, start, end))
            inner = start > 0
            if inner.any():
                row_, start = row[inner], start[inner]
                left = self.before[at[inner] + start]
                self.put(row_, left, self.ranks(row_, left, start))


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece, whose tree takes its steps alone."""
    count = len(piece)
    size = 1 << (count - 1).bit_length()
    after, before = list(range(1, count + 1)), list(range(-1, count))

    def rank(start: int) -> int:
        middle = after[start]
        found = ranks.get(piece[start:after[middle]]) if middle < count else None
        return _NEVER if found is None else found * size + start

    tree = [_NEVER] * size + [rank(i) for i in range(count)] + [_NEVER] * (size - count)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(start: int, value: int) -> None:
        node = size + start
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < _NEVER:
        start = tree[1] % size
        gone = after[start]
        after[start] = after[gone]
        before[after[gone]] = start
        put(gone, _NEVER)
        put(start, rank(start))
        if start > 0:
            put(before[start], rank(before[start]))

    ids, start = [], 0
    while start < count:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


def merge(pieces: list[bytes], pairs: BytePairs) -> list[bytes]:
    """Token ids of each piece as little-endian 32-bit integers; a piece that is a token stays whole."""
    out, of_size = [b""] * len(pieces), defaultdict(list)
    for i, piece in enumerate(pieces):
        if piece in pairs.ranks:
            out[i] = np.array([pairs.ranks[piece]], "<i4").tobytes()
        elif len(piece) > LONG_PIECE:
            out[i] = np.array(merge_long(piece, pairs.ranks), "<i4").tobytes()
        else:
            of_size[1 << (len(piece) - 1).bit_length()].append(i)
    for size, places in of_size.items():
        for at in range(0, len(places), LEAVES // size):
            some = places[at:at + LEAVES // size]
            trees = _Trees([pieces[i] for i in some], size, pairs)
            trees.merge()
            ids = trees.tokens.reshape(len(some), size + 1)[:, :size][trees.alive].astype("<i4").tobytes()
            ends = [0, *(4 * np.cumsum(trees.alive.sum(axis=1))).tolist()]
            for i, start, end in zip(some, ends, ends[1:]):
                out[i] = ids[start:end]
    return out


def encode(documents: DataFrame, pairs: BytePairs) -> DataFrame:
    """Add ``tokens`` (ids) and ``n_tokens`` to ``documents``, replacing columns of these names.

    Null and empty texts have no tokens. Strings of special tokens are read as plain text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pairs)
    kept = documents.drop("tokens", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(shared.value.pattern).findall
        known: dict[str, bytes] = {}
        for batch in slices(batches, max_bytes=SLICE_BYTES):
            pieces = [split(text or "") for text in batch.column("text").to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set(chain.from_iterable(pieces)).difference(known))
            known.update(zip(new, merge([piece.encode() for piece in new], shared.value)))
            coded = [b"".join(map(known.__getitem__, row)) for row in pieces]
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in coded)])
            tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(coded), "<i4"))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, pa.array(np.diff(offsets))],
                                             [*batch.schema.names, "tokens", "n_tokens"])

    schema = kept.select("*", F.array().cast("array<int>").alias("tokens"), F.lit(0).cast("long").alias("n_tokens")).schema
    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, pairs: BytePairs) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` spell; null tokens spell nothing."""
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = {rank: token for token, rank in shared.value.ranks.items()}

        def spell(ids: pa.ListScalar) -> bytes:
            values = ids.values
            if values is None:
                return b""
            parts = (values.slice(at, DECODED_TOKENS).to_pylist() for at in range(0, len(values), DECODED_TOKENS))
            return b"".join(map(spelled.__getitem__, chain.from_iterable(parts)))

        for batch in batches:
            counts = np.cumsum([0, *(len(ids.values or ()) for ids in batch.column("tokens"))])
            cuts = [0, *(np.flatnonzero(np.diff(counts[1:] // DECODED_TOKENS)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(map(spell, part.column("tokens")), pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return kept.mapInArrow(run, kept.select("*", F.lit(b"").alias("decoded")).schema)


@F.arrow_udf(StringType())
def sha256_of_ids(tokens: pa.Array) -> pa.Array:
    """Hex digest of each row's ids as little-endian 32-bit integers."""
    return pa.array([hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in tokens], pa.string())


def documents_as_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` encoded and decoded with the ranks in the TOKENIZER_DIR folder."""
    pairs = BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    restored = decode(encode(load(spark, data_dir, "documents").select("doc_id", "text"), pairs), pairs)
    return restored.select("doc_id", "n_tokens", sha256_of_ids("tokens").alias("ids_sha256"),
                           F.sha2("decoded", 256).alias("decoded_sha256"))
