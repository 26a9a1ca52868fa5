"""Encoding texts into SentencePiece pieces, and decoding them.

A BPE model joins neighbouring pieces in the order of its ranks. No piece crosses the start
of a space-separated word, so the model merges each distinct word once.

For other models the best segmentation maximises the sum of piece scores (a path through a max-plus
lattice). Scores of long stretches combine associatively, so a text is cut into chunks
that are solved side by side: each chunk yields a matrix with the best score from every
way to enter it to every way to leave it, where a way is how far a piece reaches across
the boundary. A scan over the matrices fixes the boundaries, and each chunk is then traced
back on its own. Space-separated words have a single way in and out, and equal ones are
solved once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.llm.words import hash_spans, slices

#: Bytes of a chunk within a word that is longer than that.
CHUNK_BYTES = 256

#: Paths through open chunks that are followed at a time.
PATHS = 1 << 14

#: Ids decoded at a time; bounds the temporaries to a few dozen MB.
DECODED_IDS = 1 << 19

#: Slots of the piece lookup table (a power of two, far above the number of pieces).
_SLOT_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.float64(-1e18)


@dataclass
class Pieces:
    """Bytes and scores of the usable pieces, and the ids of the byte pieces.

    ``merger`` is set for BPE models and encodes words exactly as they are spelled.
    """

    spelled: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    merger: sentencepiece.SentencePieceProcessor | None = None

    @classmethod
    def from_file(cls, path: str) -> Pieces:
        """Read a SentencePiece model whose pieces include one for every byte."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        spelled, scores, byte_ids = [], np.zeros(count), np.full(256, -1)
        for i in range(count):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                spelled.append(bytes([int(piece[3:-1], 16)]))
            else:
                special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                spelled.append(b"" if special else piece.replace("▁", " ").encode())
            scores[i] = model.get_score(i)
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
            proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
                name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
            merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
            return cls(spelled, scores, byte_ids, merger)
        lowest = scores.min() - 2.0
        scores[byte_ids] = lowest
        return cls(spelled, scores, byte_ids)

    def __post_init__(self) -> None:
        bytes_only = set(self.byte_ids.tolist())
        self.longest = max((len(s) for s in self.spelled), default=1)
        self.slots = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self.ids = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        usable = [i for i, s in enumerate(self.spelled) if s and i not in bytes_only and b" " not in s.lstrip(b" ")]
        values = np.zeros(len(usable), dtype=np.uint64)
        for place in range(self.longest):
            byte = np.array([s[place] + 1 if place < len(s) else 0 for s in (self.spelled[i] for i in usable)], np.uint64)
            values = np.where(byte > 0, values * _BASE + byte, values)
        for i, value, slot in zip(usable, values, self._slot(values)):
            while self.ids[slot] >= 0:
                slot = (slot + 1) % len(self.ids)
            self.slots[slot], self.ids[slot] = value, i
        self.probes = 1
        used = self.ids >= 0
        while (np.convolve(used, np.ones(self.probes + 1), "valid") > self.probes).any():
            self.probes += 1

    @staticmethod
    def _slot(value):
        return (((value ^ (value >> np.uint64(32))) * _BASE) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """Piece id of each hash, or -1."""
        slot = self._slot(value)
        found = np.where(self.slots[slot] == value, self.ids[slot], -1)
        for step in range(1, self.probes):
            other = (slot + step) % len(self.ids)
            hit = (found < 0) & (self.slots[other] == value)
            found[hit] = self.ids[other][hit]
        return found


def _solve(pieces: Pieces, rows: np.ndarray, size: np.ndarray, enter: np.ndarray, ahead: int):
    """Best scores and last pieces at every position of many chunks at once.

    ``rows`` holds the chunks' bytes and ``ahead`` bytes beyond; ``size`` is how many may
    start a piece; ``enter`` is where each path begins. Chunks come longest first.
    """
    n, width = len(rows), rows.shape[1]
    score = np.full((n, width + 1), _NEVER)
    last = np.full((n, width + 1), -1, dtype=np.int32)
    score[np.arange(n), enter] = 0.0
    for start in range(int(size.max(initial=0))):
        live = int(np.searchsorted(-size, -start, side="left"))
        value = np.zeros(live, dtype=np.uint64)
        here = score[:live, start]
        for length in range(1, min(pieces.longest, width - start) + 1):
            fits = int(np.searchsorted(-size, -(start + length - ahead), side="right"))
            if fits < live:
                live, value, here = fits, value[:fits], here[:fits]
            if live == 0:
                break
            byte = rows[:live, start + length - 1]
            value = value * _BASE + byte.astype(np.uint64) + np.uint64(1)
            ids = pieces.byte_ids[byte].astype(np.int32) if length == 1 else np.full(live, -1, np.int32)
            better = pieces.find(value)
            ids = np.where(better >= 0, better, ids)
            total = np.where(ids >= 0, here + pieces.scores[ids], _NEVER)
            won = total > score[:live, start + length]
            score[:live, start + length][won] = total[won]
            last[:live, start + length][won] = ids[won]
    return score, last


def _trace(pieces: Pieces, last: np.ndarray, enter: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of every chunk from ``enter`` to ``leave``, as flat ids and counts."""
    lengths = np.array([len(s) for s in pieces.spelled])
    steps, at = [], leave.copy()
    while (at > enter).any():
        active = np.flatnonzero(at > enter)
        ids = last[active, at[active]]
        steps.append((active, ids))
        at[active] -= lengths[ids]
    if not steps:
        return np.empty(0, np.int32), np.zeros(len(last), np.int64)
    owner = np.concatenate([a for a, _ in steps[::-1]])
    ids = np.concatenate([i for _, i in steps[::-1]])
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(last))


def _combine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Max-plus product of stacks of matrices."""
    out = np.full_like(x, _NEVER)
    for k in range(x.shape[2]):
        np.maximum(out, x[:, :, k, None] + y[:, k, None, :], out=out)
    return out


def _scan(matrices: np.ndarray) -> np.ndarray:
    """Products of the first 1, 2, ... matrices, combining pairs first."""
    if len(matrices) == 1:
        return matrices
    even = len(matrices) // 2 * 2
    pairs = _scan(_combine(matrices[0:even:2], matrices[1:even:2]))
    out = np.empty_like(matrices)
    out[0], out[1:even:2] = matrices[0], pairs
    if len(matrices) > 2:
        rest = matrices[2::2]
        out[2::2] = _combine(pairs[:len(rest)], rest)
    return out


def encode_long(pieces: Pieces, data: bytes, chunk: int = CHUNK_BYTES) -> np.ndarray:
    """Encode a stretch without word boundaries, by chunks with open ends."""
    ways = pieces.longest
    chunk = max(chunk, ways)
    count = -(-len(data) // chunk)
    padded = np.frombuffer(data + bytes(count * chunk + ways - len(data)), np.uint8)
    rows = np.stack([padded[i * chunk:(i + 1) * chunk + ways - 1] for i in range(count)])
    tail = len(data) - (count - 1) * chunk
    size = np.r_[np.full(count - 1, chunk), tail]
    matrices = np.full((count, ways, ways), _NEVER)
    for at in range(0, count, max(1, PATHS // ways)):
        part = np.repeat(np.arange(at, min(count, at + max(1, PATHS // ways))), ways)
        score, _ = _solve(pieces, rows[part], size[part], np.minimum(np.arange(len(part)) % ways, size[part]), ways - 1)
        matrices[at:part[-1] + 1] = score[:, chunk:chunk + ways].reshape(-1, ways, ways)
        if part[-1] == count - 1:
            matrices[-1] = _NEVER
            matrices[-1, :, 0] = np.where(np.arange(ways) <= tail, score[-ways:, tail], _NEVER)
    totals = _scan(matrices)
    # Walk the boundaries back from the end, where nothing reaches beyond the text.
    leave = np.zeros(count, dtype=np.int64)
    for i in range(count - 1, 0, -1):
        leave[i - 1] = np.argmax(totals[i - 1, 0] + matrices[i, :, leave[i]])
    enter = np.r_[0, leave[:-1]]
    leave = np.where(np.arange(count) < count - 1, chunk + leave, tail)
    found = []
    for at in range(0, count, PATHS):
        part = slice(at, at + PATHS)
        _, last = _solve(pieces, rows[part], size[part], enter[part], ways - 1)
        found.append(_trace(pieces, last, enter[part], leave[part])[0])
    return np.concatenate(found)


def _spread(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + counts[i]`` for every i, in one array."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _merge_words(pieces: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids and counts of each word under a BPE model.

    The model reads U+2581 as a space, so that character is spelled in bytes instead.
    """
    found = pieces.merger.encode(words, num_threads=1)
    mark = pieces.byte_ids[list("▁".encode())].tolist()
    for i, word in enumerate(words):
        if "▁" in word:
            first, *others = pieces.merger.encode(word.split("▁"), num_threads=1)
            found[i] = first + [x for ids in others for x in mark + ids]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


def encode_texts(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in one array, and the offsets of each text in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
    texts = pc.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    ends = np.r_[starts[1:], len(data)]
    _, first, same = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    if pieces.merger is not None:
        ids, counts = _merge_words(pieces, [data[starts[i]:ends[i]].tobytes().decode() for i in first])
        return _in_texts(ids, counts, same, starts, offsets)
    size = (ends - starts)[first]
    order = np.argsort(-size, kind="stable")
    first, size, rank = first[order], size[order], np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    found, counts = [], np.zeros(len(first), np.int64)
    long = int(np.searchsorted(-size, -CHUNK_BYTES, side="left"))
    for i in range(long):
        found.append(encode_long(pieces, data[starts[first[i]]:ends[first[i]]].tobytes()))
        counts[i] = len(found[-1])
    at = long
    while at < len(first):
        to = min(len(first), at + (1 << 20) // int(size[at] + 1) + 1)
        width = int(size[at])
        places = starts[first[at:to], None] + np.arange(width)
        rows = np.where(np.arange(width) < size[at:to, None], data[np.minimum(places, len(data) - 1)], 0).astype(np.uint8)
        begin = np.zeros(to - at, np.int64)
        _, last = _solve(pieces, rows, size[at:to], begin, 0)
        ids, counts[at:to] = _trace(pieces, last, begin, size[at:to])
        found.append(ids)
        at = to
    return _in_texts(np.concatenate(found).astype(np.int32), counts, rank[same], starts, offsets)


def _in_texts(ids: np.ndarray, counts: np.ndarray, used: np.ndarray, starts: np.ndarray, offsets: np.ndarray):
    """Put the ids of distinct words where the texts use them; ``used`` names the word at each start."""
    places = np.cumsum(counts) - counts
    totals = np.r_[0, np.cumsum(counts[used])]
    return ids[_spread(counts[used], places[used])], totals[np.searchsorted(starts, offsets)]


def decode_ids(pieces: Pieces, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of encoded rows; the space put before each text is taken off again."""
    table = np.frombuffer(b"".join(pieces.spelled), np.uint8)
    sizes = np.array([len(s) for s in pieces.spelled])
    starts = np.cumsum(sizes) - sizes
    data = table[_spread(sizes[ids], starts[ids])]
    ends = np.r_[0, np.cumsum(sizes[ids])][offsets]
    lead = ends[:-1][ends[1:] > ends[:-1]]
    keep = np.ones(len(data), dtype=bool)
    keep[lead] = False
    ends = ends - np.searchsorted(lead, ends)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[keep]))])


def encode(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``pieces`` (ids) and ``n_pieces`` to ``documents``, replacing columns of these names.

    Null and empty texts have no pieces. ``decode`` restores every other text exactly.
    """
    shared = documents.sparkSession.sparkContext.broadcast(pieces)
    kept = documents.drop("pieces", "n_pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = encode_texts(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                 pa.array(np.diff(offsets))], [*batch.schema.names, "pieces", "n_pieces"])

    schema = kept.select("*", F.array().cast("array<int>").alias("pieces"), F.lit(0).cast("long").alias("n_pieces")).schema
    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the text that the ids in ``pieces`` spell; null ids read as an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column("pieces")), 0).to_numpy()
            ends = np.cumsum(counts)
            cuts = np.flatnonzero(np.diff(ends // DECODED_IDS)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                ids = part.column("pieces").flatten().to_numpy()
                texts = decode_ids(shared.value, ids, np.r_[0, np.cumsum(counts[start:end])])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.string())], [*part.schema.names, "decoded"])

    return kept.mapInArrow(run, kept.select("*", F.lit("").alias("decoded")).schema)
