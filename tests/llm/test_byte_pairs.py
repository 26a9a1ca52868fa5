"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import PATTERN, BytePairs, decode, documents_as_byte_tokens, encode, merge, merge_long

TEXTS = ["Hello  world\n x", "", None, " ", "   lead and trail  ", "é漢字🙂 it's we'll 'tis", "a\tb\r\n\r\n ", "\x00\x01\x1c!\x1c\x85.  x",
         "thethethethe" * 30, "0123456789abcdef" * 40 + " end", "<|endoftext|> plain", "=" * 500 + " " * 700 + "x", "١٢٣½ ǅ́", "ﬀ" * 200]


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_ids_and_bytes_of_odd_texts(spark, pairs, library):
    df = spark.createDataFrame([(t, i, 0) for i, t in enumerate(TEXTS)], "text string, tokens int, decoded int")
    found = decode(encode(df.withColumn("doc_id", F.col("tokens")), pairs), pairs).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and row.n_tokens == len(row.tokens)
        assert bytes(row.decoded) == text.encode()
    assert encode(df.limit(0), pairs).collect() == []


def test_merges_of_random_pieces_with_many_ties():
    ranks = {bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate([b"ab", b"ba", b"aa", b"aba", b"abab", b"bb"])}
    rng = random.Random(5)
    pieces = [bytes(rng.choices(b"abc", k=size)) for size in [*range(1, 70), 200] for _ in range(5)]
    found = merge(pieces, BytePairs(ranks))
    for piece, ids in zip(pieces, found):
        want = [piece[i:i + 1] for i in range(len(piece))]
        while able := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(want, want[1:])) if a + b in ranks]:
            _, at = min(able)
            want[at:at + 2] = [want[at] + want[at + 1]]
        want = [ranks[t] for t in want]
        assert merge_long(piece, ranks) == want
        assert struct.unpack(f"<{len(ids) // 4}I", ids) == ((ranks[piece],) if piece in ranks else tuple(want))
    assert merge([b"xyz"], BytePairs({bytes([i]): i for i in range(256)})) == [struct.pack("<3I", *b"xyz")]


def test_a_long_piece_is_merged_in_time(pairs, library):
    letters = "".join(random.Random(1).choices("etaoin", k=100_000))
    assert merge_long(letters.encode(), pairs.ranks) == library.encode_ordinary(letters)


def test_digests_of_documents(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in documents_as_byte_tokens(spark, sf001).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert found[doc_id] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
