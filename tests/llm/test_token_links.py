"""Token links of two tokenizers against a plain search for shared ends."""

import hashlib
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm.tables import materialize
from tessera.llm.token_links import Tokenizers, align, distinct_links, document_token_links, rate_links, walk

TEXTS = ["Hello  world\n x", "", None, " ", "   lead and trail  ", "é漢字🙂 it's we'll 'tis", "a\tb();\r\n\r\n if {\r\n\t x} ", "▁changed by the second", "\x1c!\x85.  x",
         "thethethethe" * 30, "0123456789abcdef" * 40 + " end", "<|endoftext|> <s> plain", "=" * 500 + " " * 700 + "x", "Hello world", "Hello  world\n x"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizers.from_files(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def plain(tokenizers, texts):
    """Groups and all links of each text; then the figures that the links' counts give."""
    tokenizers.a.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    out, links, counts = [], [], Counter()
    for text in texts:
        groups = []
        ids_a = tokenizers.a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = model.encode(text or "")
        spelled = [tokenizers.spelled_a[i] for i in ids_a], [tokenizers.spelled_b[i] for i in ids_b]
        if text and b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
            ends = [np.cumsum([*map(len, side)]).tolist() for side in spelled]
            start = [0, 0]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                after = [side.index(cut, at) + 1 for side, at in zip(ends, start)]
                groups.append((ids_a[start[0]:after[0]], ids_b[start[1]:after[1]]))
                start = after
        mine = [pair for a, b in groups for pair in product(a, b)]
        counts.update(set(mine))
        links.append(mine)
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append([sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(mine), text])
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return [(*row[:4], sum(counts[p] == highest[p[0]] for p in mine), sum(counts[p] for p in mine), row[4])
            for row, mine in zip(out, links)]


@pytest.mark.parametrize("common_pairs", [0, 20, 1 << 19])
def test_odd_texts(spark, tokenizers, common_pairs):
    df = spark.createDataFrame([(t, i, 0) for i, t in enumerate(TEXTS)], "text string, row long, links int")
    aligned = materialize(align(df, tokenizers), "test-links")
    found = {r.row: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rate_links(aligned, common_pairs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(tokenizers, TEXTS)
    assert found[0][0] > 0 and found[7][:4] == (0, 0, 0, 0)


def test_no_documents(spark, tokenizers):
    df = spark.createDataFrame([], "text string, row long")
    assert rate_links(materialize(align(df, tokenizers), "test-links")).collect() == []


def test_long_documents_and_large_groups():
    rng = random.Random(2)
    sizes = [9000, 3, 5000, 1, 2500]
    ends_a, ends_b, starts, at = [], [], [], 0
    for n, size in enumerate(sizes):  # Text 2 has no shared end but its last.
        starts.append(len(ends_a))
        inner = range(at + 1, at + size * 3)
        a = set(rng.sample(inner, size - 1)) if n != 2 else {i for i in inner if i % 2 and i % 3 == 0}
        b = set(rng.sample(inner, size - 1)) if n != 2 else {i for i in inner if i % 2 == 0 and i % 5 == 0}
        at += size * 3
        ends_a += sorted(a | {at})
        ends_b += sorted(b | {at})
    groups = walk(np.array(ends_a), np.array(ends_b), np.array(starts))
    shared = sorted(set(ends_a) & set(ends_b))
    last_a, last_b = np.searchsorted(ends_a, shared) + 1, np.searchsorted(ends_b, shared) + 1
    assert groups.tolist() == np.stack([np.r_[0, last_a[:-1]], last_a, np.r_[0, last_b[:-1]], last_b], axis=1).tolist()

    a, b = (np.array(rng.choices(range(50), k=len(ends))) for ends in (ends_a, ends_b))
    rows = np.searchsorted(np.cumsum(sizes) * 3, ends_a)
    want = Counter((int(rows[first_a]), (int(x) << 24) | int(y)) for first_a, next_a, first_b, next_b in groups
                   for x in a[first_a:next_a] for y in b[first_b:next_b])
    owner, pairs, times = distinct_links(rows, a, b, groups)
    assert {(o, p): t for o, p, t in zip(owner.tolist(), pairs.tolist(), times.tolist())} == want


def test_documents(spark, sf001, tokenizers):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: (*figures[:6], groups and hashlib.sha256(groups.encode()).hexdigest())
            for r, figures in zip(rows, plain(tokenizers, [r.text for r in rows])) for groups in figures[6:]}
    assert {r[0]: tuple(r)[1:] for r in document_token_links(spark, sf001).collect()} == want
