"""Piece encoding: the model's own ids, best scores against a plain search, open chunks, exact round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tessera.llm.encoded_documents import default_model, encode_documents
from tessera.llm.pieces import Pieces, decode_ids, encode_long, encode_texts


@pytest.fixture(scope="module")
def pieces(tmp_path_factory):
    """The default model's pieces as a unigram model, less likely the later they were merged."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -np.log(2.0 + min(max(-piece.score, 0), len(model.pieces)))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return Pieces.from_file(str(path))


def best_score(pieces, data):
    single = set(pieces.byte_ids.tolist())
    table = {s: pieces.scores[i] for i, s in enumerate(pieces.spelled) if s and i not in single}
    lowest = pieces.scores[pieces.byte_ids[0]]
    best = [0.0] + [-1e18] * len(data)
    for end in range(1, len(data) + 1):
        best[end] = best[end - 1] + lowest
        for start in range(max(0, end - pieces.longest), end):
            if data[start:end] in table:
                best[end] = max(best[end], best[start] + table[data[start:end]])
    return best[-1]


TEXTS = ["Hello  world\n x", "", None, " ", "   lead and trail  ", "é漢字🙂▁literal", "a\tb\r\n", "\x00\x01", "thethethethe" * 30,
         "0123456789abcdef" * 40 + " end", "same word same word", "ﬀ" * 200, " " * 100 + "x"]


def test_texts_are_restored_with_the_best_scores(pieces):
    texts = pa.array(TEXTS)
    ids, offsets = encode_texts(pieces, texts)
    assert decode_ids(pieces, ids, offsets).to_pylist() == [t or "" for t in TEXTS]
    for i, text in enumerate(TEXTS):
        got = pieces.scores[ids[offsets[i]:offsets[i + 1]]].sum()
        assert got == pytest.approx(best_score(pieces, (" " + text).encode() if text else b""))


def test_chunks_with_open_ends_equal_one_search(pieces):
    rng = random.Random(1)
    words = [s for s in pieces.spelled if len(s) > 3 and b" " not in s]
    for size in (1, 24, 25, 26, 50, 51, 300, 1000):
        data = b"".join(rng.choices(words, k=size))[:size]
        ids = encode_long(pieces, data, chunk=25)
        assert b"".join(pieces.spelled[i] for i in ids) == data
        assert pieces.scores[ids].sum() == pytest.approx(best_score(pieces, data))


def test_merges_are_those_of_the_model(spark, sf001):
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    given = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").limit(300).toPandas()["text"]
    texts = [t for t in [*TEXTS, *given, " thin", "in the thin\n  thing"] if t and "▁" not in t]
    ids, offsets = encode_texts(Pieces.from_file(default_model()), pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == model.encode(texts)


def test_documents(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces string")
    got = encode_documents(df).collect()
    assert len(got) == len(TEXTS) and all(r.restored and r.n_pieces == len(r.pieces) for r in got)
    assert encode_documents(df.limit(0)).collect() == []
