"""Shared passages against a brute-force search for common word windows."""

import random
import re

import pytest

from tessera.llm.repeated_passages import shared_passages


def windows(words, size):
    return {tuple(words[a:a + size]): a for a in range(len(words) - size + 1)}


def shared_words(texts):
    """The words of each document that lie in a 50-word window which another document has."""
    held = {}
    for i, words in texts.items():
        for w in windows(words, 50):
            held.setdefault(w, set()).add(i)
    return {i: {a + d for a in range(len(words) - 49) if len(held[tuple(words[a:a + 50])]) > 1 for d in range(50)}
            for i, words in texts.items()}


def found_words(passages, texts):
    found = {i: set() for i in texts}
    for r in passages:
        found[r.doc_id].update(range(r.at, r.at + r.words))
        assert r.other_id != r.doc_id
        assert set(windows(texts[r.doc_id], 40)) & set(windows(texts[r.other_id], 40))
    return found


@pytest.mark.parametrize("partitions", [1, 5])
def test_every_long_shared_passage_is_found_and_nothing_else(spark, partitions):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(5000)]
    passages = [rng.choices(vocabulary, k=k) for k in (50, 51, 60, 75, 120, 30, 38)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 90))
        for p in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words = words[:at] + p + words[at:]
        rows.append((i, " ".join(words)))
    alone = " ".join(f"only{i}" for i in range(70))
    rows += [(100, None), (101, ""), (102, rows[0][1]), (103, rows[0][1]), (104, "a " * 200), (105, alone), (106, alone)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(partitions)
    texts = {i: re.findall(r"\S+", t or "") for i, t in rows}
    assert found_words(shared_passages(df).collect(), texts) == shared_words(texts)


@pytest.mark.parametrize("common_last", [True, False])
def test_a_passage_is_found_beside_text_that_many_documents_have(spark, common_last):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(5000)]
    common, own = rng.choices(vocabulary, k=45), rng.choices(vocabulary, k=8)
    texts = {}
    for i in range(300):
        middle = own if i % 5 == 0 else rng.choices(vocabulary, k=8)
        middle = middle + common if common_last else common + middle
        texts[i] = rng.choices(vocabulary, k=20) + middle + rng.choices(vocabulary, k=20)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert found_words(shared_passages(df).collect(), texts) == shared_words(texts)


def test_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
