"""Removal of repeated windows against a brute-force version."""

import random
import re

import pytest

from tessera.llm.repeated_windows import remove_repeated_windows, split_texts
from tests.llm.test_similar_documents import made_up_documents


def brute_force(rows, size):
    texts = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - size + 1):
            first.setdefault(tuple(texts[d][i:i + size]), d)
    out = []
    for d, words in texts.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < d:
                gone.update(range(i, i + size))
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("size", [13, 7])
def test_kept_words_equal_brute_force(spark, size):
    rows = made_up_documents(11)
    rng = random.Random(4)
    low = [" ".join(rng.choices("ab", k=60)) for _ in range(12)]  # many repeats within and across texts
    rows += [(1000 + i, t) for i, t in enumerate(low)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    assert sorted(map(tuple, remove_repeated_windows(df, size).collect())) == brute_force(rows, size)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_texts_that_may_lose_words_are_joined(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(1000)] + [(-5, None)], "doc_id long, text string")
    some, others = split_texts(texts, spark.createDataFrame([(3,), (-5,)], "doc_id long"))
    some, others = ({r.doc_id for r in part.collect()} for part in (some, others))
    assert {3, -5} <= some and len(some) < 20
    assert not some & others and len(some) + len(others) == 1001
