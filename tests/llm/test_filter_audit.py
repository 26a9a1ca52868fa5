"""The filter audit against a plain run of every order over the documents."""

import re
from itertools import permutations

import pytest

from tessera.llm.filter_audit import audit_filters

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """The letters that each row fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)}
        out.append({letter for letter, is_bad in bad.items() if is_bad})
    return out


def plain(rows, labels):
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, is_toxic in labels if is_toxic == 1 and d is not None}
    failed = failures(rows)
    out, removals = {}, {}
    for part in {s or "" for _, _, s in rows}:
        mine = [(d, bad) for (d, _, s), bad in zip(rows, failed) if (s or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d, bad in left if letter in bad]
                all_failing = sum(letter in bad for _, bad in mine)
                left = [(d, bad) for d, bad in left if letter not in bad]
                removals[part, letter] = removals.get((part, letter), 0) + len(gone)
                out[part, order, step] = [len(left), len(gone), all_failing - len(gone), sum(bad == {letter} for _, bad in mine),
                                          sum(d in good for d in gone), sum(d in toxic for d in gone)]
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture
def rows():
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " #", "Short TEXT", "a " * 300, "A B " * 150, None, "", " \t\n", long.upper(), "Short TEXT",
             "é\x0bé\x0cx\x1cy", " ".join(f"W{i}" for i in range(200)), "x y " * 101 + long, long, "|"]
    rows = [(i * 3 % 17, text, [None, "", "s1", "s2"][i % 4]) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[0], (None, long, "s1"), (None, "Short TEXT", "s2")]


def test_every_order_equals_a_plain_run(spark, rows):
    labels = [(d, d % 2, int(d % 3 == 0)) for d in range(12)] + [(3, 0, 1), (None, 1, 1), (4, None, None)]
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain(rows, labels)


def test_columns_that_clash_do_not_matter(spark, rows):
    df = spark.createDataFrame([(*r, 1, 2, "x", 3) for r in rows], DOCUMENTS + ", quality int, part int, words string, failed int")
    labels = spark.createDataFrame([(1, 1, 1, "s")], LABELS + ", source string")
    assert audit_filters(df, labels).count() == 3 * 600


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).collect() == []


def test_more_sources_than_a_recursion_returns_by_default(spark):
    df = spark.range(3500).selectExpr("id AS doc_id", "'x' AS text", "string(id) AS source")
    assert audit_filters(df, spark.createDataFrame([], LABELS)).count() == 3500 * 600
