"""Text measures against a plain Python version, and adaptive limits on made-up texts."""

import re
from collections import Counter

from tessera.llm.quality import judge_quality, measure_texts
from tests.llm.test_similar_documents import made_up_documents


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    threes = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    rows = made_up_documents(3)
    odd = ["a\na\n\n \na", "\n", "é# é# é# é#\n\né", "x y z x y z", "a\r\na\n", "\na", "a b c\na b c", "\x0b\x0c", "|" * 9]
    rows += [(2000 + i, t) for i, t in enumerate(odd)]
    df = spark.createDataFrame([(i, t, None, "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    got = {r[0]: tuple(r)[3:] for r in measure_texts(df).collect()}
    assert got == {i: plain(t) for i, t in rows}


def test_unusual_texts_fail_only_in_their_own_source(spark):
    text = " ".join(f"word{i}" for i in range(80))
    coded = " ".join(f"<{i}>|" for i in range(80))
    rows = [(i, text + f" {i}", "en", "prose") for i in range(40)] + [(100, coded, "en", "prose")]
    rows += [(200 + i, coded + f" {i}", "en", None) for i in range(40)] + [(300, "too short", "en", "prose"), (301, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    result = judge_quality(df).collect()
    assert len(result) == len(rows)
    assert {r.doc_id for r in result if not r.kept} == {100, 300, 301}
    assert {r.doc_id for r in result if r.base_failed} == {300, 301}


def test_some_symbols_are_unusual_where_others_have_none(spark):
    words = [f"word{i}" for i in range(80)]
    rows = [(i, " ".join(words) + f" {i}", "en", "prose") for i in range(40)]
    rows += [(100, " ".join(w + "#" * (i % 2) for i, w in enumerate(words)), "en", "prose"),
             (101, " ".join(words) + " #1", "en", "prose")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(df).collect() if not r.kept} == {100}


def test_a_small_source_is_measured_by_its_language_and_then_by_all(spark):
    words = [f"word{i}" for i in range(80)]
    coded = " ".join(f"<{i}>|" for i in range(80))
    rows = [(i, " ".join(words) + f" {i}", "en", "prose") for i in range(40)]
    rows += [(100, coded, "en", "alone"), (101, " ".join(words), "en", "other"),
             (102, coded, "de", "alone"), (103, " ".join(words), None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in judge_quality(df).collect() if not r.kept} == {100, 102}


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
