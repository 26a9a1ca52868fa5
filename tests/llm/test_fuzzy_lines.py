"""Fuzzy line removal against brute force, and results on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from tessera.llm.filters import mark_batches, mark_keys
from tessera.llm.fuzzy_lines import RUN, _lines, _lines_that_meet, _meetings, remove_repeated_lines, repeated_lines


def edits(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_every_near_repeat_is_found_and_nothing_else(spark):
    rng = random.Random(2)
    vocabulary = [a + b + c for a in "bcdfgklm" for b in "aeiou" for c in "nprstvxz"]
    lines = []
    for size in [*range(5, 31), 50, 80, 300]:
        for changes in (size // 5, size // 5, size // 5 + 1):
            line = rng.choices(vocabulary, k=size)
            other = list(line)
            for at in rng.sample(range(size), changes):
                other[at] = rng.choice(["changed", "other", "word"])
            if changes > 1 and rng.random() < 0.5:
                del other[rng.choice([i for i, w in enumerate(other) if w in ("changed", "other", "word")])]
            lines += [line, other]
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    wanted = {j for j in range(len(lines)) for i in range(j)
              if min(len(lines[i]), len(lines[j])) >= 5
              and edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j])) // 5}
    assert len(wanted) > 50
    assert {r.doc_id for r in repeated_lines(df).collect()} == wanted


def test_near_repeats_among_many_lines_with_a_common_passage(spark):
    rng = random.Random(5)
    vocabulary = [a + b + c for a in "bcdfgklm" for b in "aeiou" for c in "nprstvxz"]
    passage = rng.choices(vocabulary, k=12)
    lines = [passage + rng.choices(vocabulary, k=28) for _ in range(150)]
    for line in lines[:150:10]:
        lines.append([*line[:20], "changed", *line[21:30], *line[31:]])
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in repeated_lines(df).collect()} == set(range(150, 165))


def test_lines_that_only_share_a_passage_are_not_compared(spark):
    rng = random.Random(7)
    vocabulary = [a + b + c for a in "bcdfgklm" for b in "aeiou" for c in "nprstvxz"]
    passage = rng.choices(vocabulary, k=12)
    texts = [" ".join(passage + rng.choices(vocabulary, k=28)) for _ in range(300)]
    texts.append(texts[0].replace(texts[0].split()[20], "changed"))
    lines = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").mapInArrow(
        _lines, "doc_id long, line int, key long, words binary")
    met = _lines_that_meet(lines.select("key", "words"), 80).collect()
    assert 1 <= len(met) < 100 and not any(r.large for r in met)


def test_near_repeats_with_half_of_the_words_changed(spark):
    rng = random.Random(11)
    vocabulary = [a + b + c for a in "bcdfgklm" for b in "aeiou" for c in "nprstvxz"]
    lines = []
    for size in range(5, 25):
        line = rng.choices(vocabulary, k=size)
        lines += [line, [w if i % 2 else "changed" for i, w in enumerate(line, size % 2)]]
    df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    ends = list(range(len(lines)))
    for j in range(len(lines)):
        for i in range(j):
            if edits(lines[i], lines[j]) <= max(len(lines[i]), len(lines[j])) // 2:
                old, new = ends[j], ends[i]
                ends = [new if e == old else e for e in ends]
    wanted = {j for j in range(len(lines)) if ends[j] in ends[:j]}
    assert len(wanted) >= 20
    assert {r.doc_id for r in repeated_lines(df, 50).collect()} == wanted


def test_pairs_of_a_group_come_together():
    runs = np.zeros(100, RUN)
    runs["line"], runs["size"], runs["block"] = np.arange(100), 10, 7
    found = list(_meetings(80)(iter([pa.RecordBatch.from_arrays([pa.array([0]), pa.array([runs.tobytes()])], ["bucket", "runs"])])))
    assert len(found) == 1
    pairs = set(zip(found[0].column("a").to_pylist(), found[0].column("b").to_pylist()))
    assert found[0].num_rows == 4950 and pairs == {(a, b) for b in range(100) for a in range(b)}


def test_lines_keep_their_numbers_beside_blank_ones():
    texts = [None, "", "\n", "a b\n\n", "\n \na  b\none two three four five\n7\n", "7"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    rows = pa.Table.from_batches(list(_lines(iter([batch])))).to_pylist()
    keys = {(r["doc_id"], r["line"]): r["key"] for r in rows}
    assert sorted(keys) == [(3, 0), (4, 2), (4, 3), (4, 4), (5, 0)] and len(rows) == 5
    assert keys[3, 0] == keys[4, 2] and keys[4, 4] == keys[5, 0] and len(set(keys.values())) == 3


def test_filter_marks_the_keys_of_all_batches(spark):
    keys = spark.range(0, 5000, 1, 4)
    found = mark_batches(keys, lambda batch: batch.column(0).to_numpy().view("u8"), 1 << 20)
    assert (found == mark_keys(keys, 1 << 20)).all()


def test_short_lines_and_text_without_spaces(spark):
    rows = [(1, "Read more\nPage 1\n---\n2024"), (2, "Read  more\nPage 2\n---\n2024\nread more"),
            (3, "今天我們在公園裡看見了很多美麗的花"), (4, "昨天我們在公園裡看見了很多美麗的花"), (5, "他們明天要去學校上課然後回家吃飯")]
    got = {(r.doc_id, r.line) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(2, 0), (2, 2), (2, 3), (4, 0)}


def test_repeats_go_and_the_first_occurrence_stays(spark):
    long = " ".join(f"word{i}x" for i in range(200))
    words = "all rights reserved by the owners of page"
    rows = [
        (5, f"Own line of this document here.\n{words} 12\nshort line\n\n{long}"),
        (6, f"{words.upper()} 97!!\nshort line\nAnother line that nobody else has"),
        (7, f"{words} 3\n{words} 4"),
        (8, None), (9, ""), (10, "\n\n"),
        (11, long.replace("word77x", "word77z") + "\nlast line of the text é"),
        (None, words),
    ]
    df = spark.createDataFrame([(t, i, "k") for i, t in rows], "text string, doc_id long, line string")
    got = {r.doc_id: r for r in remove_repeated_lines(df).collect()}
    assert len(got) == len(rows)
    assert got[5].text == rows[0][1] and got[5].lines_removed == 0
    assert got[6].text == "Another line that nobody else has"
    assert (got[7].text, got[7].lines_removed, got[7].line) == ("", 2, "k")
    assert (got[8].text, got[9].text, got[10].text, got[None].text) == (None, "", "\n\n", words)
    assert got[11].text == "last line of the text é"


def test_clashing_names(spark):
    df = spark.createDataFrame([(1, "same line", 5, "a", 0), (2, "same line", 6, "b", 0)],
                               "doc_id long, text string, repeated int, of_doc string, lines_removed int")
    got = {tuple(r) for r in remove_repeated_lines(df).collect()}
    assert got == {(1, "same line", 5, "a", 0), (2, "", 6, "b", 1)}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
