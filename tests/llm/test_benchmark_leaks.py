"""Benchmark leaks against a brute-force comparison of every window."""

import math
import random
import re

from tessera.llm.benchmark_leaks import find_leaks


def brute_force(documents, items, share=0.8):
    def words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def shingles(w):
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    items = {i: words(t) for i, t in items if len(words(t)) >= 5}
    having = [shingles(w) for w in items.values()]

    def weight(group):
        return sum(math.log1p(len(items) / max(1, sum(s in h for h in having))) for s in group)

    found = set()
    for doc_id, text in documents:
        w = words(text)
        for item, own in items.items():
            sets = [shingles(w[a:a + len(own)]) for a in range(max(1, len(w) - len(own) + 1))]
            if any(x & shingles(own) and weight(x & shingles(own)) >= share * weight(x | shingles(own)) - 1e-9 for x in sets):
                found.add((doc_id, item))
    return found


def test_leaks_equal_brute_force(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 59)))) for i in range(12)]
    items += [(50, items[0][1]), (51, None), (52, "too short")]
    documents = [(0, None), (1, ""), (2, items[3][1].upper().replace(" ", ", ")), (3, "too short"), (4, items[4][1] * 1)]
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        for _, text in rng.sample(items[:12], rng.randint(0, 2)):
            leak = text.split()
            for _ in range(rng.randint(0, 2)):
                leak[rng.randrange(len(leak))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = leak[:rng.choice([len(leak), len(leak), len(leak) // 2])]
        documents.append((10 + i, " ".join(words)))
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, item_id int, n int")
    got = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = brute_force(documents, items)
    assert len(wanted) > 20 and {(r.doc_id, r.item_id) for r in got} == wanted and len(got) == len(wanted)


def test_empty_tables(spark):
    empty, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string")
                  for rows in ([], [(1, 1, "one two three four five six")]))
    assert find_leaks(empty, one).collect() == [] and find_leaks(one, empty).collect() == []
    assert [(r.doc_id, r.at) for r in find_leaks(one, one).collect()] == [(1, 0)]


def test_a_repeated_row_counts_once(spark):
    text = " ".join(f"word{i}" for i in range(30))
    documents = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    found = find_leaks(documents, spark.createDataFrame([(7, text)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, round(r.similarity, 9)) for r in found] == [(1, 7, 1.0)]
