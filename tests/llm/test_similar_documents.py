"""Near-identical document groups against a brute-force comparison of all pairs."""

import random
import re

from tessera.llm import similar_documents
from tessera.llm.similar_documents import similar_groups
from tests.conftest import plan_text


def brute_force(rows, percent=80, size=5):
    sets = {}
    for doc_id, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                        or ({tuple(words)} if words else set()))
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return sorted((d, len(sets[d]), root(d)) for d in ids)


def made_up_documents(seed):
    """Random texts: originals, copies with edits, a shared line, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = " ".join(rng.choices(vocabulary, k=12))
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(5, 150))
        texts.append(" ".join(words) + "\n" + shared)
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).upper() + "  " + shared)
    base = rng.choices(vocabulary, k=140)
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += ["", None, " \t\n", "one two", "one  TWO", "one two three four five", "é", "É", texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs_comparison(spark):
    rows = made_up_documents(5)
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long")
    assert sorted(map(tuple, similar_groups(df).collect())) == brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(df).collect())) == [(3, 1, 3), (3, 1, 3)]


def test_tasks_need_one_python_process(spark, monkeypatch):
    plans, store = [], similar_documents.materialize

    def keep_plan(df, label):
        plans.append(plan_text(df))
        return store(df, label)

    monkeypatch.setattr(similar_documents, "materialize", keep_plan)
    similar_groups(spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g h i")], "doc_id long, text string"))
    within_a_task = r"(?:[^\n]*(?:Project|Filter|BroadcastHashJoin)[^\n]*\n)*"
    assert any("MapInArrow" in plan for plan in plans)
    assert not any(re.search(rf"MapInArrow[^\n]*\n{within_a_task}[^\n]*MapInArrow", plan) for plan in plans)


def test_only_similar_long_documents_are_compared_in_full(spark, monkeypatch):
    # Made-up texts: 2 has two thirds of the words of 1; 3 is 1 with a few more words, which double the width of its summary.
    words = [f"w{i}" for i in range(5400)]
    rows = [(1, " ".join(words[:4090])), (2, " ".join(words[1300:5390])), (3, " ".join(words[:4110]))]
    compared, store = [], similar_documents.materialize

    def keep_pairs(df, label):
        stored = store(df, label)
        compared.extend(stored.collect() if label == "close-pairs" else [])
        return stored

    monkeypatch.setattr(similar_documents, "materialize", keep_pairs)
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, groups.collect())) == [(1, 4086, 1), (2, 4086, 2), (3, 4106, 1)]
    assert len(compared) == 1
