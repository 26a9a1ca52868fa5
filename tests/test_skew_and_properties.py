"""Hot keys and random inputs: operators against plain-Python models.

One key holds a third of all rows, as the largest key may in real data; results must
stay whole and exact.
"""

import operator
import random
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import space_split
from tessera.operators import aggregates, pairs


def hot_pairs(n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            key = 0
        elif i % 97 == 0:
            key = None
        else:
            key = rng.randrange(1, 200)
        value = rng.choice([f"val_{key}", f"VAL_{key}", None, "", f"val_{key} "])
        rows.append((key, value))
    return rows


def model_join(left, right, how):
    by_key = defaultdict(list)
    for k, v in right:
        by_key[k].append(v)
    out, matched_right = [], set()
    for k, v in left:
        if k in by_key:
            out += [(k, v, w) for w in by_key[k]]
            matched_right.add(k)
        elif how in ("left", "full"):
            out.append((k, v, None))
    if how in ("right", "full"):
        out += [(k, None, w) for k, w in right if k not in {lk for lk, _ in left}]
    if how == "right":
        out = [r for r in out if r[0] in matched_right or r[1] is None]
    return sorted(out, key=repr)


def test_pair_joins_with_a_hot_key(spark):
    left_rows = hot_pairs()
    right_rows = [(k, f"r{k}") for k in range(0, 150)] + [(None, "rnull"), (0, "r0b")]
    left = spark.createDataFrame(left_rows, "key bigint, value string").repartition(7)
    right = spark.createDataFrame(right_rows, "key bigint, value string")
    for how in ("inner", "left", "right", "full"):
        got = sorted(map(tuple, pairs.pair_join(left, right, how).collect()), key=repr)
        assert got == model_join(left_rows, right_rows, how), how


def test_cogroup_and_counts_with_a_hot_key(spark):
    left_rows, right_rows = hot_pairs(seed=2), hot_pairs(600, seed=3)
    left = spark.createDataFrame(left_rows, "key bigint, value string").repartition(5)
    right = spark.createDataFrame(right_rows, "key bigint, value string")
    got = {r.key: (r.left_values, r.right_values) for r in pairs.cogroup(left, right).collect()}
    order = lambda vs: sorted(vs, key=lambda v: (v is not None, (v or "").encode()))
    want = defaultdict(lambda: ([], []))
    for k, v in left_rows:
        want[k][0].append(v)
    for k, v in right_rows:
        want[k][1].append(v)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == (order(want[k][0]), order(want[k][1]))
    freq = {r.key: r["count"] for r in aggregates.key_frequency(left).collect()}
    assert freq == dict(Counter(k for k, _ in left_rows))


text = st.text(alphabet=st.sampled_from(list(" a\tbé😀,")), max_size=12)


def java_space_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(text, min_size=1, max_size=20))
def test_space_split_property(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = {r.i: r.w for r in df.select("i", space_split(F.col("s")).alias("w")).collect()}
    assert got == {i: java_space_split(s) for i, s in enumerate(lines)}


pair = st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", "A"])))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(pair, max_size=15), right=st.lists(pair, max_size=15))
def test_subtract_and_intersect_properties(spark, left, right):
    schema = "key int, value string"
    lhs, rhs = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    got = sorted(map(tuple, pairs.subtract_pairs(lhs, rhs).collect()), key=repr)
    assert got == sorted([p for p in left if p not in set(right)], key=repr)
    both = sorted(map(tuple, pairs.intersect_pairs(lhs, rhs).collect()), key=repr)
    assert both == sorted(set(left) & set(right), key=repr)


def test_running_totals_match_a_single_ordered_pass(spark):
    from tessera.operators.running import running_totals
    rng = random.Random(5)
    rows = [(k, rng.randrange(1, 9)) for k in rng.sample(range(-5000, 5000), 3000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    for descending in (True, False):
        got = {r.k: (r.cum_v, r.total_v) for r in running_totals(df, "k", ("v",), descending=descending, ranges=37).collect()}
        running, want = 0, {}
        for k, v in sorted(rows, reverse=descending):
            running += v
            want[k] = (running, sum(v for _, v in rows))
        assert got == want
    out = running_totals(df, "k", ("v",), ranges=10)
    assert dict(out.dtypes)["k"] == "bigint"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(pair, max_size=12), right=st.lists(pair, max_size=12))
def test_cogroup_property(spark, left, right):
    schema = "key int, value string"
    lhs, rhs = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    order = lambda vs: sorted(vs, key=lambda v: (v is not None, (v or "").encode()))
    want = defaultdict(lambda: ([], []))
    for k, v in left:
        want[k][0].append(v)
    for k, v in right:
        want[k][1].append(v)
    got = {r.key: (r.left_values, r.right_values) for r in pairs.cogroup(lhs, rhs).collect()}
    assert got == {k: (order(a), order(b)) for k, (a, b) in want.items()}
    counts = {(r.key, r.value): (r.left_count, r.right_count) for r in pairs.cogroup_counts(lhs, rhs).collect()}
    model = Counter(left), Counter(right)
    assert counts == {p: (model[0][p], model[1][p]) for p in set(left) | set(right)}
