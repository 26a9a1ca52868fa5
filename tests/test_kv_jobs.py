"""Key/value jobs against DuckDB statements, plus the laws the pair operators must keep."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import lookup, pairs
from tessera.plans import kv_jobs as kv
from tests.conftest import assert_matches_sql

CASES = [
    (kv.kv_key_frequency, kv.KEY_FREQUENCY_SQL),
    (kv.global_max_arg_max, kv.MAX_ARG_MAX_SQL),
    (kv.first_rows_by_key, kv.FIRST_ROWS_SQL),
    (kv.kv_small_keys_sorted, kv.SMALL_KEYS_SQL),
    (kv.kv_join_lookup_sql, kv.JOIN_LOOKUP_SQL),
    (kv.pair_join_inner, kv.PAIR_JOIN_INNER_SQL),
    (kv.pair_join_left, kv.PAIR_JOIN_LEFT_SQL),
    (kv.pair_join_right, kv.PAIR_JOIN_RIGHT_SQL),
    (kv.pair_join_full, kv.PAIR_JOIN_FULL_SQL),
    (kv.pair_cogroup, kv.COGROUP_SQL),
    (kv.pair_subtract, kv.SUBTRACT_SQL),
    (kv.pair_intersect, kv.INTERSECT_SQL),
    (kv.broadcast_weight_lookup, kv.WEIGHT_LOOKUP_SQL),
    (kv.sql_on_parquet_path, kv.LOOKUP_ROWS_SQL),
    (kv.observed_totals, kv.OBSERVED_TOTALS_SQL),
    (kv.kv_orphan_keys, kv.ORPHAN_KEYS_SQL),
    (kv.pair_cogroup_counts, kv.COGROUP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kv_job_matches_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, digits=6)


def test_small_keys_come_out_in_key_order(spark, odd):
    keys = [r.key for r in kv.kv_small_keys_sorted(spark, odd).collect()]
    assert keys == sorted(keys)


def _pair_frames(spark):
    """Two sides with a repeated key, keys of one side only, and missing keys and values."""
    orders = [(10, "tea"), (10, "rice"), (20, "salt"), (None, "lost"), (30, None), (30, None), (40, "soap")]
    depots = [(10, "north"), (30, None), (None, "unknown"), (50, "east"), (60, "west")]
    schema = "key bigint, value string"
    return spark.createDataFrame(orders, schema), spark.createDataFrame(depots, schema)


def test_pair_joins_small_case(spark):
    left, right = _pair_frames(spark)
    matched = [(10, "tea", "north"), (10, "rice", "north"), (None, "lost", "unknown"), (30, None, None), (30, None, None)]
    assert sorted(map(tuple, pairs.pair_join(left, right, "inner").collect()), key=repr) == sorted(matched, key=repr)
    # Two orders have no depot, two depots no order.
    assert pairs.pair_join(left, right, "left").count() == 7
    assert pairs.pair_join(left, right, "full").count() == 9


def test_subtract_keeps_surviving_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,), (None,)], "value string")
    right = spark.createDataFrame([("b",)], "value string")
    out = sorted(map(tuple, pairs.subtract_pairs(left, right, ("value",)).collect()), key=repr)
    assert out == sorted([("a",), ("a",), (None,), (None,)], key=repr)


def test_cogroup_small_case(spark):
    left, right = _pair_frames(spark)
    got = {r.key: (r.left_values, r.right_values) for r in pairs.cogroup(left, right).collect()}
    assert got == {10: (["rice", "tea"], ["north"]), 20: (["salt"], []), 30: ([None, None], [None]), 40: (["soap"], []),
                   50: ([], ["east"]), 60: ([], ["west"]), None: (["lost"], ["unknown"])}


def test_cogroup_counts_expand_to_cogroup(spark, odd):
    from collections import defaultdict
    records = spark.read.parquet(f"{odd}/kv_records.parquet")
    lookup_rows = spark.read.parquet(f"{odd}/kv_lookup.parquet")
    expanded = defaultdict(lambda: ([], []))
    for r in pairs.cogroup_counts(records, lookup_rows).collect():
        expanded[r.key][0].extend([r.value] * r.left_count)
        expanded[r.key][1].extend([r.value] * r.right_count)
    order = lambda vs: sorted(vs, key=lambda v: (v is not None, (v or "").encode()))
    arrays = {r.key: (r.left_values, r.right_values) for r in pairs.cogroup(records, lookup_rows).collect()}
    assert {k: (order(a), order(b)) for k, (a, b) in expanded.items()} == arrays


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_lookup_keeps_every_row_with_and_without_a_broadcast(spark, limit):
    fact = spark.range(100).withColumnRenamed("id", "key")
    dim = spark.range(0, 100, 3).withColumnRenamed("id", "key").withColumn("w", F.col("key") * 2)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        rows = {r.key: r.w for r in lookup.lookup_join(fact, dim, "key").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 100 and rows[3] == 6 and rows[4] is None
