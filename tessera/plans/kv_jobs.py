"""Jobs over the key/value tables: ``kv_records`` (pairs, keys repeat, some missing) and
``kv_lookup`` (one row per key with a value and a weight).

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import key_value_label
from tessera.operators import aggregates, lookup, pairs
from tessera.plans.tables import load, table_path
from tessera.session import scratch_path, unique_name
from tessera.sources import files


def kv_key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key of the records, a missing key being one key."""
    return aggregates.key_frequency(load(spark, data_dir, "kv_records"))


KEY_FREQUENCY_SQL = "SELECT key, count(*)::BIGINT AS count FROM kv_records GROUP BY key"


def global_max_arg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest lookup weight and the key on that row."""
    return aggregates.max_with_arg(load(spark, data_dir, "kv_lookup"), "weight", "key")


MAX_ARG_MAX_SQL = """
SELECT max(weight) AS max_weight,
       (SELECT max(key) FROM kv_lookup WHERE weight = (SELECT max(weight) FROM kv_lookup))
           AS key_at_max
FROM kv_lookup
"""


def first_rows_by_key(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` lookup rows in key order."""
    return aggregates.first_rows(load(spark, data_dir, "kv_lookup"), "key", n)


FIRST_ROWS_SQL = "SELECT key, value, weight FROM kv_lookup ORDER BY key LIMIT 5"


def kv_small_keys_sorted(spark: SparkSession, data_dir: str, below: int = 10) -> DataFrame:
    """Records with key below ``below``, ascending by key, each with a printable label.

    Rows of equal key may come in any order, so a seeded random tiebreaker is added to
    the sort: the range partitioner can then split a key that holds a large share of
    the rows over several tasks instead of sending all of it to one.
    """
    records = load(spark, data_dir, "kv_records")
    return (records.where(F.col("key") < below)
                   .select("key", "value", key_value_label(F.col("key"), F.col("value")).alias("label"))
                   .orderBy(F.col("key"), F.rand(seed=7)))


SMALL_KEYS_SQL = """
SELECT key, value, 'Key: ' || key || ', Value: ' || coalesce(value, 'null') AS label
FROM kv_records WHERE key < 10
"""


def kv_join_lookup_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL join of the lookup, registered as a session view, with the stored records table.

    Both key columns are kept. SQL equality applies: a missing key matches nothing.
    """
    view = unique_name("kv_lookup")
    load(spark, data_dir, "kv_lookup").createOrReplaceTempView(view)
    stored = table_path(data_dir, "kv_records")
    return spark.sql(f"""
        SELECT l.key AS lookup_key, l.value AS lookup_value,
               r.key AS record_key, r.value AS record_value
        FROM {view} l JOIN parquet.`{stored}` r ON l.key = r.key
    """)


JOIN_LOOKUP_SQL = """
SELECT l.key AS lookup_key, l.value AS lookup_value, r.key AS record_key, r.value AS record_value
FROM kv_lookup l JOIN kv_records r ON l.key = r.key
"""


def _pairs(spark: SparkSession, data_dir: str):
    return load(spark, data_dir, "kv_records"), load(spark, data_dir, "kv_lookup")


def pair_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pair join of records and lookup; a missing key matches a missing key."""
    return pairs.pair_join(*_pairs(spark, data_dir), how="inner")


def pair_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left outer pair join: no record is lost."""
    return pairs.pair_join(*_pairs(spark, data_dir), how="left")


def pair_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right outer pair join: every lookup row appears."""
    return pairs.pair_join(*_pairs(spark, data_dir), how="right")


def pair_join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer pair join with a single key column."""
    return pairs.pair_join(*_pairs(spark, data_dir), how="full")


_PAIR_JOIN_SQL = """
SELECT {key} AS key, r.value AS left_value, l.value AS right_value
FROM kv_records r {kind} JOIN kv_lookup l ON r.key IS NOT DISTINCT FROM l.key
"""
PAIR_JOIN_INNER_SQL = _PAIR_JOIN_SQL.format(key="r.key", kind="INNER")
PAIR_JOIN_LEFT_SQL = _PAIR_JOIN_SQL.format(key="r.key", kind="LEFT")
PAIR_JOIN_RIGHT_SQL = _PAIR_JOIN_SQL.format(key="l.key", kind="RIGHT")
PAIR_JOIN_FULL_SQL = _PAIR_JOIN_SQL.format(key="coalesce(r.key, l.key)", kind="FULL")


def pair_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key of either side with each side's values gathered and sorted."""
    return pairs.cogroup(*_pairs(spark, data_dir))


COGROUP_SQL = """
WITH l AS (SELECT key, list_sort(list(value), 'ASC', 'NULLS FIRST') AS vs FROM kv_records GROUP BY key),
     r AS (SELECT key, list_sort(list(value), 'ASC', 'NULLS FIRST') AS vs FROM kv_lookup GROUP BY key)
SELECT coalesce(l.key, r.key) AS key,
       coalesce(l.vs, []::VARCHAR[]) AS left_values,
       coalesce(r.vs, []::VARCHAR[]) AS right_values
FROM l FULL JOIN r ON l.key IS NOT DISTINCT FROM r.key
"""


def pair_cogroup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and value of either side, how many copies each side holds."""
    return pairs.cogroup_counts(*_pairs(spark, data_dir))


COGROUP_COUNTS_SQL = """
WITH l AS (SELECT key, value, count(*) AS n FROM kv_records GROUP BY key, value),
     r AS (SELECT key, value, count(*) AS n FROM kv_lookup GROUP BY key, value)
SELECT coalesce(l.key, r.key) AS key, coalesce(l.value, r.value) AS value,
       coalesce(l.n, 0)::BIGINT AS left_count, coalesce(r.n, 0)::BIGINT AS right_count
FROM l FULL JOIN r ON l.key IS NOT DISTINCT FROM r.key AND l.value IS NOT DISTINCT FROM r.value
"""


def pair_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose exact (key, value) pair never occurs in the lookup."""
    return pairs.subtract_pairs(*_pairs(spark, data_dir))


SUBTRACT_SQL = """
SELECT key, value FROM kv_records r
WHERE NOT EXISTS (SELECT 1 FROM kv_lookup l
                  WHERE l.key IS NOT DISTINCT FROM r.key AND l.value IS NOT DISTINCT FROM r.value)
"""


def pair_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (key, value) pairs present on both sides."""
    return pairs.intersect_pairs(*_pairs(spark, data_dir))


INTERSECT_SQL = "SELECT key, value FROM kv_records INTERSECT SELECT key, value FROM kv_lookup"


def broadcast_weight_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with the weight of its key from the small lookup (null when absent)."""
    records, weights = _pairs(spark, data_dir)
    return lookup.lookup_join(records, weights.select("key", "weight"), "key", how="left") \
        .select("key", "value", "weight")


WEIGHT_LOOKUP_SQL = """
SELECT r.key, r.value, l.weight FROM kv_records r LEFT JOIN kv_lookup l ON r.key = l.key
"""


def sql_on_parquet_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the lookup Parquet file by its path in SQL, without registering it."""
    return files.query_parquet_path(spark, table_path(data_dir, "kv_lookup"),
                                    ("key", "value", "weight"))


LOOKUP_ROWS_SQL = "SELECT key, value, weight FROM kv_lookup"


def kv_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys with no lookup row, and how many records carry each.

    Records are counted per key before the anti join, so a key held by a large share
    of the records joins as a single row. SQL equality applies: a missing key never
    finds a lookup row and is reported as its own row.
    """
    records, lookup_rows = _pairs(spark, data_dir)
    per_key = aggregates.key_frequency(records)
    return per_key.join(lookup_rows.select("key"), per_key["key"] == lookup_rows["key"], "left_anti")


ORPHAN_KEYS_SQL = """
SELECT key, count(*)::BIGINT AS count FROM kv_records r
WHERE NOT EXISTS (SELECT 1 FROM kv_lookup l WHERE l.key = r.key)
GROUP BY key
"""


def observed_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the lookup as Parquet and report the row count and weight sum of that write."""
    target = out_dir or scratch_path(spark, "observed-totals")
    totals = aggregates.write_with_totals(load(spark, data_dir, "kv_lookup"), target, "weight")
    return spark.createDataFrame(
        [(int(totals["row_count"]), totals["weight_sum"])],
        "row_count bigint, weight_sum double")


OBSERVED_TOTALS_SQL = "SELECT count(*)::BIGINT AS row_count, sum(weight) AS weight_sum FROM kv_lookup"


# Jobs of this module that take (session, data folder).
JOBS = (
    "kv_key_frequency",
    "global_max_arg_max",
    "first_rows_by_key",
    "kv_small_keys_sorted",
    "kv_join_lookup_sql",
    "pair_join_inner",
    "pair_join_left",
    "pair_join_right",
    "pair_join_full",
    "pair_cogroup",
    "pair_subtract",
    "pair_intersect",
    "broadcast_weight_lookup",
    "sql_on_parquet_path",
    "observed_totals",
    "kv_orphan_keys",
    "pair_cogroup_counts",
)
