"""Operators on keyed pairs: joins, cogroup, subtract and intersect with pair semantics.

A collection of pairs is a DataFrame with a key column and a value column. Unlike SQL,
pair operators treat a missing key as equal to another missing key, so every join here
uses a null-safe equality (``<=>``). Spark plans a null-safe equi-join as an ordinary
hash or sort-merge join on the rewritten key, so the joins still shuffle by key, switch
to a broadcast when the runtime size allows, and have skewed keys split by adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KINDS = ("inner", "left", "right", "full")


def _sides(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str):
    lhs = left.select(F.col(key).alias("_lk"), F.col(left_value).alias("left_value"))
    rhs = right.select(F.col(key).alias("_rk"), F.col(right_value).alias("right_value"))
    return lhs, rhs


def pair_join(left: DataFrame, right: DataFrame, how: str = "inner", key: str = "key",
              left_value: str = "value", right_value: str = "value") -> DataFrame:
    """Join two pair collections on key; a missing key matches a missing key.

    Returns ``key, left_value, right_value``. For outer joins the key is taken from
    whichever side has the row, so a full join has a single key column.

    Right and full joins are assembled from an inner or left join plus the right rows
    whose key the left side never has. Adaptive execution can split a skewed left side
    only in inner and left joins, so this keeps a hot left key from landing in one
    task; the unmatched right rows come from an anti join against the left side's
    distinct keys, which are aggregated before they are shuffled.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"how must be one of {JOIN_KINDS}")
    lhs, rhs = _sides(left, right, key, left_value, right_value)
    if how in ("inner", "left"):
        joined = lhs.join(rhs, lhs["_lk"].eqNullSafe(rhs["_rk"]), how)
        return joined.select(joined["_lk"].alias(key), "left_value", "right_value")
    matched = pair_join(left, right, "inner" if how == "right" else "left", key, left_value, right_value)
    left_keys = lhs.select("_lk").distinct()
    unmatched = rhs.join(left_keys, rhs["_rk"].eqNullSafe(left_keys["_lk"]), "left_anti")
    return matched.unionByName(unmatched.select(
        F.col("_rk").alias(key), F.lit(None).cast(lhs.schema["left_value"].dataType).alias("left_value"),
        "right_value"))


def _value_runs(df: DataFrame, key: str, value: str, side: int) -> DataFrame:
    """Distinct (key, value) with its number of copies: repeated rows shrink before the shuffle."""
    return (df.groupBy(F.col(key).alias(key), F.col(value).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_side", F.lit(side)))


def _expand(side: int):
    entry = F.struct(F.col("_v").isNotNull().alias("_present"), F.col("_v").alias("_v"),
                     F.col("_n").alias("_n"))
    runs = F.array_sort(F.collect_list(F.when(F.col("_side") == side, entry)))
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["_v"], r["_n"].cast("int"))))


def cogroup(left: DataFrame, right: DataFrame, key: str = "key", left_value: str = "value",
            right_value: str = "value") -> DataFrame:
    """One row per key of either side with each side's values, sorted, nulls first.

    Each side is first reduced to (key, value, copies), so a key with many repeated
    values moves as a few rows. A side without the key gives an empty array.
    """
    runs = _value_runs(left, key, left_value, 0).unionByName(_value_runs(right, key, right_value, 1))
    return runs.groupBy(key).agg(_expand(0).alias("left_values"), _expand(1).alias("right_values"))


def cogroup_counts(left: DataFrame, right: DataFrame, key: str = "key", left_value: str = "value",
                   right_value: str = "value") -> DataFrame:
    """Cogroup as counts: one row per (key, value) found on either side, with the number
    of copies on each side (0 where a side lacks it).

    Nothing is gathered into arrays, so a key held by a third of the rows still spreads
    over its values, and every step combines partially before it shuffles.
    """
    runs = _value_runs(left, key, left_value, 0).unionByName(_value_runs(right, key, right_value, 1))
    return runs.groupBy(key, F.col("_v").alias("value")).agg(
        F.sum(F.when(F.col("_side") == 0, F.col("_n")).otherwise(0)).cast("bigint").alias("left_count"),
        F.sum(F.when(F.col("_side") == 1, F.col("_n")).otherwise(0)).cast("bigint").alias("right_count"))


def _null_safe_match(lhs: DataFrame, rhs: DataFrame, columns: tuple[str, ...]):
    cond = None
    for c in columns:
        term = lhs[c].eqNullSafe(rhs[c])
        cond = term if cond is None else cond & term
    return cond


def subtract_pairs(left: DataFrame, right: DataFrame, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Left rows whose whole tuple never occurs on the right; surviving repeats all stay.

    This is an anti join on every column with null-safe equality. It differs from SQL
    ``EXCEPT`` (which removes repeats) and ``EXCEPT ALL`` (which removes one copy per
    match). Arrays compare element by element.
    """
    lhs = left.select(*columns).alias("l")
    rhs = right.select(*columns).alias("r")
    return lhs.join(rhs, _null_safe_match(lhs, rhs, columns), "left_anti")


def intersect_pairs(left: DataFrame, right: DataFrame, columns: tuple[str, ...] = ("key", "value")) -> DataFrame:
    """Distinct tuples present on both sides (``INTERSECT``: nulls equal, no repeats).

    The left side is made distinct first, which combines repeats inside each task, and
    is then semi-joined to the right side; a tuple repeated in a third of the rows is
    therefore shuffled as one row per task, not once per copy.
    """
    lhs = left.select(*columns).distinct().alias("l")
    rhs = right.select(*columns).alias("r")
    return lhs.join(rhs, _null_safe_match(lhs, rhs, columns), "left_semi")
