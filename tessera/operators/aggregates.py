"""Aggregations: counts per key, maximum and its row, element-wise vector sums, totals
gathered while writing, first rows in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tessera.sources import files


def key_frequency(df: DataFrame, key: str = "key") -> DataFrame:
    """Rows per key as a sum of ``(key, 1)`` pairs; a missing key is its own group.

    Spark sums partially inside each task before the shuffle, so a hot key costs one
    row per task.
    """
    return (df.select(F.col(key), F.lit(1).alias("_one"))
              .groupBy(key).agg(F.sum("_one").cast("bigint").alias("count")))


def max_with_arg(df: DataFrame, value: str, arg: str) -> DataFrame:
    """The largest ``value`` and the ``arg`` on a row holding it (the largest ``arg`` on ties).

    One aggregation pass; no second scan to find the row.
    """
    return df.agg(
        F.max(value).alias(f"max_{value}"),
        F.max_by(F.col(arg), F.struct(F.col(value), F.col(arg))).alias(f"{arg}_at_max"),
    )


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``, in ascending order (a top-n sort)."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def elementwise_sum(df: DataFrame, group: str, array_col: str, out: str = "total") -> DataFrame:
    """Element-wise sum of a numeric array column per group, shorter arrays padded with zeros.

    Elements are summed per (group, position) with a partial aggregate, so a hot group
    is combined inside each task; only one short row per group and position reaches
    the final step. Groups whose arrays are all missing or empty get an empty array.
    """
    cells = df.select(F.col(group), F.posexplode_outer(F.col(array_col)).alias("_pos", "_x"))
    per_pos = cells.groupBy(group, "_pos").agg(F.sum("_x").alias("_s"))
    entry = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.col("_s")))
    return (per_pos.groupBy(group)
                   .agg(F.array_sort(F.collect_list(entry)).alias("_cells"))
                   .select(F.col(group), F.transform("_cells", lambda c: c["_s"]).alias(out)))


def write_with_totals(df: DataFrame, path: str, sum_col: str, mode: str = "error") -> dict:
    """Write ``df`` as Parquet and gather its row count and the sum of ``sum_col`` in the
    same pass, through a named observation of the write's own rows."""
    observation = Observation("write_totals")
    observed = df.observe(observation, F.count(F.lit(1)).alias("row_count"),
                          F.sum(F.col(sum_col)).alias(f"{sum_col}_sum"))
    files.write_parquet(observed, path, mode=mode)
    return observation.get
