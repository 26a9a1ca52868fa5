"""Running totals in a global order without funnelling every row through one task.

A window ``ORDER BY`` without ``PARTITION BY`` moves all rows into a single task. Here
the ordering column is cut into value ranges at approximate quantiles; each range is
one window partition, and each range's starting offset comes from the per-range
totals, a table with one row per range that is broadcast back (its size is the number
of ranges). By default there are two ranges per core of the cluster, at least 64, so
work and memory per task stay at about ``rows / ranges`` as the cluster grows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_RANGES = 64


def default_ranges(df: DataFrame) -> int:
    """Two ranges per core of the session, and at least ``MIN_RANGES``."""
    return max(MIN_RANGES, 2 * df.sparkSession.sparkContext.defaultParallelism)


def _with_range_id(df: DataFrame, order_col: str, bounds: list[float], descending: bool) -> DataFrame:
    """Number each row's value range (0 = first in the requested order) by a binary search
    over the sorted bounds."""
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_order", outputCol="_bucket").transform(
        df.withColumn("_order", F.col(order_col).cast("double")))
    position = F.col("_bucket").cast("int")
    range_id = (F.lit(len(bounds)) - position) if descending else position
    return bucketed.withColumn("_range", range_id).drop("_bucket", "_order")


def range_bounds(df: DataFrame, col: str, ranges: int | None = None,
                 relative_error: float | None = None) -> list[float]:
    """Approximate quantiles of ``col`` that cut it into about ``ranges`` value ranges.

    One pass with a mergeable sketch per task. Unless given, the error is a quarter of a
    range's share, so no range holds much more than its share however many there are.
    """
    ranges = ranges or default_ranges(df)
    relative_error = relative_error or 1 / (4 * ranges)
    probabilities = [i / ranges for i in range(1, ranges)]
    return sorted(set(df.where(F.col(col).isNotNull()).approxQuantile(col, probabilities, relative_error)))


def running_totals(df: DataFrame, order_col: str, value_cols: tuple[str, ...],
                   descending: bool = True, ranges: int | None = None,
                   relative_error: float | None = None, bounds: list[float] | None = None) -> DataFrame:
    """Add ``cum_<col>`` (inclusive running sum in the order of ``order_col``) and
    ``total_<col>`` (sum over all rows) for each of ``value_cols``.

    The values of ``order_col`` must be distinct (for example, after a ``groupBy``).
    ``bounds`` may be given (see :func:`range_bounds`), which spares a second evaluation of
    ``df``; they should be quantiles of its distinct values, or ranges become uneven.
    """
    if bounds is None:
        bounds = range_bounds(df, order_col, ranges, relative_error)
    ranged = _with_range_id(df, order_col, sorted(set(bounds)), descending)

    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    # One row per range: small enough for single-partition windows and a broadcast.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols],
        *[F.sum(f"_t_{c}").over(everything).alias(f"total_{c}") for c in value_cols])

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(offsets), "_range")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in value_cols],
        *[F.col(f"total_{c}") for c in value_cols])
