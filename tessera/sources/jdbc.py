"""Database tables over JDBC: write with a caller-chosen mode, read back in parallel ranges.

Connection settings (URL, driver class, user, password) always come from the caller's
options, never from code. A partitioned read splits the key range into
``num_partitions`` slices, each fetched by its own task with its own ``WHERE`` clause,
so no single connection carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, mode: str, options: dict[str, str],
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` with save ``mode``; ``column_types`` overrides created
    column types (e.g. ``"value VARCHAR(64)"``) for databases that need them."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
                .option("batchsize", batch_size).options(**options))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Smallest and largest key: the range a partitioned read is cut into."""
    row = df.agg(F.min(key), F.max(key)).first()
    return int(row[0]), int(row[1])


def read_table_in_ranges(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                         num_partitions: int, options: dict[str, str], fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range scans over the numeric ``key``.

    Rows outside ``[lower, upper]`` still arrive (the first and last ranges are open);
    the bounds only set how evenly the work is split.
    """
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                 .option("partitionColumn", key).option("lowerBound", lower).option("upperBound", upper)
                 .option("numPartitions", num_partitions).option("fetchsize", fetch_size)
                 .options(**options).load())


def roundtrip(df: DataFrame, url: str, table: str, key: str, mode: str, options: dict[str, str],
              num_partitions: int = 8, column_types: str | None = None) -> DataFrame:
    """Write ``df`` to a database table, then read it back split into key ranges."""
    write_table(df, url, table, mode, options, column_types)
    lower, upper = key_bounds(df, key)
    return read_table_in_ranges(df.sparkSession, url, table, key, lower, upper, num_partitions, options)
