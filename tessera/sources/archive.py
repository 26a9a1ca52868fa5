"""An archive of records in one folder per UTC hour, to which deliveries are merged.

A delivery may repeat records that the archive has, and bring late ones for hours stored long
ago. Only records that are new are written, as further files of their hours; no stored file
is changed. A merge that broke off is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.time import HOUR, clock_unit, unit_start
from tessera.session import scratch_path

#: The folders' column: hours since 1970.
HOUR_COLUMN = "utc_hour"

#: The hour of arrival, by which deliveries are kept apart until they are merged.
ARRIVAL_COLUMN = "arrival_utc_hour"


def read_archive(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All records in the archive with columns ``schema``, and the start of their hour (``sent_hour``)."""
    stored = spark.read.schema(StructType([*schema.fields, StructField(HOUR_COLUMN, LongType())])).parquet(path)
    return stored.select(*schema.names, unit_start(F.col(HOUR_COLUMN), HOUR).alias("sent_hour"))


def merge_delivery(delivery: DataFrame, path: str, key: str = "line_id", time: str = "sent_at",
                   hours: list[int] | None = None) -> None:
    """Add the records of ``delivery`` whose ``key`` the archive lacks to the hours of their ``time``.

    Copies of a record are equal in every column. Only the keys of the hours that the delivery
    touches are read. A large hour is written by several tasks, and small ones share a task.
    ``hours`` are those that the delivery touches; unless given, they are looked up in it.
    """
    spark = delivery.sparkSession
    hourly = delivery.withColumn(HOUR_COLUMN, clock_unit(F.col(time), HOUR))
    hourly.limit(0).write.partitionBy(HOUR_COLUMN).mode("ignore").parquet(path)
    if hours is None:
        hours = [row[0] for row in hourly.select(HOUR_COLUMN).distinct().collect()]  # One row per clock hour.
    stored = spark.read.schema(hourly.schema).parquet(path).where(F.col(HOUR_COLUMN).isin(hours))
    new = hourly.dropDuplicates([key]).join(stored.select(key), key, "left_anti").select(hourly.columns)
    # Unlike a range partitioning, this needs no sample, for which the join would run twice.
    new.hint("rebalance", HOUR_COLUMN).write.partitionBy(HOUR_COLUMN).mode("append").parquet(path)


def merge_deliveries(lines: DataFrame, path: str, arrival: str = "arrived_at", time: str = "sent_at") -> None:
    """Merge ``lines`` into the archive by UTC hour of arrival, one delivery after another.

    The lines are first written to a new folder below ``spark.checkpoint.dir``, apart by that
    hour, so that a merge reads its own delivery only, however many there are.
    """
    spark = lines.sparkSession
    arrived = lines.withColumn(ARRIVAL_COLUMN, clock_unit(F.col(arrival), HOUR))
    apart = scratch_path(spark, "deliveries")
    arrived.write.partitionBy(ARRIVAL_COLUMN).parquet(apart)
    deliveries = spark.read.schema(arrived.schema).parquet(apart)
    touched = deliveries.groupBy(ARRIVAL_COLUMN).agg(F.collect_set(clock_unit(F.col(time), HOUR)))
    for arrival_hour, hours in sorted(touched.collect()):  # One row per clock hour.
        delivery = deliveries.where(F.col(ARRIVAL_COLUMN).eqNullSafe(arrival_hour)).select(lines.columns)
        merge_delivery(delivery, path, time=time, hours=hours)
