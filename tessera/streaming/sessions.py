"""Visits of users from a stream of events, whatever order the events arrive in.

Events of one user in the same half hour by the clock always belong to one visit. Each
micro-batch therefore writes a row per user and half hour, and keeps no state. Reading adds up the
rows of all batches and joins half hours whose events are close enough, so an event that
comes late still counts and can make two visits one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.time import MINUTE, clock_unit, utc_instant
from tessera.streaming.counts import per_batch_sink, start_query

#: Longest pause within a visit, in seconds.
PAUSE = 30 * MINUTE


def half_hours(events: DataFrame) -> DataFrame:
    """First and last event, events and purchases per user and half hour; rows without user or time are left out."""
    timed = events.withColumn("ts", utc_instant(events, "ts")).where("user_id is not null and ts is not null")
    return timed.groupBy("user_id", clock_unit(F.col("ts"), PAUSE).alias("half_hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))


def start_sessions(events: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Process what the stream ``events`` offers, continuing where ``checkpoint`` stopped."""
    return start_query(events.writeStream.foreachBatch(per_batch_sink(sink, half_hours)), checkpoint)


def read_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """One row per visit: a pause of over 30 minutes starts a new one."""
    parts = spark.read.parquet(sink).groupBy("user_id", "half_hour").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    visits = parts.withColumn("starts", F.when(pause > PAUSE * 1_000_000, 1).otherwise(0)).withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")
