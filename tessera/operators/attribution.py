"""Crediting an event to the last one of another kind that came before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import HOUR, clock_unit


def credit_last_before(events: DataFrame, outcome: str, cause: str) -> DataFrame:
    """Every ``outcome`` event with the same user's last ``cause`` event up to its time.

    ``events`` has ``event_id``, ``user_id``, ``ts``, ``event_type`` and ``value``. Of causes at the same time
    the greatest ``event_id`` counts. Returns the outcome's ``event_id``, ``user_id``, ``ts`` and ``value``
    with ``cause``, a struct of ``ts`` and ``event_id`` that is null if there is none, or if the outcome lacks its user or time.

    Causes are looked for within the hour first. What earlier hours hold comes from a table
    with one row per user and hour, so a user with very many events is spread over tasks.
    """
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    columns = ["event_id", "user_id", "ts", "value"]
    of_cause = F.when(F.col("event_type") == cause, F.struct("ts", "event_id"))
    timed = events.where(known & F.col("event_type").isin(outcome, cause)).select(
        *columns, "event_type", clock_unit(F.col("ts"), HOUR).alias("hour"), of_cause.alias("cause"))

    # Ordered by time alone, the window takes in every event of the same moment.
    so_far = Window.partitionBy("user_id", "hour").orderBy("ts")
    in_hour = timed.withColumn("cause", F.max("cause").over(so_far)).where(F.col("event_type") == outcome)
    hours_before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = timed.groupBy("user_id", "hour").agg(F.max("cause").alias("last")).select(
        "user_id", "hour", F.max("last").over(hours_before).alias("earlier"))
    credited = in_hour.join(earlier, ["user_id", "hour"], "left").select(*columns, F.coalesce("cause", "earlier").alias("cause"))

    unknown = events.where(~known & (F.col("event_type") == outcome)).select(*columns)
    return credited.unionByName(unknown, allowMissingColumns=True)
