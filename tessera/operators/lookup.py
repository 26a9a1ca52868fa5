"""Enriching a large table from a smaller one."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (SQL equality: a missing key matches nothing).

    Spark broadcasts ``dim`` when its measured size is below
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, and adaptive
    execution splits the keys that hold many rows.
    """
    return fact.join(dim, on=key, how=how)
