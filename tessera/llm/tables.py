"""Reading corpus tables and cutting lineage with tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.tables import load
from tessera.session import scratch_path

__all__ = ["load", "materialize"]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can reach, so losing an
    executor costs no more than its running tasks.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
