"""Loading the input tables of a data folder (one Parquet file, or a folder of them, per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files.

    A stream's path has to be a folder unless it is a pattern. The braces make it one, which
    matches the table whether that is a file or a folder.
    """
    schema = load(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(table_path(data_dir, f"{{{name}}}"))
