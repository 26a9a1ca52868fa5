"""Catalog work: session and global views, managed tables and loading files into them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GLOBAL_VIEW_DATABASE = "global_temp"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def register_view(df: DataFrame, name: str, replace: bool = True) -> str:
    """Name ``df`` for SQL in this session."""
    if replace:
        df.createOrReplaceTempView(_checked(name))
    else:
        df.createTempView(_checked(name))
    return name


def register_global_view(df: DataFrame, name: str, replace: bool = False) -> str:
    """Name ``df`` for every session of the application, as ``global_temp.<name>``.

    Without ``replace`` a second registration of the same name fails, as a shared
    name should not be taken over silently.
    """
    if replace:
        df.createOrReplaceGlobalTempView(_checked(name))
    else:
        df.createGlobalTempView(_checked(name))
    return f"{GLOBAL_VIEW_DATABASE}.{name}"


def create_table_if_absent(spark: SparkSession, name: str, columns_ddl: str,
                           fmt: str = "parquet") -> None:
    """Create a managed table unless one of that name exists; existing rows survive."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_checked(name)} ({columns_ddl}) USING {fmt}")


def load_delimited(spark: SparkSession, table: str, path: str, sep: str = "\x01") -> None:
    """Append the rows of delimited text files to ``table``; each load appends.

    Each line is split at every ``sep``; fields go to the table's columns by position,
    an empty field is a missing value and a missing trailing field is null. Quotes and
    white space are ordinary characters, and a line of empty fields still loads as a
    row. Values are cast to the table's column types.
    """
    schema = spark.table(_checked(table)).schema
    fields = F.split(F.col("value"), re.escape(sep), -1)
    columns = [F.nullif(F.get(fields, i), F.lit("")).cast(f.dataType).alias(f.name)
               for i, f in enumerate(schema.fields)]
    spark.read.text(path).select(*columns).write.insertInto(table)


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SELECT count(*) AS row_count FROM {_checked(table)}")
