"""File sources and sinks: Parquet, text, CSV, JSON lines, LIBSVM, partitioned folders.

All readers and writers are Spark's own data sources, so scans are split across tasks,
Parquet scans receive pushed filters and pruned columns, and writes commit through
Spark's output committer (a retried task never leaves a second copy of its file).
The caller always names the target path and the save mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("error", "errorifexists", "append", "overwrite", "ignore")


def _check_mode(mode: str) -> str:
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return mode.lower()


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "error",
                  partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def query_parquet_path(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """``SELECT <columns> FROM parquet.`<path>``` without registering a table or view."""
    if "`" in path:
        raise ValueError("path must not contain a backtick")
    cols = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {cols} FROM parquet.`{path}`")


def write_text_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "error") -> None:
    df.select(F.col(line_col).alias("value")).write.mode(_check_mode(mode)).text(path)


def read_text_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """One row per line of the text files under ``path``; terminators are not included."""
    return spark.read.text(path).withColumnRenamed("value", line_col)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True) -> None:
    df.write.mode(_check_mode(mode)).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, sep: str = ",") -> DataFrame:
    """Read CSV; without a schema every value is scanned to infer column types."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").option("samplingRatio", 1.0).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines; without a schema it is inferred from every line."""
    reader = spark.read.option("samplingRatio", 1.0)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """One JSON object per row; missing values are left out of the object."""
    (df.write.mode(_check_mode(mode))
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("timeZone", "UTC")
       .json(path))


def write_partition(df: DataFrame, root: str, column: str, value: object,
                    mode: str = "overwrite") -> str:
    """Write ``df`` as the single partition ``root/column=value``.

    Only that folder is touched, so partitions written earlier stay as they are and a
    rerun of one partition replaces just that partition.
    """
    target = f"{root.rstrip('/')}/{column}={value}"
    write_parquet(df.drop(column) if column in df.columns else df, target, mode=mode)
    return target


def read_partitioned(spark: SparkSession, root: str, merge_schema: bool = True) -> DataFrame:
    """Read a ``key=value`` folder tree as one table; partition values become columns."""
    return read_parquet(spark, root, merge_schema=merge_schema)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text files as ``label double, features vector`` (0-based indices).

    Giving ``num_features`` skips the extra pass that finds the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def parse_libsvm_lines(line: Column, num_features: int) -> Column:
    """Parse a ``label idx:value ...`` column into a struct of label, size, indices, values.

    File indices are 1-based and become 0-based. The result is computed by built-in
    expressions, so parsing stays inside generated code.
    """
    tokens = F.filter(F.split(F.trim(line), " "), lambda t: t != F.lit(""))
    pairs = F.transform(F.slice(tokens, 2, F.size(tokens) - F.lit(1)), lambda t: F.split(t, ":", 2))
    return F.struct(
        F.element_at(tokens, 1).cast("double").alias("label"),
        F.lit(num_features).cast("int").alias("size"),
        F.transform(pairs, lambda p: (p[0].cast("int") - F.lit(1))).alias("indices"),
        F.transform(pairs, lambda p: p[1].cast("double")).alias("values"),
    )
