"""Table I/O jobs: CSV round trips, managed tables, JSON to Parquet, save modes,
partitioned folders with differing schemas, and text files.

Writers always take the target path (or table name) and save mode from the caller.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as text_ops
from tessera.plans.tables import load
from tessera.session import scratch_path
from tessera.sources import archive, catalog, files

log = logging.getLogger(__name__)


def csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Passengers written as CSV with a header (replacing the target) and read back with
    types inferred from every value.

    Every column keeps its table type: inference picks the narrowest type that holds the
    values written, such as ``int`` for small ids and ``string`` for a column without values.
    """
    passengers = load(spark, data_dir, "passengers")
    target = out_dir or scratch_path(spark, "passengers-csv")
    files.write_csv(passengers, target, mode="overwrite", header=True)
    back = files.read_csv(spark, target)
    return back.select(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in passengers.schema))


CSV_ROUNDTRIP_SQL = "SELECT * FROM passengers"


def feed_archive_merge(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """The lines of all feeds in an archive kept by hour of sending, each line once.

    Hourly deliveries are merged one after another into ``archive_dir`` or a new folder. Running
    them again adds nothing.
    """
    lines = load(spark, data_dir, "text_lines")
    target = archive_dir or scratch_path(spark, "feed-archive")
    archive.merge_deliveries(lines, target)
    return archive.read_archive(spark, target, lines.schema).select(
        "line_id", "sent_hour", "source", "sent_at", "arrived_at", "line")


FEED_ARCHIVE_SQL = """
SELECT DISTINCT line_id, date_trunc('hour', sent_at) AS sent_hour, source, sent_at, arrived_at, line FROM text_lines
"""


def load_into_managed_table(spark: SparkSession, table: str, delimited_path: str,
                            columns_ddl: str = "key BIGINT, value STRING", sep: str = "\x01") -> DataFrame:
    """Create ``table`` unless it exists, append the delimited file's rows, count the table."""
    catalog.create_table_if_absent(spark, table, columns_ddl)
    catalog.load_delimited(spark, table, delimited_path, sep=sep)
    return catalog.table_row_count(spark, table)


def json_lines_to_parquet(spark: SparkSession, json_path: str, parquet_path: str) -> DataFrame:
    """JSON lines converted to Parquet with a schema inferred from every line.

    An existing target is left as it is (ignore mode). Returns the Parquet read back.
    """
    files.write_parquet(files.read_json_lines(spark, json_path), parquet_path, mode="ignore")
    return files.read_parquet(spark, parquet_path)


def save_mode_walkthrough(spark: SparkSession, first: DataFrame, second: DataFrame,
                          target: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Write ``first`` then ``second`` to ``target`` under each save mode, in order:
    error (new target), error again (must fail), ignore (must do nothing), overwrite.

    Returns the content after the overwrite and, per step, what happened.
    """
    steps: list[tuple[str, str]] = []
    files.write_parquet(first, target, mode="errorifexists")
    steps.append(("error mode, new target", "written"))
    try:
        files.write_parquet(second, target, mode="errorifexists")
        steps.append(("error mode, existing target", "written"))
    except AnalysisException as exc:
        steps.append(("error mode, existing target", f"failed: {type(exc).__name__}"))
    files.write_parquet(second, target, mode="ignore")
    kept = files.read_parquet(spark, target).count()
    steps.append(("ignore mode, existing target", f"kept {kept} rows"))
    files.write_parquet(second, target, mode="overwrite")
    steps.append(("overwrite mode", "replaced"))
    for step, outcome in steps:
        log.info("save modes: %s: %s", step, outcome)
    return files.read_parquet(spark, target), steps


def write_two_partitions(first: DataFrame, second: DataFrame, root: str, column: str = "part") -> None:
    """Write two datasets as partitions 1 and 2 of ``root``, each on its own."""
    files.write_partition(first, root, column, 1)
    files.write_partition(second, root, column, 2)


def text_file_line_stats(spark: SparkSession, text_path: str) -> DataFrame:
    """Number of lines and their total length in code points, read as a text source.

    Both figures come from one aggregation over one read of the lines.
    """
    return text_ops.line_stats(files.read_text_lines(spark, text_path))


# Jobs of this module that take (session, data folder).
JOBS = (
    "csv_roundtrip",
    "feed_archive_merge",
)
