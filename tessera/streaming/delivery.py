"""What each feed delivered, minute by minute, from a stream that may repeat its lines.

Two queries read the stream. One adds up rows and delays per micro-batch and keeps no state.
The other remembers the id of every line, spread over all tasks, and counts a line when it
first comes. There is no watermark, so a copy is recognised however late it arrives; the
state grows by one id per line. Both write to the folder of their micro-batch, which a
repeated batch replaces, and reading adds the batches up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import MINUTE, clock_unit, unit_start
from tessera.streaming.counts import per_batch_sink, run, start_query


def _by_minute(batch: DataFrame, *figures: Column) -> DataFrame:
    return batch.groupBy("source", clock_unit(F.col("sent_at"), MINUTE).alias("minute")).agg(*figures)


def received_rows(batch: DataFrame) -> DataFrame:
    """Rows and greatest delay per feed and minute of sending."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    return _by_minute(batch, F.count("*").alias("rows"), F.max(delay).alias("max_delay_us"))


def new_lines(batch: DataFrame) -> DataFrame:
    """Lines per feed and minute of sending."""
    return _by_minute(batch, F.count("*").alias("lines"))


def account_deliveries(lines: DataFrame, folder: str) -> None:
    """Process what the stream ``lines`` has to offer, continuing where an earlier call stopped.

    ``folder`` keeps the results and the progress of both queries.
    """
    first = lines.select("line_id", "source", "sent_at").dropDuplicates(["line_id"])
    queries = [start_query(stream.writeStream.foreachBatch(per_batch_sink(f"{folder}/{name}", figures)), f"{folder}/{name}-progress")
               for name, stream, figures in (("rows", lines, received_rows), ("lines", first, new_lines))]
    for query in queries:
        run(query)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and minute of sending: lines, further copies of lines, and the longest delay."""
    rows = spark.read.parquet(f"{folder}/rows").select("source", "minute", "rows", F.lit(0).alias("lines"), "max_delay_us")
    lines = spark.read.parquet(f"{folder}/lines").select("source", "minute", F.lit(0).alias("rows"), "lines", F.lit(None).alias("max_delay_us"))
    total = rows.union(lines).groupBy("source", "minute").agg(
        F.sum("lines").alias("lines"), (F.sum("rows") - F.sum("lines")).alias("copies"), F.max("max_delay_us").alias("max_delay_us"))
    return total.select("source", unit_start(F.col("minute"), MINUTE).alias("minute_start"), "lines", "copies", "max_delay_us")
