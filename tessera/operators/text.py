"""Text jobs over a table of lines: splitting, word counts, line statistics.

Each function takes a DataFrame with a string column of lines and returns a DataFrame.
Counting is a single ``groupBy``: Spark adds a partial aggregate before the shuffle, so
a hot word, a hot line or a hot feed is combined inside each task and only one row per
task and key crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import space_split, utf16_length
from tessera.functions.time import HOUR, clock_unit, unit_start
from tessera.session import scratch_path


def words_per_line(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per line: its space-split word array and the array's length."""
    words = space_split(F.col(line_col))
    return lines.select(
        F.col(id_col), words.alias("words"), F.size(words).cast("int").alias("word_count")
    )


def explode_words(lines: DataFrame, id_col: str = "line_id", line_col: str = "line",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence with its 0-based position in the line."""
    return lines.select(
        F.col(id_col), *[F.col(c) for c in keep],
        F.posexplode(space_split(F.col(line_col))).alias("pos", "word"),
    ).select(F.col(id_col), *[F.col(c) for c in keep],
             F.col("pos").cast("int").alias("pos"), "word")


def word_counts(lines: DataFrame, line_col: str = "line",
                by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each space-split word, optionally per group (e.g. per feed)."""
    words = lines.select(*[F.col(c) for c in by],
                         F.explode(space_split(F.col(line_col))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words, ties broken by the word in binary order.

    ``orderBy(..).limit(n)`` plans as a per-task top-n followed by one merge of at most
    ``n`` rows per task, so only the ranked rows are numbered in a single partition.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def top_words_per_group(counts: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` most frequent words of each group, ranked from 1, ties by word.

    The counts are already one row per (group, word), so each group's window holds at
    most its vocabulary, however many rows the group had.
    """
    order = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select(group, "rank", "word", "count")


def line_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each exact line occurs."""
    return lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def _beside_previous(df: DataFrame, *keys: str, count: str) -> DataFrame:
    """``count`` per ``hour`` and ``keys``, and as ``previous_<count>`` that of the hour before; 0 where none is."""
    here = F.struct(F.col("hour"), F.col(count), F.lit(0).cast("bigint").alias("before"))
    later = F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("bigint").alias(count), F.col(count).alias("before"))
    both = df.select(*keys, F.explode(F.array(here, later)).alias("at")).select(*keys, "at.*")
    return both.groupBy("hour", *keys).agg(F.sum(count).alias(count), F.sum("before").alias(f"previous_{count}"))


def rising_words(lines: DataFrame, n: int) -> DataFrame:
    """The ``n`` words of each UTC hour of sending whose share of all words rose most against the clock hour before.

    Lines with the same ``line_id`` are copies and count once. Words stand between spaces and are
    compared exactly. Each task keeps the ``n`` best of its words before they meet.
    """
    words = lines.dropDuplicates(["line_id"]).select(
        clock_unit(F.col("sent_at"), HOUR).alias("hour"), F.explode(F.split("line", " ")).alias("word")).where("word <> ''")
    counts = words.groupBy("hour", "word").agg(F.count("*").alias("count"))
    totals = _beside_previous(counts.groupBy("hour").agg(F.sum("count").alias("total")), count="total")
    found = _beside_previous(counts, "word", count="count").where("count > 0").join(totals, "hour")
    before = F.when(F.col("previous_total") > 0, F.col("previous_count") / F.col("previous_total")).otherwise(0.0)
    rated = found.withColumn("rise", F.col("count") / F.col("total") - before)
    best = Window.partitionBy("hour").orderBy(F.desc("rise"), "word")
    return rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        unit_start(F.col("hour"), HOUR).alias("hour_start"), "rank", "word", "count", "previous_count", "rise")


def phrases(lines: DataFrame, least_count: int, least_lift: int) -> DataFrame:
    """Neighbouring words that stand together more than ``least_lift`` times as often as chance would have it.

    Lines with the same ``line_id`` are copies and count once. Words stand between spaces and are
    compared exactly. ``lift`` is the pair's count over the count expected if each word kept its
    place but chose its neighbour at random. A pair needs ``least_count`` occurrences.
    The counts of all pairs are written below the checkpoint folder, since several totals read them.
    """
    words = F.filter(F.split("line", " "), lambda word: word != "")
    pairs = lines.dropDuplicates(["line_id"]).select(words.alias("words")).where(F.size("words") > 1).select(
        F.explode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first_word"),
                               F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))).alias("pair")).select("pair.*")
    stored = scratch_path(lines.sparkSession, "word-pairs")
    pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("count")).write.parquet(stored)
    counts = lines.sparkSession.read.parquet(stored)
    begun = counts.groupBy("first_word").agg(F.sum("count").alias("begun"))
    ended = counts.groupBy("second_word").agg(F.sum("count").alias("ended"))
    total = counts.agg(F.sum("count").alias("total")).scalar()
    # Whole decimals: on large inputs the products exceed 64 bits.
    whole = "decimal(18,0)"
    together = F.col("count").cast(whole) * total.cast(whole)
    by_chance = F.col("begun").cast(whole) * F.col("ended").cast(whole)
    return (counts.where(F.col("count") >= least_count).join(begun, "first_word").join(ended, "second_word")
            .where(together > by_chance * least_lift)
            .select("first_word", "second_word", "count", (together.cast("double") / by_chance.cast("double")).alias("lift")))


def word_array_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each word array occurs: duplicates found after splitting.

    Two lines have the same words exactly when they are equal without their trailing spaces. Only
    a line of nothing but spaces has to keep one, as it has no words and an empty line has one.
    So lines are counted as text, which is far smaller than its array of words, and split afterwards.
    """
    line = F.col(line_col)
    text = F.when((line != "") & (F.rtrim(line) == ""), " ").otherwise(F.rtrim(line))
    counts = lines.groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(space_split(F.col("text")).alias("words"), "count")


def string_lengths(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Per line: length in code points and in UTF-16 units."""
    return lines.select(
        F.col(id_col),
        F.length(F.col(line_col)).cast("int").alias("n_code_points"),
        utf16_length(F.col(line_col)).alias("n_utf16_units"),
    )


def line_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of lines and their total length in code points, from one pass."""
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(F.length(F.col(line_col))), F.lit(0)).cast("bigint").alias("total_length"),
    )


def _is_blank(line: Column) -> Column:
    return (line != F.lit("")) & line.rlike(r"^[ \t]+$")


def length_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count, total, longest and shortest length, empty and blank lines in one aggregate.

    All statistics come from a single scan of the shared length intermediate; no
    cache is needed because one aggregation pass serves every figure.
    """
    line = F.col(line_col)
    length = F.length(line)
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_length"),
        F.max(length).cast("int").alias("max_length"),
        F.min(length).cast("int").alias("min_length"),
        F.count_if(line == F.lit("")).alias("empty_lines"),
        F.count_if(_is_blank(line)).alias("blank_lines"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
