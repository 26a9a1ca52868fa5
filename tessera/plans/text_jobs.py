"""Batch text jobs over the ``text_lines`` table: word counts, line statistics, splitting.

Words follow the space-split rule of :func:`tessera.functions.text.space_split`.
Each ``*_SQL`` constant states the same result in DuckDB SQL over a view per table;
the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as ops
from tessera.plans.tables import load
from tessera.session import scratch_path
from tessera.sources import files

# DuckDB form of the space-split rule, shared by the SQL below.
_SPLIT = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim(line, ' '), ' ') END")


def text_lines_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the largest table, repeats included."""
    return ops.row_count(load(spark, data_dir, "text_lines"))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM text_lines"


def text_file_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word count over all lines, written as a result folder that a rerun replaces."""
    lines = load(spark, data_dir, "text_lines").select("line")
    target = out_dir or scratch_path(spark, "word-count")
    files.write_parquet(ops.word_counts(lines), target, mode="overwrite")
    return files.read_parquet(spark, target)


WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_SPLIT}) AS word FROM text_lines)
GROUP BY word
"""


def text_line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each identical whole line occurs."""
    return ops.line_frequency(load(spark, data_dir, "text_lines"))


LINE_FREQUENCY_SQL = "SELECT line, count(*)::BIGINT AS count FROM text_lines GROUP BY line"


def text_word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per feed, for comparing vocabularies across sources."""
    lines = load(spark, data_dir, "text_lines").select("source", "line")
    return ops.word_counts(lines, by=("source",))


WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, count(*)::BIGINT AS count
FROM (SELECT source, unnest({_SPLIT}) AS word FROM text_lines)
GROUP BY source, word
"""


def text_top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words over all lines, ranked from 1."""
    lines = load(spark, data_dir, "text_lines").select("line")
    return ops.top_words(ops.word_counts(lines), n)


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count
      FROM (SELECT unnest({_SPLIT}) AS word FROM text_lines) GROUP BY word)
QUALIFY rank <= 100
"""


def text_top_words_by_source(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each feed, for comparing what feeds talk about."""
    lines = load(spark, data_dir, "text_lines").select("source", "line")
    return ops.top_words_per_group(ops.word_counts(lines, by=("source",)), "source", n)


TOP_WORDS_BY_SOURCE_SQL = f"""
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY count DESC, word ASC))::INTEGER AS rank,
       word, count
FROM (SELECT source, word, count(*)::BIGINT AS count
      FROM (SELECT source, unnest({_SPLIT}) AS word FROM text_lines) GROUP BY source, word)
QUALIFY rank <= 10
"""


def split_words_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's word array and its length."""
    return ops.words_per_line(load(spark, data_dir, "text_lines"))


SPLIT_WORDS_SQL = f"""
SELECT line_id, {_SPLIT} AS words, len({_SPLIT})::INTEGER AS word_count FROM text_lines
"""


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence with its line and position."""
    return ops.explode_words(load(spark, data_dir, "text_lines"))


EXPLODE_WORDS_SQL = f"""
SELECT line_id, (generate_subscripts(w, 1) - 1)::INTEGER AS pos, unnest(w) AS word
FROM (SELECT line_id, {_SPLIT} AS w FROM text_lines)
"""


def text_trending_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` words of each hour whose share of all words rose most against the hour before."""
    return ops.rising_words(load(spark, data_dir, "text_lines").select("line_id", "sent_at", "line"), n)


TRENDING_WORDS_SQL = """
WITH words AS (
  SELECT hour, unnest(string_split(line, ' ')) AS word
  FROM (SELECT DISTINCT line_id, date_trunc('hour', sent_at) AS hour, line FROM text_lines)),
counts AS (SELECT hour, word, count(*)::BIGINT AS n FROM words WHERE word <> '' GROUP BY hour, word),
totals AS (SELECT hour, sum(n) AS total FROM counts GROUP BY hour),
rises AS (
  SELECT c.hour AS hour_start, c.word, c.n AS count, coalesce(p.n, 0) AS previous_count,
         c.n / t.total - coalesce(p.n / s.total, 0) AS rise
  FROM counts c JOIN totals t ON c.hour = t.hour
  LEFT JOIN counts p ON p.hour = c.hour - INTERVAL 1 HOUR AND p.word = c.word
  LEFT JOIN totals s ON s.hour = p.hour)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, word))::INTEGER AS rank,
       word, count, previous_count, rise
FROM rises QUALIFY rank <= 20
"""


def text_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of the feeds that belong together, to treat them as one term."""
    return ops.phrases(load(spark, data_dir, "text_lines").select("line_id", "line"), least_count=5, least_lift=2)


PHRASES_SQL = """
WITH words AS (
  SELECT [x FOR x IN string_split(line, ' ') IF x <> ''] AS w FROM (SELECT DISTINCT line_id, line FROM text_lines)),
pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM words WHERE len(w) > 1),
counts AS (SELECT first_word, second_word, count(*)::BIGINT AS count FROM pairs GROUP BY ALL),
rated AS (
  SELECT *, sum(count) OVER () AS n, sum(count) OVER (PARTITION BY first_word) AS a,
         sum(count) OVER (PARTITION BY second_word) AS b FROM counts)
SELECT first_word, second_word, count, (count * n)::DOUBLE / (a * b)::DOUBLE AS lift
FROM rated WHERE count >= 5 AND count * n > 2 * a * b
"""


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each line in code points and in UTF-16 units."""
    return ops.string_lengths(load(spark, data_dir, "text_lines"))


STRING_LENGTH_SQL = r"""
SELECT line_id, length(line)::INTEGER AS n_code_points,
       (length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::INTEGER
           AS n_utf16_units
FROM text_lines
"""


def line_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Several length statistics of the lines from one pass over them."""
    return ops.length_summary(load(spark, data_dir, "text_lines").select("line"))


LINE_LENGTH_SUMMARY_SQL = r"""
SELECT count(*)::BIGINT AS line_count,
       coalesce(sum(length(line)), 0)::BIGINT AS total_length,
       max(length(line))::INTEGER AS max_length,
       min(length(line))::INTEGER AS min_length,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND regexp_full_match(line, '[ \t]+'))::BIGINT
           AS blank_lines
FROM text_lines
"""


def line_frequency_by_word_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines grouped by their word arrays: duplicates detected after splitting."""
    return ops.word_array_frequency(load(spark, data_dir, "text_lines").select("line"))


WORD_ARRAY_FREQUENCY_SQL = f"""
SELECT {_SPLIT} AS words, count(*)::BIGINT AS count FROM text_lines GROUP BY ALL
"""


# Jobs of this module that take (session, data folder).
JOBS = (
    "text_lines_row_count",
    "text_file_word_count",
    "text_line_frequency",
    "text_word_count_by_source",
    "text_top_words",
    "split_words_per_line",
    "explode_words",
    "string_length",
    "line_length_summary",
    "line_frequency_by_word_split",
    "text_top_words_by_source",
    "text_trending_words",
    "text_phrases",
)
