"""Document quality: text measures, and thresholds that adapt to each language and source.

Fixed cutoffs misjudge sources whose texts are simply different. Each language and source
gets its own limits from quantile sketches of its documents. Sketches merge, so each task
summarises its rows and a source with a third of all documents is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import load, materialize
from tessera.llm.words import find_words, hash_spans, order_in_rows, slices, window_hashes

SYMBOLS = b"#*$%&|<>"

#: A value is unusual beyond the upper (or lower) quartile by this many quartile distances,
#: each distance counting as at least the given width.
REACH = 6.0
LEAST_WIDTH = {"symbol_rate": 0.005, "repeat_rate": 0.05, "line_rate": 0.05, "word_length": 0.5}

#: Documents a group needs for limits of its own.
LEAST_DOCUMENTS = 20

MEASURES = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, " \
           "n_dup_lines long, n_repeat_words long"


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return totals[offsets[1:]] - totals[offsets[:-1]]


def _repeated(values: np.ndarray, rows: np.ndarray, later_only: bool) -> np.ndarray:
    """Marks values found more than once in their row, with or without the first."""
    order = order_in_rows(values, rows)
    same = (values[order][1:] == values[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    marks = np.zeros(len(values), dtype=bool)
    marks[order[1:][same]] = True
    if not later_only:
        marks[order[:-1][same]] = True
    return marks


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.zeros(256, dtype=bool)
    is_symbol[list(SYMBOLS)] = True
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        offsets, data, rows = words.offsets, words.data, words.rows()
        in_word = np.zeros(len(data) + 1, dtype=np.int8)
        in_word[words.starts] += 1
        in_word[words.ends] -= 1
        in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

        # A line runs from the text's start or a line feed to the next line feed or the text's end.
        feeds = np.flatnonzero(data == 10)
        owner = np.searchsorted(offsets, feeds, side="right") - 1
        row = np.r_[np.arange(batch.num_rows), owner]
        starts, ends = np.r_[offsets[:-1], feeds + 1], np.r_[feeds, offsets[1:]]
        order = np.lexsort((starts, row))
        starts, row = starts[order], row[order]
        ends = ends[np.lexsort((ends, np.r_[owner, np.arange(batch.num_rows)]))]
        filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends, row = starts[filled], ends[filled], row[filled]
        again = _repeated(hash_spans(data, starts, ends), row, later_only=True)

        threes = window_hashes(words.hashes, 3)
        inside = rows[:len(threes)] == rows[2:] if len(threes) else np.empty(0, bool)
        repeats = np.zeros(len(threes), dtype=bool)
        repeats[inside] = _repeated(threes[inside], rows[:len(threes)][inside], later_only=False)
        covered = np.zeros(len(rows), dtype=bool)
        for i in range(3):
            covered[i:i + len(repeats)] |= repeats
        counted = {
            "n_words": words.counts,
            "word_chars": _per_row(in_word & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": _per_row(is_symbol[data], offsets),
            "n_lines": np.bincount(row, minlength=batch.num_rows),
            "n_dup_lines": np.bincount(row[again], minlength=batch.num_rows),
            "n_repeat_words": _per_row(covered, words.first),
        }
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, counted.values())],
            ["doc_id", "lang", "source", *counted])


def measure_texts(documents: DataFrame) -> DataFrame:
    """Word, character, symbol, line and repetition counts of every text, with its language and source.

    Words are runs of non-blank characters; a null text has none. ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts words in
    3-word windows that the text has more than once.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"),
                            F.col("source").cast("string").alias("source"))
    return rows.mapInArrow(_measure, MEASURES)


def _limits(sketches: DataFrame, prefix: str, *keys: str) -> DataFrame:
    """Merge sketches by ``keys``: number of documents and quartiles, in columns that start with ``prefix``."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in LEAST_WIDTH))
    return merged.where("n > 0").select(*(F.col(k).alias(f"{prefix}_{k}") for k in keys), F.col("n").alias(f"{prefix}_n"), *(
        F.kll_sketch_get_quantile_double(c, F.lit(q)).alias(f"{prefix}_{c}_{side}")
        for c in LEAST_WIDTH for q, side in ((0.25, "low"), (0.75, "high"))))


def judge_quality(documents: DataFrame, reach: float = REACH) -> DataFrame:
    """Measure every document and keep those that are usual for their language and source.

    ``base_failed`` marks texts of under 50 words or with over half of their words in
    repeated 3-word windows. Of the others, ``kept`` is false where a rate of symbols,
    repeated words, repeated lines or the mean word length lies more than ``reach``
    quartile distances outside the quartiles of the same language and source (nulls
    form groups of their own). With under ``LEAST_DOCUMENTS`` such documents, those of the
    language count, or else those of the whole table. Returns one row per input row.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = measure_texts(documents).withColumns({
        "base_failed": base_failed,
        "symbol_rate": F.try_divide("n_symbols", "word_chars"), "repeat_rate": F.try_divide("n_repeat_words", "n_words"),
        "line_rate": F.try_divide("n_dup_lines", "n_lines"), "word_length": F.try_divide("word_chars", "n_words")})
    usable = measured.where(~base_failed)
    sketches = materialize(usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in LEAST_WIDTH)), "quality-sketches")
    everywhere = _limits(sketches, "all").first()
    joined = measured
    for prefix, keys in (("group", ("lang", "source")), ("language", ("lang",))):
        same = [F.col(k).eqNullSafe(F.col(f"{prefix}_{k}")) for k in keys]
        joined = joined.join(_limits(sketches, prefix, *keys), same, "left")

    def limit(name: str):
        """The limit of the smallest group that is large enough."""
        return (F.when(F.col("group_n") >= LEAST_DOCUMENTS, F.col(f"group_{name}"))
                .when(F.col("language_n") >= LEAST_DOCUMENTS, F.col(f"language_{name}"))
                .otherwise(F.lit(everywhere[f"all_{name}"] if everywhere else None)))

    usual = F.lit(True)
    for name, least in LEAST_WIDTH.items():
        low, high = limit(f"{name}_low"), limit(f"{name}_high")
        width = reach * F.greatest(high - low, F.lit(least))
        usual = usual & (F.col(name) <= high + width)
        if name == "word_length":
            usual = usual & (F.col(name) >= low - width)
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of the ``documents`` table."""
    return judge_quality(load(spark, data_dir, "documents"))
