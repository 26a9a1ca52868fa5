"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import load
from tessera.llm.words import slices

#: n-gram lengths, hash buckets they share, and the count added to every bucket.
LENGTHS = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.5

#: Labelled texts to learn from, at most about so many for each language.
TEXTS_PER_LANGUAGE = 5_000

UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of each bucket (rows) in each language (columns), and log priors."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every character, for each length; text offsets; letters per text.

    Case is folded and everything but letters reads as a space. A separator follows each
    text; n-grams that reach into it fall into the extra bucket ``BUCKETS``.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    codes = np.frombuffer(("\0".join(texts.to_pylist()) + "\0").encode("utf-32-le", "replace"), dtype=np.uint32)
    offsets = np.r_[0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1)]
    letter = _letters()[codes]
    counts = np.add.reduceat(letter, offsets[:-1], dtype=np.int64)
    codes = np.where(letter, codes, np.uint32(32))
    ends = np.zeros(len(codes), dtype=bool)
    ends[offsets[1:] - 1] = True
    grams, value, crosses = [], np.zeros(len(codes), dtype=np.uint32), np.zeros(len(codes), dtype=bool)
    for i in range(max(LENGTHS)):
        reach = len(codes) - i
        value[:reach] = (value[:reach] + codes[i:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        crosses[:max(reach, 0)] |= ends[i:]
        crosses[max(reach, 0):] = True
        if i + 1 in LENGTHS:
            bucket = ((value * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.int32)
            bucket[crosses] = BUCKETS
            grams.append(bucket)
    return grams, offsets, counts


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without a letter or a language are ignored.

    Languages with more than ``texts_per_language`` texts are thinned out by a hash of
    doc_id, to about that many, so training costs the same on any corpus. Priors are the
    shares of all labelled texts.
    """
    known = labelled.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    known = known.where("lang is not null")
    totals = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0))
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages
                                        for x in (lang, texts_per_language / totals[lang]))), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).where(F.col("text").rlike(r"\p{L}"))
    numbers = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), dtype=np.int64)
        for batch in slices(batches):
            grams, offsets, _ = _grams(batch.column("text"))
            owner = np.repeat([numbers[x] for x in batch.column("lang").to_pylist()], np.diff(offsets))
            for bucket in grams:
                counts += np.bincount(owner * (BUCKETS + 1) + bucket, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])],
                                         ["language", "bucket", "n"])

    table = (chosen.select("text", "lang").mapInArrow(count, "language long, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[table.column("bucket").to_numpy(), table.column("language").to_numpy()] += table.column("n").to_numpy()
    learned = np.isin(np.arange(len(languages)), table.column("language").to_numpy())
    languages, counts = [lang for lang, has in zip(languages, learned) if has], counts[:, learned]
    weights = np.zeros((BUCKETS + 1, len(languages)), dtype=np.float32)
    weights[:BUCKETS] = np.log(counts / counts.sum(axis=0))
    sizes = np.array([totals[x] for x in languages], dtype=float)
    return LanguageModel(languages, weights, np.log(sizes / sizes.sum()))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability) to ``documents``.

    Only ``text`` is read for the prediction, always whole. Texts that are null or have no
    letter, and all texts if the model knows no language, get ``und`` with score 0.
    Columns of these names that are already there are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        columns = [np.ascontiguousarray(known.weights[:, i]) for i in range(len(known.languages))]
        for batch in slices(batches):
            best, sure = np.full(batch.num_rows, len(columns)), np.zeros(batch.num_rows)
            if columns:
                grams, offsets, letters = _grams(batch.column("text"))
                totals = np.stack([sum(np.add.reduceat(w[bucket], offsets[:-1], dtype=np.float64) for bucket in grams)
                                   for w in columns], axis=1) + known.priors
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                best = np.where(letters > 0, totals.argmax(axis=1), best)
                sure = np.where(letters > 0, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(sure)],
                                             [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(score, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of documents that is kept for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from the rows that are not held out."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train(documents.where(~is_held_out(F.col("doc_id"))))
    return predict(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
