"""Exact binary-classification curves: ROC, area under it, F1 by threshold, best threshold.

Spark's own summaries bin their curves once a score has many distinct values. Here
every distinct score is a threshold: rows are grouped by score (a partial aggregate
per task), then running positive and negative counts from the top score down come
from :func:`tessera.operators.running.running_totals`. A row is predicted positive
when its score is at or above the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import running_totals


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score: positives (label 1) and negatives (label 0).

    Rows whose score is null or not a number, or whose label is null, are left out.
    """
    kept = df.where(F.col(score).isNotNull() & ~F.isnan(F.col(score).cast("double")) & F.col(label).isNotNull())
    return kept.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
        F.lit(1).cast("bigint").alias("one"))


def cumulative_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score, descending: ``cum_pos`` and ``cum_neg`` at or above it, its
    rank ``cum_one`` (1 for the top score) and the totals ``P`` and ``N``."""
    running = running_totals(score_counts(df, score, label), "score", ("pos", "neg", "one"))
    return running.withColumnsRenamed({"total_pos": "P", "total_neg": "N", "total_one": "D"})


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """``(seq, fpr, tpr)`` per distinct score, plus (0,0) first and (1,1) last.

    Empty when there are no positives or no negatives.
    """
    cum = cumulative_counts(df, score, label).where((F.col("P") > 0) & (F.col("N") > 0))

    def point(seq: Column, fpr: Column, tpr: Column) -> Column:
        return F.struct(seq.cast("int").alias("seq"), fpr.alias("fpr"), tpr.alias("tpr"))

    seq = F.col("cum_one")
    points = F.array(point(seq, F.col("cum_neg") / F.col("N"), F.col("cum_pos") / F.col("P")),
                     F.when(seq == 1, point(F.lit(0), F.lit(0.0), F.lit(0.0))),
                     F.when(seq == F.col("D"), point(seq + 1, F.lit(1.0), F.lit(1.0))))
    return cum.select(F.explode(F.array_compact(points)).alias("p")).select("p.seq", "p.fpr", "p.tpr")


def area_under_roc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Trapezoid area under the exact ROC curve: the chance that a random positive
    outranks a random negative, ties counting one half. Null without both classes."""
    cum = running_totals(score_counts(df, score, label), "score", ("pos",))
    area = cum.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_a"),
                   F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    return area.select(F.when(both, F.col("_a") / (F.col("_p") * F.col("_n"))).cast("double").alias("auc"))


def f_measure_by_threshold(df: DataFrame, score: str, label: str) -> DataFrame:
    """F1 for each distinct score used as the threshold (positive when score >= t).

    It is one division of whole numbers, so thresholds that tie get equal values.
    """
    cum = cumulative_counts(df, score, label)
    f1 = 2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.col("P"))
    return cum.select(F.col("score").alias("threshold"), f1.cast("double").alias("f_measure"))


def best_threshold(f_by_threshold: DataFrame) -> DataFrame:
    """The threshold with the highest F1 (the greatest threshold among ties), one pass."""
    return f_by_threshold.agg(
        F.max_by("threshold", F.struct("f_measure", "threshold")).alias("threshold"),
        F.max("f_measure").alias("f_measure"))
