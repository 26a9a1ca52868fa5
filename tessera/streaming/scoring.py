"""Scoring lines with a saved text classifier as they arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.ml.classify import probability_of_one
from tessera.streaming.counts import start_query


def score_lines(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Each line's probability of label 1, and prediction 1.0 above one half; works on tables and streams."""
    scored = model.transform(lines.select("line_id", "source", "arrived_at", F.col("line").alias("text")))
    probability = probability_of_one("probability")
    return scored.select("line_id", "source", "arrived_at", probability.alias("probability"),
                         F.when(probability > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def start_scoring(lines: DataFrame, model_path: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the scores of a stream of lines to ``sink``, with the model saved in ``model_path``.

    The sink's log and the checkpoint make every row appear exactly once, also after a restart.
    """
    scored = score_lines(lines, PipelineModel.load(model_path))
    return start_query(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, available_now)
