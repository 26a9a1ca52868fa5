"""The documents table as SentencePiece ids, with proof that the texts can be restored."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.pieces import Pieces, decode, encode
from tessera.llm.tables import load


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``pieces``, ``n_pieces`` and whether decoding gives the text back (``restored``)."""
    pieces = Pieces.from_file(model_path or default_model())
    texts = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return decode(encode(texts, pieces), pieces).select(
        "doc_id", "pieces", "n_pieces", (F.col("decoded") == F.col("text")).alias("restored"))


def documents_as_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` as piece ids."""
    return encode_documents(load(spark, data_dir, "documents"))
