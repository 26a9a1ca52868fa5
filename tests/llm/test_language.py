"""Language identification: held-out accuracy, and odd texts."""

from pyspark.sql import functions as F

from tessera.llm.language import document_languages, predict, train
from tessera.llm.tables import load


def test_held_out_accuracy(spark, sf001):
    result = document_languages(spark, sf001).where("held_out").join(load(spark, sf001, "documents"), "doc_id")
    right, total = result.where("lang is not null and lang_pred <> 'und'").agg(
        F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 150 and right / total > 0.97


def test_texts_without_letters_and_clashing_columns(spark):
    model = train(spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"),
                                         (4, "x", None), (5, None, "ru"), (6, "12 3", "ru")], "doc_id long, text string, lang string"))
    rows = [(1, None), (2, ""), (3, "123 !? 4"), (4, "THE DOG"), (5, "Le chien."), (6, "chat " * 50_000), (7, "кот и пёс")]
    df = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], "doc_id long, text string, lang_pred string, bucket string")
    got = {r.doc_id: r for r in predict(df, model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "fr", "fr"]
    assert got[7].lang_pred in ("en", "fr")
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0 and got[1].bucket == "x"


def test_nothing_to_learn_from(spark):
    model = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    df = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [tuple(r) for r in predict(df, model).collect()] == [(1, "text", "und", 0.0)]
    assert predict(df.limit(0), model).collect() == []
