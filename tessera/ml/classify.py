"""Logistic regression with pyspark.ml: fits, parameter overrides, pipelines, scoring.

Training is MLlib's distributed optimiser: each iteration broadcasts the weights and
sums gradients over all partitions. Fitted coefficients are small (features x classes)
and are returned as DataFrames built from the model, never from the data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import metrics
from tessera.session import scratch_path


def probability_of_one(probability_col: str) -> Column:
    """P(label = 1) from a probability vector column."""
    return vector_to_array(F.col(probability_col)).getItem(1)


def fit_logistic(points: DataFrame, label: str = "label", features: str = "features",
                 **params) -> LogisticRegressionModel:
    """Fit ``LogisticRegression`` with the given settings (maxIter, regParam, ...); a saved copy, see :func:`keep_model`."""
    fitted = LogisticRegression(labelCol=label, featuresCol=features, **params).fit(points)
    return keep_model(fitted, scratch_path(points.sparkSession, "logistic-model"))


def coefficient_rows(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """A binary model's weights as ``(term, index, weight)``; the intercept has no index."""
    rows = [("intercept", None, float(model.intercept))]
    rows += [("weight", i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, index int, weight double")


def class_weight_rows(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """A softmax model as one row per class: ``(class, intercept, weights)``."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = [(k, float(intercepts[k]), [float(x) for x in matrix[k]]) for k in range(matrix.shape[0])]
    return spark.createDataFrame(rows, "class int, intercept double, weights array<double>")


def objective_history_rows(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """Training loss per iteration as ``(iteration, loss)``, of a model fitted in this session."""
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, loss double")


def fit_with_overrides(estimator, df: DataFrame, *param_maps: dict):
    """Fit with parameter maps merged over the estimator's own settings.

    Later maps win over earlier ones, and every map wins over values set on the
    estimator. Returns the model and the effective settings by parameter name.
    """
    merged: dict = {}
    for overrides in param_maps:
        merged.update(overrides)
    model = estimator.fit(df, params=merged)
    effective = {p.name: v for p, v in estimator.extractParamMap(extra=merged).items()}
    return model, effective


def keep_model(model, path: str):
    """Save a fitted model (or pipeline model) to ``path`` and return the saved copy.

    The copy carries parameters and weights only, not the training summary, which
    holds a reference to the session; scoring tasks therefore ship the weights alone.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)


def set_best_threshold(model: LogisticRegressionModel, points: DataFrame) -> LogisticRegressionModel:
    """Make a saved binary model predict 1 exactly from the probability on that has the best F1 on ``points``.

    Nothing is fitted again. The model predicts 1 only above its threshold, so this is the
    next number below the probability to accept, which :func:`lowest_accepted` returns. Predictions
    come from the probability column, not the raw scores, whose threshold is rounded.
    """
    scored = model.transform(points).select(
        probability_of_one(model.getProbabilityCol()).alias("p"), F.col(model.getLabelCol()).alias("y"))
    accepted = metrics.best_threshold(metrics.f_measure_by_threshold(scored, "p", "y")).first().threshold
    if accepted is None:
        return model
    return model.copy().setRawPredictionCol("").setThreshold(math.nextafter(accepted, 0.0))


def lowest_accepted(model: LogisticRegressionModel) -> float:
    """The lowest probability for which the model predicts 1."""
    return math.nextafter(model.getThreshold(), 1.0)


def log_loss(label: Column, probability_col: str = "probability") -> Column:
    """Mean of the negative logarithm of the probability given to the label that occurred."""
    given = vector_to_array(F.col(probability_col))
    return F.avg(-F.log(F.when(label == 1, given[1]).otherwise(given[0])))


def losses_without(points: DataFrame, groups: dict[str, list[str]], label: str) -> dict[str, float]:
    """Log loss of an unpenalised fit on ``points`` without each group of columns; ``none`` leaves nothing out.

    Every fit is measured on the rows that it was fitted on.
    """
    losses = {}
    for left_out in ("none", *groups):
        columns = [c for name, members in groups.items() if name != left_out for c in members]
        rows = VectorAssembler(inputCols=columns, outputCol="_features").transform(points).select(label, "_features")
        model = fit_logistic(rows, label, "_features", maxIter=10_000, tol=1e-8, family="binomial")
        losses[left_out] = model.transform(rows).agg(log_loss(F.col(label))).first()[0]
    return losses


def choose_text_classifier(texts: DataFrame, buckets: list[int], penalties: list[float], folds: int = 3):
    """Pick a text classifier's bucket count and penalty by cross-validation.

    ``texts`` has ``text_id``, ``text`` and a label in every row; a hash of ``text_id`` gives its fold, the
    same in every run. Returns the model that the best candidate gives on all texts, its
    position, and each candidate's ``(buckets, penalty, auc)``, where ``auc`` is the mean area under the
    ROC curve over the folds. Equal areas go to fewer buckets, then to the larger penalty.
    """
    chain = text_classifier()
    hashed, fit = chain.getStages()[2:]
    candidates = [(b, p) for b in sorted(buckets) for p in sorted(penalties, reverse=True)]
    search = CrossValidator(
        estimator=chain, estimatorParamMaps=[{hashed.numFeatures: b, fit.regParam: p} for b, p in candidates],
        evaluator=BinaryClassificationEvaluator(labelCol=fit.getLabelCol(), numBins=0), numFolds=folds, foldCol="fold", parallelism=4)
    fold = F.pmod(F.xxhash64("text_id"), F.lit(folds)).cast("int")
    found = search.fit(texts.select("text", fit.getLabelCol(), fold.alias("fold")))
    areas = [float(auc) for auc in found.avgMetrics]
    return found.bestModel, areas.index(max(areas)), [(b, p, auc) for (b, p), auc in zip(candidates, areas)]


def text_classifier(num_buckets: int = 1000, max_iter: int = 10, reg_param: float = 0.001,
                    text_col: str = "text", label_col: str = "label") -> Pipeline:
    """Tokenize (a missing text is empty), hash term counts, fit logistic regression.

    The whole chain is one estimator, so ``fit`` gives one model that scores new rows.
    Term counts already share one scale, so they are not standardized: scaling each
    bucket by its spread would inflate rare buckets, and held-out accuracy is better
    without it.
    """
    fill = SQLTransformer(statement=f"SELECT *, coalesce({text_col}, '') AS _text FROM __THIS__")
    tokens = Tokenizer(inputCol="_text", outputCol="_tokens")
    hashed = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_buckets)
    lr = LogisticRegression(featuresCol="_features", labelCol=label_col, maxIter=max_iter,
                            regParam=reg_param, standardization=False)
    return Pipeline(stages=[fill, tokens, hashed, lr])


def tabular_classifier(feature_cols: list[str], label_col: str, max_iter: int = 10_000,
                       reg_param: float = 0.0) -> Pipeline:
    """Assemble numeric columns in the given order and fit logistic regression."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features", handleInvalid="error")
    lr = LogisticRegression(featuresCol="_features", labelCol=label_col, maxIter=max_iter,
                            regParam=reg_param, elasticNetParam=0.0, family="binomial")
    return Pipeline(stages=[assembler, lr])


def score_above(model: PipelineModel | LogisticRegressionModel, df: DataFrame, id_col: str,
                probability_col: str = "probability", threshold: float = 0.5,
                prediction_type: str = "double") -> DataFrame:
    """Score ``df``: P(label = 1) and a prediction that is 1 exactly when it exceeds ``threshold``."""
    scored = model.transform(df)
    p = probability_of_one(probability_col)
    return scored.select(F.col(id_col), p.alias(probability_col),
                         F.when(p > threshold, 1).otherwise(0).cast(prediction_type).alias("prediction"))
