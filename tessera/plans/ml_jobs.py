"""Feature, model and evaluation jobs on the project tables.

``labeled_texts`` feeds tokenizers, hashing, TF-IDF, Word2Vec and the text classifier;
``ad_features`` feeds vector assembly and slicing; ``svm_points`` holds LIBSVM lines for
the elastic-net fits; ``passengers`` feeds the tabular classifier and the exact
evaluation curves (score ``fare_scaled`` against label ``survived``).
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml import classify, features, metrics
from tessera.operators import aggregates
from tessera.plans.tables import load
from tessera.session import scratch_path
from tessera.sources import files

SVM_FEATURES = 400
log = logging.getLogger(__name__)


# --- tokenizers and hashing ---------------------------------------------------------

def ml_tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased texts split at each white-space character."""
    texts = features.whitespace_tokens(load(spark, data_dir, "labeled_texts").select("text_id", "text"))
    return texts.select("text_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


_WS = "[ \\t\\n\\x0B\\f\\r]"
TOKENIZE_WHITESPACE_SQL = f"""
WITH t AS (SELECT text_id, lower(coalesce(text, '')) AS s FROM labeled_texts),
u AS (SELECT text_id, CASE WHEN s = '' THEN ['']
                           WHEN regexp_replace(s, '{_WS}+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split_regex(regexp_replace(s, '{_WS}+$', ''), '{_WS}') END AS tokens
      FROM t)
SELECT text_id, tokens, len(tokens)::INTEGER AS n_tokens FROM u
"""


def ml_tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased texts split at ASCII non-word characters, empty tokens dropped."""
    texts = features.regex_tokens(load(spark, data_dir, "labeled_texts").select("text_id", "text"))
    return texts.select("text_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


TOKENIZE_REGEX_SQL = """
WITH u AS (SELECT text_id, regexp_extract_all(lower(coalesce(text, '')), '[A-Za-z0-9_]+') AS tokens
           FROM labeled_texts)
SELECT text_id, tokens, len(tokens)::INTEGER AS n_tokens FROM u
"""


def _hashed_texts(spark: SparkSession, data_dir: str, num_buckets: int) -> DataFrame:
    texts = load(spark, data_dir, "labeled_texts").select("text_id", "text")
    return features.hashed_counts(features.whitespace_tokens(texts), num_buckets=num_buckets)


def ml_hashing_tf(spark: SparkSession, data_dir: str, num_buckets: int = 20) -> DataFrame:
    """Per text and bucket: the number of whitespace tokens hashed into that bucket."""
    entries = features.vector_entries(_hashed_texts(spark, data_dir, num_buckets), "text_id", ("tf",), "tf")
    return entries.select("text_id", F.col("position").alias("bucket"), F.col("tf").alias("count"))


def ml_tf_idf(spark: SparkSession, data_dir: str, num_buckets: int = 20) -> DataFrame:
    """Hashed term counts scaled by inverse document frequency over all texts."""
    weighted = features.with_idf(_hashed_texts(spark, data_dir, num_buckets))
    entries = features.vector_entries(weighted, "text_id", ("tf", "tf_idf"), "tf")
    return entries.select("text_id", F.col("position").alias("bucket"), "tf_idf")


def ml_word2vec_doc_vectors(spark: SparkSession, data_dir: str, min_count: int = 0) -> DataFrame:
    """Three-dimensional word vectors learnt from the texts, averaged per text.

    Words seen at least ``min_count`` times, with their counts and vectors, are held by the driver;
    on a large corpus it must be high enough for them to fit there.
    """
    texts = features.whitespace_tokens(load(spark, data_dir, "labeled_texts").select("text_id", "text"))
    parallelism = spark.sparkContext.defaultParallelism
    _model, vectors = features.word2vec_document_vectors(texts, size=3, min_count=min_count, num_partitions=parallelism)
    return vectors.select("text_id", vector_to_array("vector").alias("vector"))


def related_words(spark: SparkSession, data_dir: str, n: int = 10, min_count: int = 5) -> DataFrame:
    """For every word seen at least ``min_count`` times in the texts, the ``n`` words used most like it."""
    texts = features.regex_tokens(load(spark, data_dir, "labeled_texts").select("text"), pattern=r"[^\p{L}\p{N}]+")
    model, _vectors = features.word2vec_document_vectors(
        texts, size=50, min_count=min_count, num_partitions=spark.sparkContext.defaultParallelism, max_iter=5)
    return features.nearest_words(model, n)


# --- vectors ------------------------------------------------------------------------

def assemble_ad_features(ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``[hour, mobile] ++ user_features`` as doubles, and the rows left out for a missing input."""
    complete = F.col("hour").isNotNull() & F.col("mobile").isNotNull() & F.col("user_features").isNotNull()
    vector = features.concat_features([F.array(F.col("hour").cast("double"), F.col("mobile")),
                                       F.col("user_features")])
    kept = ads.where(complete).select("row_id", vector.alias("features"), "clicked")
    left_out = ads.where(~complete).agg(F.count(F.lit(1)).alias("rows_left_out"))
    return kept, left_out


def ml_vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, mobile and the user feature array concatenated into one feature array.

    The number of rows left out for a missing input is logged.
    """
    kept, left_out = assemble_ad_features(load(spark, data_dir, "ad_features"))
    log.info("vector assembly: %d rows left out for a missing input", left_out.first()[0])
    return kept


VECTOR_ASSEMBLE_SQL = """
SELECT row_id, [hour::DOUBLE, mobile] || user_features AS features, clicked
FROM ad_features WHERE hour IS NOT NULL AND mobile IS NOT NULL AND user_features IS NOT NULL
"""


def ml_vector_slice_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots of the user feature vector named f1, f2, f3; slice index 1 and the slot f3."""
    ads = load(spark, data_dir, "ad_features").select("row_id", "user_features")
    long_enough = F.coalesce(F.size("user_features") >= 3, F.lit(False))
    filler = F.array(F.lit(0.0), F.lit(0.0), F.lit(0.0))
    vectors = ads.select("row_id", long_enough.alias("_ok"), array_to_vector(
        F.when(long_enough, F.col("user_features")).otherwise(filler)).alias("user_vector"))
    named = vectors.withMetadata("user_vector", features.slot_metadata(["f1", "f2", "f3"]))
    sliced = features.slice_vector(named, "user_vector", "sliced_vector", indices=[1], names=["f3"])
    return sliced.select("row_id", F.when(F.col("_ok"), vector_to_array("sliced_vector")).alias("sliced"))


VECTOR_SLICE_SQL = """
SELECT row_id, CASE WHEN len(user_features) >= 3 THEN [user_features[2], user_features[3]] END AS sliced
FROM ad_features
"""


def vector_sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise sum of the user feature arrays per hour, shorter arrays zero-padded."""
    ads = load(spark, data_dir, "ad_features").select("hour", "user_features")
    return aggregates.elementwise_sum(ads, "hour", "user_features", "total")


VECTOR_SUM_SQL = """
WITH e AS (SELECT hour, generate_subscripts(user_features, 1) AS pos, unnest(user_features) AS x
           FROM ad_features),
s AS (SELECT hour, pos, sum(x) AS t FROM e GROUP BY hour, pos),
l AS (SELECT hour, list(t ORDER BY pos) AS total FROM s GROUP BY hour),
h AS (SELECT DISTINCT hour FROM ad_features)
SELECT h.hour, coalesce(l.total, []::DOUBLE[]) AS total FROM h LEFT JOIN l ON h.hour IS NOT DISTINCT FROM l.hour
"""


# --- LIBSVM points and elastic-net fits ----------------------------------------------

def parse_points(points: DataFrame, num_features: int = SVM_FEATURES) -> DataFrame:
    """LIBSVM lines parsed into label, size and 0-based sparse indices and values."""
    parsed = points.select("point_id", files.parse_libsvm_lines(F.col("line"), num_features).alias("p"))
    return parsed.select("point_id", "p.label", "p.size", "p.indices", "p.values")


def libsvm_read(spark: SparkSession, data_dir: str, num_features: int = SVM_FEATURES) -> DataFrame:
    """LIBSVM lines parsed into label, size and 0-based sparse indices and values."""
    return parse_points(load(spark, data_dir, "svm_points"), num_features)


LIBSVM_SQL = """
WITH t AS (SELECT point_id, string_split(trim(line), ' ') AS tok FROM svm_points)
SELECT point_id, tok[1]::DOUBLE AS label, 400 AS size,
       list_transform(tok[2:], lambda x: (split_part(x, ':', 1)::INTEGER - 1)) AS indices,
       list_transform(tok[2:], lambda x: split_part(x, ':', 2)::DOUBLE) AS values
FROM t
"""


def svm_feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each feature of the sparse points goes with the label, to choose a model's inputs."""
    return features.feature_label_correlation(parse_points(load(spark, data_dir, "svm_points")))


FEATURE_CORRELATION_SQL = """
WITH points AS (SELECT string_split(trim(line), ' ') AS tok FROM svm_points),
labels AS (SELECT count(*) AS n, sum(tok[1]::DOUBLE) AS sy, sum(tok[1]::DOUBLE ** 2) AS syy FROM points),
pairs AS (SELECT tok[1]::DOUBLE AS y, unnest(tok[2:]) AS pair FROM points),
sums AS (
  SELECT split_part(pair, ':', 1)::INTEGER AS feature, count(*)::BIGINT AS points, sum(x) AS sx, sum(x * x) AS sxx, sum(x * y) AS sxy
  FROM (SELECT y, pair, split_part(pair, ':', 2)::DOUBLE AS x FROM pairs) GROUP BY 1)
SELECT feature, points, sx / n AS mean,
       CASE WHEN n * sxx > sx * sx AND n * syy > sy * sy
            THEN (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS correlation
FROM sums, labels
"""


ELASTIC_NET = {"maxIter": 10, "regParam": 0.3, "elasticNetParam": 0.8}

#: A penalty light enough for the fit to take several steps.
LIGHT_ELASTIC_NET = {**ELASTIC_NET, "regParam": 0.01}


def binomial_weights(spark: SparkSession, points: DataFrame, **settings) -> DataFrame:
    """Binary elastic-net logistic regression on ``(label, features)``: intercept and weights."""
    return classify.coefficient_rows(spark, classify.fit_logistic(points, **{**ELASTIC_NET, **settings}))


def multinomial_weights(spark: SparkSession, points: DataFrame, **settings) -> DataFrame:
    """Softmax elastic-net logistic regression: one row of weights per class."""
    model = classify.fit_logistic(points, family="multinomial", **{**ELASTIC_NET, **settings})
    return classify.class_weight_rows(spark, model)


def training_losses(spark: SparkSession, points: DataFrame, **settings) -> DataFrame:
    """Training loss per iteration of a binary fit with a light penalty."""
    return classify.objective_history_rows(spark, LogisticRegression(**{**LIGHT_ELASTIC_NET, **settings}).fit(points))


def ad_points(ads: DataFrame) -> DataFrame:
    """Impressions as ``row_id``, ``features`` and ``label`` (clicked); features that a row lacks are 0."""
    kept, _left_out = assemble_ad_features(ads)
    width = kept.agg(F.max(F.size("features"))).first()[0] or 0
    padded = F.concat(F.col("features"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("features")))
    return kept.select("row_id", array_to_vector(padded).alias("features"), F.col("clicked").alias("label"))


def click_model_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A click model fitted on four fifths of the impressions, measured on the remaining fifth.

    ``base_log_loss`` is what always predicting the click rate would give.
    """
    points = ad_points(load(spark, data_dir, "ad_features"))
    held_out = F.col("row_id") % 5 == 0
    model = classify.fit_logistic(points.where(~held_out), maxIter=10, regParam=0.01)
    scored = model.transform(points.where(held_out))
    train_rows = points.where(~held_out).count()
    found = scored.agg(F.count("*").alias("n"), F.avg("label").alias("rate"), classify.log_loss(F.col("label")).alias("loss")).first()
    base = None if found.rate is None else -sum(r * math.log(r) for r in (found.rate, 1 - found.rate) if r > 0)
    auc = metrics.area_under_roc(scored.select(classify.probability_of_one("probability").alias("p"), "label"), "p", "label").first().auc
    return spark.createDataFrame(
        [(train_rows, found.n, found.rate, base, found.loss, auc)],
        "train_rows bigint, test_rows bigint, click_rate double, base_log_loss double, log_loss double, auc double")


def param_override_fit(spark: SparkSession, data_dir: str):
    """Fit on the ad features with merged overrides; return scored rows and the settings used.

    The estimator is set to 10 iterations and penalty 0.01; the first map raises the
    iterations to 30, the second sets penalty 0.1, threshold 0.55 and renames the
    probability column. Arrays of user features are zero-padded to the longest.
    """
    points = ad_points(load(spark, data_dir, "ad_features"))
    lr = LogisticRegression().setMaxIter(10).setRegParam(0.01)
    first = {lr.maxIter: 30}
    second = {lr.regParam: 0.1, lr.threshold: 0.55, lr.probabilityCol: "my_probability"}
    model, effective = classify.fit_with_overrides(lr, points, first, second)
    model = classify.keep_model(model, scratch_path(spark, "override-model"))
    scored = classify.score_above(model, points, "row_id", probability_col="my_probability",
                                  threshold=effective["threshold"])
    return scored, effective


def logreg_param_override_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored by a fit whose settings come from merged parameter overrides.

    The effective settings of the fit are logged.
    """
    scored, effective = param_override_fit(spark, data_dir)
    log.info("logistic fit settings: %s", ", ".join(f"{k}={v}" for k, v in sorted(effective.items())))
    return scored


# --- exact evaluation curves ----------------------------------------------------------

def _fare_vs_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "passengers").select("fare_scaled", "survived")


def roc_curve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of fare against survival, one point per distinct fare."""
    return metrics.roc_curve(_fare_vs_survival(spark, data_dir), "fare_scaled", "survived")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the exact ROC curve of fare against survival."""
    return metrics.area_under_roc(_fare_vs_survival(spark, data_dir), "fare_scaled", "survived")


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of predicting survival by fare at or above each distinct fare."""
    return metrics.f_measure_by_threshold(_fare_vs_survival(spark, data_dir), "fare_scaled", "survived")


def best_threshold_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare threshold with the highest F1."""
    return metrics.best_threshold(f_measure_by_threshold(spark, data_dir))


_COUNTS = """
WITH d AS (SELECT fare_scaled AS s, survived AS y FROM passengers
           WHERE survived IS NOT NULL AND fare_scaled IS NOT NULL),
c AS (SELECT s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg FROM d GROUP BY s),
r AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             row_number() OVER (ORDER BY s DESC) AS seq FROM c),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS D FROM c)
"""

ROC_SQL = _COUNTS + """
SELECT 0 AS seq, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM t WHERE P > 0 AND N > 0
UNION ALL SELECT seq::INTEGER, fp / N, tp / P FROM r, t WHERE P > 0 AND N > 0
UNION ALL SELECT (D + 1)::INTEGER, 1.0::DOUBLE, 1.0::DOUBLE FROM t WHERE P > 0 AND N > 0
"""

AUC_SQL = _COUNTS + """
SELECT CASE WHEN P > 0 AND N > 0 THEN (SELECT sum(neg * (tp - pos / 2.0)) FROM r) / (P * N) END AS auc FROM t
"""

F1_SQL = _COUNTS + """
SELECT s AS threshold, 2 * tp / (tp + fp + P) AS f_measure FROM r, t
"""

BEST_THRESHOLD_SQL = _COUNTS + """,
g AS (SELECT s AS threshold, 2 * tp / (tp + fp + P) AS f_measure FROM r, t)
SELECT max(threshold) AS threshold, max(f_measure) AS f_measure FROM g
WHERE f_measure = (SELECT max(f_measure) FROM g)
"""


# --- classifiers ---------------------------------------------------------------------

def text_classifier_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text chain on labelled texts and score the unlabelled ones."""
    texts = load(spark, data_dir, "labeled_texts")
    fitted = classify.text_classifier().fit(texts.where(F.col("label").isNotNull()))
    model = classify.keep_model(fitted, scratch_path(spark, "text-classifier"))
    return classify.score_above(model, texts.where(F.col("label").isNull()), "text_id")


#: Settings that the text classifier is chosen from.
BUCKETS, PENALTIES = [20, 1000], [0.001, 0.01, 0.1]


def text_classifier_tuning(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The text classifier's candidates with their cross-validated areas under the ROC curve.

    The chosen one, fitted on all labelled texts, is saved in ``model_dir`` or a new folder that is logged.
    """
    # Models fitted in a session of their own can be used whatever the caller's session observes.
    texts = load(spark.newSession(), data_dir, "labeled_texts").where("label is not null")
    model, chosen, candidates = classify.choose_text_classifier(texts, BUCKETS, PENALTIES)
    target = model_dir or scratch_path(spark, "tuned-text-classifier")
    classify.keep_model(model, target)
    log.info("text classifier saved in %s", target)
    rows = [(*candidate, i == chosen) for i, candidate in enumerate(candidates)]
    return spark.createDataFrame(rows, "buckets int, penalty double, auc double, chosen boolean")


PASSENGER_FEATURES = ["sibsp", "parch", "cabin_no", "cabin_yes", "embarked_c", "embarked_q",
                      "embarked_s", "sex_female", "sex_male", "pclass_1", "pclass_2", "pclass_3",
                      "age_scaled", "fare_scaled"]


def complete_passengers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Passengers with all features, with ``label``; and those that lack one."""
    passengers = load(spark, data_dir, "passengers")
    complete = F.lit(True)
    for c in PASSENGER_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return passengers.where(complete).withColumn("label", F.col("survived").cast("double")), passengers.where(~complete)


def passenger_survival(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Fit on labelled passengers, score the rest, write ids and predictions as CSV.

    Returns the scored rows, the CSV folder and the number of rows left out because a
    feature was missing.
    """
    usable, incomplete = complete_passengers(spark, data_dir)
    left_out = incomplete.agg(F.count(F.lit(1)).alias("rows_left_out"))
    fitted = classify.tabular_classifier(PASSENGER_FEATURES, "label").fit(usable.where(F.col("label").isNotNull()))
    model = classify.keep_model(fitted, scratch_path(spark, "passenger-model"))
    scored = classify.score_above(model, usable.where(F.col("label").isNull()), "passenger_id",
                                  prediction_type="int").withColumnRenamed("prediction", "survived")
    target = out_dir or scratch_path(spark, "passenger-predictions")
    files.write_csv(scored.select("passenger_id", "survived"), target, mode="overwrite", header=True)
    return scored, target, left_out


def passenger_survival_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability and prediction for each unlabelled passenger.

    The CSV folder and the number of rows left out for a missing feature are logged.
    """
    scored, target, left_out = passenger_survival(spark, data_dir)
    log.info("passenger predictions written to %s; %d rows left out for a missing feature",
             target, left_out.first()[0])
    return scored


def survival_scoring_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete passenger scored by the survival model with the threshold of best F1.

    The threshold is set on the fitted model, which is saved with it.
    """
    usable, _incomplete = complete_passengers(spark, data_dir)
    labelled = usable.where("label is not null")
    fitted = classify.tabular_classifier(PASSENGER_FEATURES, "label").fit(labelled)
    assembler, classifier = classify.keep_model(fitted, scratch_path(spark, "passenger-model")).stages
    tuned = classify.set_best_threshold(classifier, assembler.transform(labelled))
    model = classify.keep_model(PipelineModel([assembler, tuned]), scratch_path(spark, "tuned-passenger-model"))
    return model.transform(usable).select(
        "passenger_id", "survived", classify.probability_of_one("probability").alias("probability"),
        F.lit(classify.lowest_accepted(model.stages[-1])).alias("threshold"), F.col("prediction").cast("int").alias("prediction"))


#: Passenger features that say the same thing, by the name of the thing.
FEATURE_GROUPS = {
    "sibsp": ["sibsp"], "parch": ["parch"], "cabin": ["cabin_no", "cabin_yes"],
    "embarked": ["embarked_c", "embarked_q", "embarked_s"], "sex": ["sex_female", "sex_male"],
    "pclass": ["pclass_1", "pclass_2", "pclass_3"], "age": ["age_scaled"], "fare": ["fare_scaled"]}


def survival_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse the survival model fits the labelled passengers without each group of features."""
    usable, _incomplete = complete_passengers(spark, data_dir)
    losses = classify.losses_without(usable.where("label is not null"), FEATURE_GROUPS, "label")
    rows = [(left_out, loss, loss - losses["none"]) for left_out, loss in losses.items()]
    return spark.createDataFrame(rows, "left_out string, log_loss double, increase double")


# Jobs of this module that take (session, data folder).
JOBS = (
    "ml_tokenize_whitespace",
    "ml_tokenize_regex",
    "ml_hashing_tf",
    "ml_tf_idf",
    "ml_word2vec_doc_vectors",
    "related_words",
    "ml_vector_assemble",
    "ml_vector_slice_by_name",
    "vector_sum_by_group",
    "libsvm_read",
    "svm_feature_label_correlation",
    "logreg_param_override_scoring",
    "roc_curve_exact",
    "area_under_roc",
    "f_measure_by_threshold",
    "best_threshold_by_f1",
    "click_model_holdout_metrics",
    "text_classifier_train_score",
    "text_classifier_tuning",
    "passenger_survival_scoring",
    "survival_scoring_best_threshold",
    "survival_feature_importance",
)
