"""ML jobs: DuckDB statements where SQL can state the result, brute-force models and
invariants where it cannot."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.ml import metrics
from tessera.plans import ml_jobs as mj
from tessera.sources import files
from tests.conftest import assert_matches_sql

CASES = [
    (mj.ml_tokenize_whitespace, mj.TOKENIZE_WHITESPACE_SQL),
    (mj.ml_tokenize_regex, mj.TOKENIZE_REGEX_SQL),
    (mj.ml_vector_assemble, mj.VECTOR_ASSEMBLE_SQL),
    (mj.ml_vector_slice_by_name, mj.VECTOR_SLICE_SQL),
    (mj.vector_sum_by_group, mj.VECTOR_SUM_SQL),
    (mj.libsvm_read, mj.LIBSVM_SQL),
    (mj.svm_feature_label_correlation, mj.FEATURE_CORRELATION_SQL),
    (mj.roc_curve_exact, mj.ROC_SQL),
    (mj.area_under_roc, mj.AUC_SQL),
    (mj.f_measure_by_threshold, mj.F1_SQL),
    (mj.best_threshold_by_f1, mj.BEST_THRESHOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ml_job_matches_sql(spark, job, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir, digits=6)


# --- hashing: a plain-Python MurmurHash3 (x86, 32-bit) as the brute-force model --------

def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    whole = len(data) - len(data) % 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    for j, b in enumerate(data[whole:]):
        k ^= b << (8 * j)
    if len(data) % 4:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def whitespace_tokens(text):
    s = (text or "").lower()
    if s == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_force_counts(spark, data_dir, buckets=20):
    rows = spark.read.parquet(f"{data_dir}/labeled_texts.parquet").select("text_id", "text").collect()
    out = {}
    for r in rows:
        for tok in whitespace_tokens(r.text):
            b = murmur3_32(tok.encode("utf-8")) % buckets
            out[(r.text_id, b)] = out.get((r.text_id, b), 0) + 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hashing_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r.text_id, r.bucket): r["count"] for r in mj.ml_hashing_tf(spark, data_dir).collect()}
    assert got == brute_force_counts(spark, data_dir)


def test_tf_idf_matches_brute_force(spark, sf001):
    counts = brute_force_counts(spark, sf001)
    n = spark.read.parquet(f"{sf001}/labeled_texts.parquet").count()
    df = {}
    for (_, b) in counts:
        df[b] = df.get(b, 0) + 1
    want = {k: c * math.log((n + 1) / (df[k[1]] + 1)) for k, c in counts.items()}
    got = {(r.text_id, r.bucket): r.tf_idf for r in mj.ml_tf_idf(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


# --- models: invariants and closed forms --------------------------------------------


@pytest.fixture(scope="module")
def signal(spark, tmp_path_factory):
    """A LIBSVM file whose label depends on two of six sparse features, and the same as arrays."""
    rng = np.random.default_rng(4)
    x = np.where(rng.random((400, 6)) < 0.6, rng.integers(1, 9, (400, 6)), 0).astype(float)
    y = (x[:, 1] - x[:, 4] + rng.normal(0, 2, 400) > 0).astype(float)
    lines = [" ".join([str(int(label)), *(f"{i + 1}:{v}" for i, v in enumerate(row) if v)]) for label, row in zip(y, x)]
    path = tmp_path_factory.mktemp("points") / "points.txt"
    path.write_text("\n".join(lines) + "\n")
    return files.read_libsvm(spark, str(path), 6), x, y


def _elastic_net(x, y, penalty, mixing, steps=20_000):
    """Proximal gradient descent on standardised features; weights in the original scale."""
    scale = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / scale
    w, b, rate = np.zeros(x.shape[1]), 0.0, 0.5
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ w + b))) - y
        moved = w - rate * (z.T @ error / len(y) + penalty * (1 - mixing) * w)
        w = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty * mixing, 0)
        b -= rate * error.mean()
    return w / scale, b - (w / scale) @ x.mean(axis=0)


def test_elastic_net_weights_match_a_separate_fit(spark, signal):
    points, x, y = signal
    want, intercept = _elastic_net(x, y, 0.05, 0.8)
    assert want[1] > 0.1 and want[4] < -0.1
    rows = mj.binomial_weights(spark, points, regParam=0.05, maxIter=200, tol=1e-10).collect()
    got = {r["index"]: r.weight for r in rows}
    assert np.allclose([got[i] for i in range(6)], want, atol=1e-3)
    assert got[None] == pytest.approx(intercept, abs=1e-3)


def test_multinomial_weights_follow_the_signal(spark, signal):
    rows = mj.multinomial_weights(spark, signal[0], regParam=0.05).collect()
    assert [r["class"] for r in rows] == [0, 1]
    assert rows[1].weights[1] > 0 > rows[1].weights[4]
    assert abs(sum(r.intercept for r in rows)) < 1e-9


def test_training_losses_fall(spark, signal):
    losses = [r.loss for r in mj.training_losses(spark, signal[0]).orderBy("iteration").collect()]
    assert len(losses) > 3 and losses[-1] < 0.9 * losses[0]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:]))


def test_best_threshold_is_what_the_model_then_uses(spark, signal):
    from tessera.ml import classify
    points, _, y = signal
    model = classify.fit_logistic(points, regParam=0.01)
    p = np.array([r.probability[1] for r in model.transform(points).select("probability").collect()])
    labels = np.array([r.label for r in points.select("label").collect()])

    def f1(predicted):
        return 2 * (predicted * labels).sum() / (predicted.sum() + labels.sum())

    tuned = classify.set_best_threshold(model, points)
    predicted = np.array([r.prediction for r in tuned.transform(points).select("prediction").collect()])
    assert f1(predicted) == pytest.approx(max(f1(p >= t) for t in p))


def test_tuned_survival_model_after_an_observation(spark, sf001, tmp_path):
    from pyspark.sql import Observation
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).write.parquet(str(tmp_path / "seen"))
    assert seen.get == {"n": 5}
    rows = mj.survival_scoring_best_threshold(spark, sf001).collect()
    threshold, = {r.threshold for r in rows}
    assert all(r.prediction == (r.probability >= threshold) for r in rows)
    assert any(r.probability == threshold for r in rows)
    known = [(r.probability, r.survived) for r in rows if r.survived is not None]

    def f1(t):
        accepted = [y for p, y in known if p >= t]
        return 2 * sum(accepted) / (len(accepted) + sum(y for _, y in known))

    best = max(f1(p) for p, _ in known)
    assert threshold == max(p for p, _ in known if f1(p) == best)
    assert sum(p for p, _ in known) == pytest.approx(sum(y for _, y in known), rel=0.02)


def test_click_model_losses_equal_plain_ones(spark, tmp_path):
    # Made-up impressions: mobile users click more; some rows lack values.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(2000):
        mobile = float(rng.integers(2))
        users = [float(x) for x in rng.integers(0, 3, rng.integers(0, 4))]
        rows.append((i, int(rng.integers(24)) if i % 50 else None, mobile, users if i % 70 else None, float(rng.random() < 0.2 + 0.5 * mobile)))
    ads = spark.createDataFrame(rows, "row_id long, hour int, mobile double, user_features array<double>, clicked double")
    ads.write.parquet(str(tmp_path / "ad_features.parquet"))
    found, = mj.click_model_holdout_metrics(spark, str(tmp_path)).collect()
    kept = [r for r in rows if r[1] is not None and r[3] is not None]
    test = [r[4] for r in kept if r[0] % 5 == 0]
    assert (found.train_rows, found.test_rows) == (len(kept) - len(test), len(test))
    rate = np.mean(test)
    assert found.click_rate == pytest.approx(rate)
    assert found.base_log_loss == pytest.approx(-np.mean([np.log(rate if y else 1 - rate) for y in test]))
    assert found.log_loss < found.base_log_loss - 0.05 and found.auc > 0.6


def test_log_loss_equals_the_plain_one(spark):
    from pyspark.ml.linalg import Vectors

    from tessera.ml import classify
    given = [(0.9, 1.0), (0.25, 0.0), (0.5, 1.0)]
    df = spark.createDataFrame([(Vectors.dense(1 - p, p), y) for p, y in given], ["probability", "label"])
    assert df.agg(classify.log_loss(F.col("label"))).first()[0] == pytest.approx(-np.mean(np.log([0.9, 0.75, 0.5])))


def test_tuning_chooses_and_keeps_a_text_classifier(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel
    rows = mj.text_classifier_tuning(spark, sf001, str(tmp_path / "model")).collect()
    assert {(r.buckets, r.penalty) for r in rows} == {(b, p) for b in (20, 1000) for p in (0.001, 0.01, 0.1)}
    chosen, = [r for r in rows if r.chosen]
    assert chosen.auc == max(r.auc for r in rows) and 0.5 < chosen.auc <= 1
    kept = PipelineModel.load(str(tmp_path / "model"))
    assert kept.stages[2].getNumFeatures() == chosen.buckets and kept.stages[3].getRegParam() == chosen.penalty


def test_tied_thresholds_go_to_the_greatest(spark):
    # 2 positives in all: 1 hit in 4 rows from 3.0 on ties with 2 hits in 10 rows from 2.0 on.
    rows = [(3.0, 1)] + [(3.0, 0)] * 3 + [(2.0, 1)] + [(2.0, 0)] * 5 + [(float("nan"), 1), (None, 1), (4.0, None)]
    curve = metrics.f_measure_by_threshold(spark.createDataFrame(rows, "s double, y int"), "s", "y")
    assert {tuple(r) for r in curve.collect()} == {(3.0, 1 / 3), (2.0, 1 / 3)}
    assert metrics.best_threshold(curve).first().threshold == 3.0


def test_value_ranges_stay_even_when_one_score_holds_most_rows(spark):
    from tessera.operators.running import range_bounds
    df = spark.range(100_000).selectExpr("if(id < 99000, 0.5d, id / 100000d) as s", "cast(id % 2 as int) as y")
    scores = metrics.score_counts(df, "s", "y")
    bounds = range_bounds(scores, "score", 20)
    held = np.histogram([r.score for r in scores.collect()], [-np.inf, *bounds, np.inf])[0]
    assert held.max() <= 3 * 1001 / 20


def test_param_overrides_win(spark, sf001):
    scored, effective = mj.param_override_fit(spark, sf001)
    assert effective["maxIter"] == 30 and effective["regParam"] == 0.1
    assert effective["threshold"] == 0.55 and effective["probabilityCol"] == "my_probability"
    rows = scored.collect()
    assert all((r.prediction == 1.0) == (r.my_probability > 0.55) for r in rows)
    assert all(0.0 <= r.my_probability <= 1.0 for r in rows)


def test_text_classifier_beats_majority_on_held_out_rows(spark, sf001, tmp_path):
    from tessera.ml import classify
    texts = spark.read.parquet(f"{sf001}/labeled_texts.parquet").where(F.col("label").isNotNull())
    train = texts.where(F.col("text_id") % 5 != 0)
    test = texts.where(F.col("text_id") % 5 == 0)
    model = classify.keep_model(classify.text_classifier().fit(train), str(tmp_path / "model"))
    scored = classify.score_above(model, test, "text_id").join(test.select("text_id", "label"), "text_id")
    rows = scored.collect()
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    positives = sum(r.label for r in rows) / len(rows)
    assert accuracy > max(positives, 1 - positives)
    unlabeled = mj.text_classifier_train_score(spark, sf001)
    assert unlabeled.count() == spark.read.parquet(f"{sf001}/labeled_texts.parquet").where("label is null").count()


def _newton_logistic(x, y, iters=100):
    x = np.hstack([np.ones((x.shape[0], 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        w = w + np.linalg.pinv(hess) @ grad
    return w


def test_passenger_probabilities_match_newton_fit(spark, sf001, tmp_path):
    scored, target, left_out = mj.passenger_survival(spark, sf001, out_dir=str(tmp_path / "pred"))
    pdf = spark.read.parquet(f"{sf001}/passengers.parquet").toPandas().dropna(subset=mj.PASSENGER_FEATURES)
    train = pdf[pdf.survived.notna()]
    w = _newton_logistic(train[mj.PASSENGER_FEATURES].to_numpy(float), train.survived.to_numpy(float))
    test = pdf[pdf.survived.isna()]
    xt = np.hstack([np.ones((len(test), 1)), test[mj.PASSENGER_FEATURES].to_numpy(float)])
    want = dict(zip(test.passenger_id, 1 / (1 + np.exp(-xt @ w))))
    got = {r.passenger_id: r.probability for r in scored.collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-3
    written = spark.read.csv(target, header=True, inferSchema=True)
    assert written.columns == ["passenger_id", "survived"] and written.count() == len(want)
    full = spark.read.parquet(f"{sf001}/passengers.parquet")
    assert left_out.first()[0] == full.count() - len(pdf)


def test_curves_on_a_small_case(spark):
    # Scores with ties across classes; ROC is (0,0),(.5,.5)... computed by hand.
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.1, 0), (None, 1), (0.5, None)],
                               "s double, y int")
    roc = sorted(tuple(r) for r in metrics.roc_curve(df, "s", "y").collect())
    assert roc == [(0, 0.0, 0.0), (1, 0.0, 0.5), (2, 0.5, 1.0), (3, 1.0, 1.0), (4, 1.0, 1.0)]
    assert metrics.area_under_roc(df, "s", "y").first().auc == pytest.approx(0.875)
    only_pos = spark.createDataFrame([(0.3, 1)], "s double, y int")
    assert metrics.roc_curve(only_pos, "s", "y").count() == 0
    assert metrics.area_under_roc(only_pos, "s", "y").first().auc is None


def test_jobs_report_what_they_leave_out(spark, odd, caplog):
    import logging
    with caplog.at_level(logging.INFO, logger="tessera.plans.ml_jobs"):
        mj.ml_vector_assemble(spark, odd)
        mj.logreg_param_override_scoring(spark, odd)
    text = caplog.text
    ads = spark.read.parquet(f"{odd}/ad_features.parquet")
    missing = ads.where("hour is null or mobile is null or user_features is null").count()
    assert f"{missing} rows left out" in text
    assert "maxIter=30" in text and "threshold=0.55" in text and "probabilityCol=my_probability" in text
