"""Revenue by nation, credited purchases, visits, phrases and what the survival model depends on."""

import datetime as dt
import random
import shutil

import numpy as np
import pytest
from tessera.operators.attribution import credit_last_before
from tessera.operators.text import phrases
from tessera.plans import ml_jobs, sales_jobs, text_jobs
from tests.conftest import assert_matches_sql

EVENTS = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double"
START = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql, digits", [
    (sales_jobs.nation_revenue_report, sales_jobs.NATION_REVENUE_SQL, 4),
    (sales_jobs.purchase_attribution, sales_jobs.PURCHASE_ATTRIBUTION_SQL, 9),
    (text_jobs.text_phrases, text_jobs.PHRASES_SQL, 6)])
def test_job_matches_sql(spark, request, folder, job, sql, digits):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), sql, data, digits)


def test_last_click_by_hand(spark):
    # Made-up events: minutes after the start, user, kind.
    rows = [(1, 0, 7, "click"), (2, 5, 7, "click"), (3, 5, 7, "click"), (4, 5, 7, "purchase"), (5, 200, 7, "purchase"),
            (6, 201, 7, "click"), (7, 1, 8, "purchase"), (8, None, 7, "purchase"), (9, 1, None, "click"), (10, 2, None, "purchase"),
            (5, 200, 7, "purchase"), (3, 5, 7, "click")]
    random.Random(3).shuffle(rows)
    events = spark.createDataFrame(
        [(i, None if m is None else START + dt.timedelta(minutes=m), u, kind, 1.0) for i, m, u, kind in rows], EVENTS)
    found = [(r.event_id, r.cause and r.cause.event_id) for r in credit_last_before(events, "purchase", "click").collect()]
    assert sorted(found, key=repr) == sorted([(4, 3), (5, 3), (5, 3), (7, None), (8, None), (10, None)], key=repr)


def test_phrase_limits_are_exact(spark):
    # Made-up lines: "a b" has a lift of exactly 2, "c d" of more.
    def found(lines):
        df = spark.createDataFrame(list(enumerate(lines)) * 2, "line_id bigint, line string")
        return {(r.first_word, r.second_word): (r["count"], r.lift) for r in phrases(df, 5, 2).collect()}

    assert found(["a  b"] * 5 + [" x y "] * 5) == {}
    assert found(["a b"] * 5 + ["c d"] * 5 + ["e"] * 9 + ["e f"] * 4) == {
        ("a", "b"): (5, 14 / 5), ("c", "d"): (5, 14 / 5)}


def test_leaving_a_feature_out_never_fits_better(spark, sf001):
    rows = {r.left_out: r for r in ml_jobs.survival_feature_importance(spark, sf001).collect()}
    assert len(rows) == 9 and rows["none"].increase == 0
    assert all(r.increase >= -1e-4 for r in rows.values())

    # The same loss by Newton's method.
    usable, _ = ml_jobs.complete_passengers(spark, sf001)
    data = usable.where("label is not null").select("label", *ml_jobs.PASSENGER_FEATURES).toPandas()
    for left_out in ("none", "sex"):
        kept = [c for c in ml_jobs.PASSENGER_FEATURES if c not in ml_jobs.FEATURE_GROUPS.get(left_out, [])]
        x, y = np.c_[np.ones(len(data)), data[kept].to_numpy(float)], data["label"].to_numpy()
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w += np.linalg.pinv((x * (p * (1 - p))[:, None]).T @ x) @ (x.T @ (y - p))
        p = 1 / (1 + np.exp(-x @ w))
        assert rows[left_out].log_loss == pytest.approx(-np.mean(np.log(np.where(y == 1, p, 1 - p))), abs=1e-6)
