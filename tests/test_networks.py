"""The networks on survey rows: quality on held-out rows, saved networks, calibrated
risks and the jobs around them.

Each network is trained once; later tests load it by its id."""

from __future__ import annotations

import math

import numpy as np
import pytest
from surveyspark.operators.cleaning import clean
from surveyspark.plans import jobs, learning

NO_SKILL = math.log(2)  # log-loss of always predicting one half


@pytest.mark.parametrize("query", [learning.mlp_narrow, learning.mlp_wide])
def test_networks_beat_chance_on_held_out_rows(spark, sf001, query):
    r = query(spark, sf001).first()
    split = learning.train_test_split(spark, sf001)
    assert r.n_test == split.where("split = 'test'").count()
    assert r.n_train >= split.where("split = 'train'").count()
    assert r.balanced_accuracy >= 0.6 and r.test_log_loss < NO_SKILL


def test_evaluation_follows_from_the_scores(spark, sf001):
    r = learning.evaluate_classifier(spark, sf001).first()
    scored = learning.score_respondents(spark, sf001)
    assert scored.count() == learning.cleaned_responses(spark, sf001).count()
    known = learning.train_test_split(spark, sf001).where("split = 'test'").distinct()
    once = scored.distinct().join(known, "resp_id").toPandas()
    p, y = np.clip(once["probability"], 1e-7, 1 - 1e-7), once["label"]
    assert once["probability"][y == 1].mean() > once["probability"][y == 0].mean()
    assert (once["prediction"] == (once["probability"] > 0.5)).all()
    # copies of a respondent weigh a little in the query, but not here
    assert r.log_loss == pytest.approx(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(), abs=0.02)
    assert r.accuracy == pytest.approx(((p > 0.5) == y).mean(), abs=0.02)
    assert r.positive_rate == pytest.approx((p > 0.5).mean(), abs=0.02)


def test_fit_describes_the_same_network(spark, sf001):
    fit = learning.fit_classifier(spark, sf001).first()
    last = learning.training_history(spark, sf001).collect()[-1]
    assert (fit.hidden, fit.iterations) == ("128-64-32-16", 50)
    assert (fit.train_log_loss, fit.val_log_loss, fit.val_accuracy) == (last.loss, last.val_loss, last.val_accuracy)


def test_learning_job_tests_on_original_rows(spark, sf001):
    r = learning.train_diabetes_classifier(spark, sf001).first()
    assert r.n_test == learning.validation_holdout(spark, sf001).where("split = 'test'").count()
    assert r.balanced_accuracy >= 0.6 and r.test_log_loss < NO_SKILL


def test_risks_match_observed_rates(spark, sf001, scratch):
    rows = learning.calibrated_risk_scores(spark, sf001, f"{scratch}/risks").toPandas()
    assert len(rows) == learning.validation_holdout(spark, sf001).count()
    ordered = rows.sort_values("probability")["risk"].to_numpy()
    assert (np.diff(ordered) >= 0).all() and 0 <= ordered[0] and ordered[-1] <= 1
    test, held = rows[rows["split"] == "test"], (rows["split"] == "validation").sum()
    share = (rows[rows["split"] == "train"]["label"]).mean()
    loss = lambda p: -(test["label"] * np.log(np.clip(p, 1e-7, 1)) + (1 - test["label"]) * np.log(np.clip(1 - p, 1e-7, 1))).mean()
    assert loss(test["risk"]) < loss(share)
    assert abs(test["risk"].mean() - test["label"].mean()) <= 1.5 / math.sqrt(held) + 1.5 / math.sqrt(len(test))


def test_end_to_end(spark, sf001, scratch):
    r = jobs.survey_end_to_end(spark, sf001, scratch).first()
    assert r.n_reports == 6 and r.n_stored == r.n_ingested + jobs.reports.stored_docs(spark, sf001).count()
    assert r.balanced_accuracy >= 0.6
    assert spark.read.parquet(f"{scratch}/training/history").count() == 50
