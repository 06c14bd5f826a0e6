"""Learning rows, splits, neighbours (against brute force), SMOTE, metrics
and model quality on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from surveyspark.learning import features as feat
from surveyspark.plans import learning, learning_sql

from conftest import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("assemble_features", learning_sql.ASSEMBLE_FEATURES_SQL),
    ("train_test_split", learning_sql.TRAIN_TEST_SPLIT_SQL),
    ("validation_holdout", learning_sql.VALIDATION_HOLDOUT_SQL),
    ("class_balance", learning_sql.CLASS_BALANCE_SQL),
    ("feature_statistics", learning_sql.FEATURE_STATISTICS_SQL),
    ("minority_nearest_neighbours", learning_sql.MINORITY_NEAREST_NEIGHBOURS_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(learning, name)(spark, sf001), sf001, sql)


def test_split_ignores_partitioning_and_depends_on_seed(spark, sf001):
    rows = learning.learning_rows(spark, sf001)
    a = {r.resp_id: r.split for r in feat.train_test_split(rows, 7).collect()}
    b = {r.resp_id: r.split for r in feat.train_test_split(rows.repartition(13, "label"), 7).collect()}
    c = {r.resp_id: r.split for r in feat.train_test_split(rows, 8).collect()}
    assert a == b and a != c
    n = len(a)
    share = sum(1 for s in a.values() if s == "test") / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n) + 0.002


def _points(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in pts], "id BIGINT, features ARRAY<DOUBLE>")


def _brute(pts, k):
    out = {}
    for i, v in pts:
        ds = sorted((sum((a - b) ** 2 for a, b in zip(v, w)), j) for j, w in pts if j != i)
        out[i] = [(j, d) for d, j in ds[:k]]
    return out
