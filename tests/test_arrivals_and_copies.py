"""Figures revised by late arrivals, copied interviews and filled answers."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pytest

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.plans import copied_interviews, imputation, revisions
from surveyspark.plans.cleaning import clean_survey_strict, responses
from surveyspark.operators.cleaning import clean

from conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_revisions_match_a_rebuild_per_month(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_matches_sql(revisions.published_prevalence_revisions(spark, data), data, revisions.PUBLISHED_PREVALENCE_REVISIONS_SQL)


def test_a_year_that_empties_and_returns_has_no_revision(spark):
    # invented: one respondent lands, is deleted two months later and comes back after that
    answers = dict.fromkeys(SURVEY_COLUMNS, 1.0)
    at = lambda month: dt.datetime(2020, month, 5)
    types = "survey_year INT, " + ", ".join(f"`{c}` DOUBLE" for c in SURVEY_COLUMNS)
    landed = spark.createDataFrame([(1, at(1), 2019, *answers.values())], f"resp_id BIGINT, loaded_ts TIMESTAMP_NTZ, {types}")
    changes = [(1, 1, "delete", at(2), at(3), None, *[None] * 25), (2, 1, " INSERT ", at(4), at(4), 2019, *answers.values()), (3, 1, "delete", at(1), at(6), None, *[None] * 25)]
    feed = spark.createDataFrame(changes * 2, f"change_id BIGINT, resp_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ, received_ts TIMESTAMP_NTZ, {types}")
    got = revisions.prevalence_revisions(landed, feed).orderBy("month").collect()
    assert [(r.month.month, r.n, r.n_diabetes, r.prevalence, r.revision) for r in got] == [(1, 1, 1, 100.0, None), (4, 1, 1, 100.0, None), (6, 1, 1, 100.0, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_copied_interviews_match_all_pairs(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    assert_matches_sql(copied_interviews.suspected_interview_copies(spark, data), data, copied_interviews.SUSPECTED_INTERVIEW_COPIES_SQL)


def test_copies_with_null_and_nan(spark):
    nan = math.nan
    rows = [  # invented answers
        (1, 1, 1.0, nan, None), (2, 1, 1.0, nan, None), (3, 1, 1.0, nan, None), (4, 1, 1.0, 2.0, None),
        (5, 1, 1.0, None, None), (6, 1, 3.0, 4.0, 5.0), (7, 2, 1.0, nan, None), (8, None, 0.0, 1.0, 1.0), (9, None, -0.0, 1.0, 2.0)]
    people = spark.createDataFrame(rows, "resp_id BIGINT, year INT, x DOUBLE, y DOUBLE, z DOUBLE")
    got = copied_interviews.similar_interviews(people, ["x", "y", "z"], "year")
    assert {r.resp_id: (r.n_equal, r.n_near, r.first_match) for r in got.collect()} == {
        1: (2, 2, 2), 2: (2, 2, 1), 3: (2, 2, 1), 4: (0, 4, 1), 5: (0, 4, 1), 8: (0, 1, 9), 9: (0, 1, 8)}


def test_filled_answers_keep_their_laws(spark, sf001):
    got = imputation.impute_missing_answers(spark, sf001).toPandas().astype(object)
    people = responses(spark, sf001).dropDuplicates(["resp_id"]).select("resp_id", *imputation.usable_answers(imputation.STRICT_CODEBOOK))
    before = {r.resp_id: r for r in people.collect()}
    assert sorted(got["resp_id"]) == sorted(before)
    whole = {i for i, r in before.items() if None not in tuple(r)}
    assert whole == {r.resp_id for r in clean_survey_strict(spark, sf001).select("resp_id").collect()}
    used = {}
    for row in got.itertuples(index=False):
        old, new = before[row[0]], [None if v is None or v != v else int(v) for v in row[3:]]
        donor = None if row[1] is None or row[1] != row[1] else int(row[1])
        if row[0] in whole or donor is None:
            assert donor is None and row[2] == 0 and new == list(old[1:])
        else:
            assert donor in whole and row[2] == list(old).count(None)
            assert new == [b if a is None else a for a, b in zip(old[1:], before[donor][1:], strict=True)]
        if row[0] not in whole:
            group = tuple(old[c] for c in imputation.ALIKE_IN)
            used.setdefault(group, Counter())[donor] += 1
    for group, times in used.items():
        suited = {i for i in whole if all(v is None or before[i][c] == v for c, v in zip(imputation.ALIKE_IN, group, strict=True))}
        assert set(times) <= (suited or {None})
        counts = [times[i] for i in suited]
        assert not counts or max(counts) - min(counts) <= 1


def test_rows_without_a_fitting_donor_stay(spark):
    rows = [(1, 1, 1, 5), (2, 1, 2, 6), (3, 1, None, None), (4, None, None, 7), (5, 9, 1, None), (6, 1, None, None), (7, 1, None, None)]  # invented
    got = imputation.fill_from_donors(spark, spark.createDataFrame(rows, "resp_id BIGINT, a INT, b INT, c INT"), ["a", "b", "c"], ["a", "b"])
    assert {r.resp_id: tuple(r)[1:] for r in got.collect()} == {
        1: (None, 0, 1, 1, 5), 2: (None, 0, 1, 2, 6), 3: (1, 2, 1, 1, 5), 6: (2, 2, 1, 2, 6), 7: (1, 2, 1, 1, 5), 4: (1, 2, 1, 1, 7), 5: (None, 0, 9, 1, None)}


def test_keys_of_similar_interviews_are_compared_where_they_are_made(spark):
    people = spark.createDataFrame([(1, 1, 1.0, 2.0), (2, 1, 1.0, 3.0)], "resp_id BIGINT, year INT, x DOUBLE, y DOUBLE")
    plan = copied_interviews.similar_interviews(people, ["x", "y"], "year")._jdf.queryExecution().executedPlan().toString()
    before, *others = plan.split("Generate inline")
    assert others and "Exchange" not in before[before.rindex("Window"):]
