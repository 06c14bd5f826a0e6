"""Store upkeep, weights, public release and drift of codes between files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.plans import release, reports, storage, weighting
from surveyspark.plans.cleaning import cleaned_responses, responses

from conftest import as_bag, assert_matches_sql


@pytest.fixture()
def stored(spark):
    """Stored rows from (doc_id, run_id, SEX), invented for the tests; all other answers
    are 1, but NULL for stroke history."""
    def build(rows):
        answers = [F.col("sex").alias(c) if c == "SEX" else F.lit(None if c == "CVDSTRK3" else 1).cast("long").alias(c) for c in SURVEY_COLUMNS]
        return spark.createDataFrame(rows, "doc_id STRING, run_id STRING, sex BIGINT").select("doc_id", "run_id", *answers)

    return build


def test_one_run_keeps_its_copies(stored):
    rows = [("a", "r1", 1), ("b", "r2", 1), ("c", "r2", 1), ("d", "r3", 1), ("e", "r3", 1), ("f", "r1", None), ("g", "r2", None), ("h", "r4", 0), ("i", "r4", 0)]
    kept = storage.without_rerun_copies(stored(rows))
    assert sorted(r.doc_id for r in kept.collect()) == ["b", "c", "f", "h", "i"]
    assert storage.without_rerun_copies(kept).count() == 5


def test_store_without_copies(spark, sf001, scratch):
    first = storage.drop_rerun_copies(spark, sf001, scratch)
    assert_matches_sql(first, sf001, storage.DROP_RERUN_COPIES_SQL)
    before = as_bag(map(tuple, first.collect()))
    assert as_bag(map(tuple, storage.drop_rerun_copies(spark, sf001, scratch).collect())) == before


def test_sql_view_takes_any_name_and_text(spark, sf001):
    got = reports.sql_view(spark, sf001, "health_data", "WITH a AS (SELECT count(*) AS n FROM health_data) SELECT n FROM a")
    assert got.first().n == reports.stored_docs(spark, sf001).count()


def test_margins_are_restored(spark, sf001):
    got = weighting.rake_respondent_weights(spark, sf001).toPandas().set_index("resp_id")
    everyone = responses(spark, sf001).dropDuplicates(["resp_id"]).where("final_weight > 0").toPandas().set_index("resp_id")
    kept = everyone.loc[got.index]
    assert len(got) == cleaned_responses(spark, sf001).join(responses(spark, sf001).where("final_weight > 0"), "resp_id", "left_semi").select("resp_id").distinct().count()
    for margin in weighting.MARGINS:
        want = everyone[everyone[margin].isin(kept[margin])].groupby(margin)["final_weight"].sum()
        want *= everyone["final_weight"].sum() / want.sum()
        have = got["adjusted_weight"].groupby(kept[margin]).sum()
        np.testing.assert_allclose(have[want.index], want, rtol=1e-6)


def test_targets_that_no_factors_meet(spark):
    # invented: kept people of state 1 are all of sex 1 and those of state 2 of sex 2
    rows = [(1, 1.0, True, 1.0), (2, 2.0, True, 1.0), (1, 2.0, False, 5.0)]
    with pytest.raises(weighting.UnreachableTargets):
        weighting.rake(spark.createDataFrame(rows, "state INT, sex DOUBLE, kept BOOLEAN, w DOUBLE"), "kept", "w", ["state", "sex"])


def test_groups_just_below_and_at_the_limit(spark):
    # state, sex, age and number of invented people
    groups = [(1, 1, 1, 3), (2, 1, 1, 2), (3, 1, 1, 1), (1, 2, 1, 2), (2, 2, 1, 3), (1, 2, 2, 2)]
    people = [(s, x, a) for s, x, a, n in groups for _ in range(n)]
    got = release.suppressed(spark.createDataFrame(people, "state_code INT, SEX INT, _AGEG5YR INT"), 3)
    counts = {tuple(r[:4]): r["count"] for r in got.groupBy("state_code", "SEX", "_AGEG5YR", "released").count().collect()}
    assert counts == {(1, 1, 1, True): 3, (None, 1, 1, True): 3, (2, 2, 1, True): 3, (None, 2, 1, False): 2, (None, 2, 2, False): 2}


def test_public_and_withheld_rows(spark, sf001, scratch):
    public = release.release_public_survey(spark, sf001, out_root=scratch)
    assert_matches_sql(public, sf001, release.RELEASE_PUBLIC_SURVEY_SQL)
    everyone = cleaned_responses(spark, sf001).dropDuplicates(["resp_id"]).count()
    assert public.count() + spark.read.parquet(f"{scratch}/withheld").count() == everyone
