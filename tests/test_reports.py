"""Grouped summaries on hand-built rows, report order, and SQL comparisons."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from surveyspark.operators import summaries as S
from surveyspark.plans import population, reports

from conftest import as_bag, assert_matches_sql


@pytest.fixture()
def small(spark):
    # Groups with a NULL key, a group without positives and repeated values.
    return spark.createDataFrame(
        [("A", 1, 3000), ("A", 0, 2000), ("A", 0, 2500), ("B", 0, 2200), (None, 1, 3500)], "g STRING, y INT, v INT"
    )


def test_group_mean(small):
    out = S.order_by_keys(S.group_mean(small, ["g"], "v", "m"), ["g"]).collect()
    assert [(r.g, r.m) for r in out] == [(None, 3500.0), ("A", 2500.0), ("B", 2200.0)]


def test_share_within_group_keeps_null_stratum(small):
    out = S.order_by_keys(S.share_within_group(small, ["g"], ["y"]), ["g", "y"]).collect()
    assert [(r.g, r.y, r.percentage) for r in out] == [
        (None, 1, 100.0), ("A", 0, 66.66666666666666), ("A", 1, 33.33333333333333), ("B", 0, 100.0)
    ]


def test_share_via_totals_drops_null_stratum(small):
    out = S.order_by_keys(S.share_via_totals(small, ["g"], ["y"], "Count", "Percentage"), ["g", "y"]).collect()
    assert [(r.g, r.y, r.Count, r.Percentage) for r in out] == [
        ("A", 0, 2, 66.66666666666666), ("A", 1, 1, 33.33333333333333), ("B", 0, 1, 100.0)
    ]


def test_conditional_rate_is_null_without_hits(small):
    out = S.order_by_keys(S.conditional_rate(small, ["g"], F.col("y") == 1, "rate"), ["g"]).collect()
    assert [(r.g, r.rate) for r in out] == [(None, 100.0), ("A", 33.33333333333333), ("B", None)]


def test_reports_are_sorted_nulls_first(spark, sf001):
    stored = reports.stored_docs(spark, sf001)
    for name, (build, _, keys) in reports.REPORTS.items():
        rows = build(stored).collect()
        seen = [tuple((v is not None, v if v is not None else 0) for v in (r[k] for k in keys)) for r in rows]
        assert seen == sorted(seen), name


def test_report_tables_are_replaced(spark, sf0001, scratch):
    first = reports.report_bmi_query(spark, sf0001, scratch).count()
    again = reports.report_bmi_query(spark, sf0001, scratch).count()
    assert first == again > 0


def test_approximate_summaries_within_bounds(spark, sf001, data_root):
    exact = {
        (r.state_code, r.survey_year): r.n
        for r in population.responses(spark, sf001).groupBy("state_code", "survey_year")
        .agg(F.count_distinct("resp_id").alias("n")).collect()
    }
    for r in population.distinct_respondents_approx(spark, sf001).collect():
        n = exact[(r.state_code, r.survey_year)]
        assert r.approx_respondents > 0
        assert abs(r.approx_respondents - n) <= (0.05 * n if n >= 1000 else 10)
    q = reports.bmi_quantiles_approx(spark, sf001).collect()
    assert all(r.p25 <= r.p50 <= r.p75 <= r.p90 for r in q)


def test_odds_ratio_of_a_known_table(spark, scratch):
    # 2x2 table a=20, b=80, c=10, d=90: odds ratio (20*90)/(80*10) = 2.25.
    ln_or = math.log(2.25)
    se = math.sqrt(1 / 20 + 1 / 80 + 1 / 10 + 1 / 90)
    rows = [(1, 1)] * 20 + [(1, 0)] * 80 + [(0, 1)] * 10 + [(0, 0)] * 90
    path = os.path.join(scratch, "stored_docs.parquet")
    cols = ["DIABETE3", "_RFBMI5", "_RFHYPE5", "TOLDHI2", "CHCKIDNY", "SMOKE100", "_RFDRHV5", "CVDSTRK3",
            "_TOTINDA", "_FRTLT1", "_VEGLT1", "DIFFWALK", "HLTHPLN1", "MEDCOST"]
    data = [(y, x, *[x] * 12) for x, y in rows]
    spark.createDataFrame(data, ", ".join(f"{c} BIGINT" for c in cols)).write.parquet(path)
    got = {r.factor: r for r in reports.risk_factor_odds_ratios(spark, scratch).collect()}
    r = got["SMOKE100"]
    assert (r.exposed_diabetic, r.exposed_other, r.unexposed_diabetic, r.unexposed_other) == (20, 80, 10, 90)
    assert math.isclose(r.odds_ratio, 2.25)
    assert math.isclose(r.ci_low, math.exp(ln_or - 1.959963984540054 * se))
    assert math.isclose(r.ci_high, math.exp(ln_or + 1.959963984540054 * se))


def test_report_kept_as_sql(spark, sf001):
    got = reports.prevalence_by_income_and_coverage(spark, sf001)
    assert_matches_sql(got, sf001, reports.PREVALENCE_BY_INCOME_AND_COVERAGE_SQL)
    assert got.count() > 0


def test_factor_value_that_never_occurs_has_no_row(spark, scratch, sf001):
    stored = reports.stored_docs(spark, sf001).withColumn("SMOKE100", F.lit(1).cast("bigint"))
    stored.write.parquet(f"{scratch}/stored_docs.parquet")
    got = {(r.factor, r.value) for r in reports.risk_factor_prevalence(spark, scratch).collect()}
    assert ("SMOKE100", 1) in got and ("SMOKE100", 0) not in got
