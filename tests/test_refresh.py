"""Reports kept current by the difference of changed respondents."""

from __future__ import annotations

import pytest

from surveyspark.operators.cleaning import clean
from surveyspark.plans import refresh, reports
from surveyspark.plans.cleaning import responses


def rebuilt(cleaned) -> list:
    """Every figure of the six reports, computed from all rows."""
    found = []
    for build, table, _ in reports.REPORTS.values():
        shape = refresh.SHAPES[table]
        for r in build(cleaned).collect():
            keys = [r[n] for n in shape.names]
            found.append((table, *keys, *[None] * (3 - len(keys)), r[shape.value]))
    return found


@pytest.fixture(scope="module")
def refreshed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refresh"))
    return root, refresh.refresh_reports_after_corrections(spark, sf001, root).collect()


def test_repeated_deliveries_alter_nothing(spark, sf001, refreshed):
    root, _ = refreshed
    again = refresh.refresh_reports_after_corrections(spark, sf001, root).collect()
    assert again and all(r.value_before == r.value_after for r in again)


def test_landed_copies_become_one_row(spark, scratch):
    # Made-up rows for the test: each key comes three times.
    rows = spark.range(60).selectExpr("id % 20 AS resp_id", "id % 20 * 2 AS answer")
    table = refresh.respondent_table(spark, scratch)
    assert sorted(map(tuple, table.replace(rows, copies=True).collect())) == [(i, 2 * i) for i in range(20)]
