"""Store appends, scans and keyed merges; correction feeds and history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from surveyspark.plans import storage
from surveyspark.plans.jobs import with_row_keys
from surveyspark.sources.keyed import KeyedTable, upsert
from surveyspark.sources.store import STORED_DOCS_SCHEMA, conform

from conftest import as_bag, assert_matches_sql


def test_append_twice_doubles_counts(spark, sf0001, scratch):
    cleaned = storage.cleaned_responses(spark, sf0001)
    n = cleaned.count()
    path = f"{scratch}/store"
    a = storage.append_run(cleaned, path)
    b = storage.append_run(cleaned, path)
    stored = spark.read.parquet(path)
    assert a != b and stored.count() == 2 * n
    assert stored.select("doc_id").distinct().count() == 2 * n
    assert stored.where(F.col("run_id") == a).count() == n
    assert "PartitionFilters: [isnotnull(run_id" in stored.where(F.col("run_id") == a)._jdf.queryExecution().toString()


def test_row_keys_are_unique_and_stable(spark):
    # invented extracts
    rows = spark.range(300).select(F.concat(F.lit("landing/"), F.col("id") % 7, F.lit(".csv")).alias("source_path"), (F.col("id") / 7).cast("int").alias("line_no"))
    keys = {(r.source_path, r.line_no): r.row_key for r in with_row_keys(spark, rows).collect()}
    assert len(keys) == len(set(keys.values())) == 300
    assert keys == {(r.source_path, r.line_no): r.row_key for r in with_row_keys(spark, rows.repartition(5)).collect()}
    assert keys["landing/2.csv", 3] == (2 << 32) + 3


def test_failed_append_raises(spark, sf0001, scratch):
    with pytest.raises(Exception):
        storage.append_run(storage.cleaned_responses(spark, sf0001), f"{scratch}/s", fmt="no-such-format")


def test_scan_fills_missing_answers(spark):
    df = spark.createDataFrame([("d1", "run-1", 1)], "doc_id STRING, run_id STRING, DIABETE3 BIGINT")
    row = conform(df, STORED_DOCS_SCHEMA).first()
    assert row.DIABETE3 == 1 and row.SEX is None


def test_scan_and_upsert_match_sql(spark, sf001, scratch):
    assert_matches_sql(storage.scan_store(spark, sf001), sf001, storage.SCAN_STORE_SQL)
    first = storage.store_upsert_cleaned(spark, sf001, f"{scratch}/keyed")
    assert_matches_sql(first, sf001, storage.STORE_UPSERT_CLEANED_SQL)
    again = storage.store_upsert_cleaned(spark, sf001, f"{scratch}/keyed")
    assert as_bag(again.collect()) == as_bag(first.collect())


def test_upsert_replaces_and_inserts(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/kv", "k", buckets=4)
    schema = "k INT, v STRING"
    assert table.version is None
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    merged = table.merge(spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], schema), lambda cur, new: upsert(cur, new, "k"))
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted(map(tuple, table.read(version=1).collect())) == [(1, "a"), (2, "b")]


def test_a_merge_rewrites_only_touched_buckets(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/kv", "k", buckets=8)
    table.replace(spark.range(500).select(F.col("id").alias("k"), F.lit(0).alias("v")))
    one = spark.createDataFrame([(77, 1)], "k BIGINT, v INT")
    table.merge(one, lambda cur, new: upsert(cur, new, "k"))
    assert len(table.changed_buckets(since=1)) == 1
    assert table.read().where("v = 1").count() == 1 and table.read().count() == 500
    table.merge(one.limit(0), lambda cur, new: upsert(cur, new, "k"))
    assert table.version == 2


def test_a_stopped_merge_leaves_the_table(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/kv", "k", buckets=2)
    table.replace(spark.range(10).select(F.col("id").alias("k")))

    def fail(current, new):
        return current.select(F.raise_error(F.lit("stopped")).cast("bigint").alias("k"))

    with pytest.raises(Exception):
        table.merge(spark.range(3).select(F.col("id").alias("k")), fail)
    assert table.version == 1 and table.read().count() == 10
    emptied = table.merge(table.read(), lambda current, new: current.limit(0))
    assert emptied.count() == 0 and table.version == 2


# Respondents and changes below are made up for the test.
T0 = dt.datetime(2024, 1, 1)


def _changes(spark, rows):
    schema = "change_id BIGINT, resp_id BIGINT, op STRING, changed_ts TIMESTAMP_NTZ, v DOUBLE"
    return spark.createDataFrame(rows, schema)


def test_sequence_splits_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window

    from surveyspark.operators.sequencing import sequence_within_key

    # One key holds most rows, so the range sort spreads it over partitions.
    rows = [(1, i, float(i % 97)) for i in range(6000)] + [(k, i, float(i)) for k in range(2, 60) for i in range(7)]
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, v DOUBLE").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sequence_within_key(spark, df, "k", [F.col("t")], lead_cols=["v"])
        a = sorted(tuple(r) for r in got.select("k", "t", "seq", "next_v", "is_last").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.row_number().over(w).alias("seq"), F.lead("v").over(w).alias("next_v"),
                     F.lead("t").over(w).isNull().alias("is_last"))
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_sequence_of_small_keys(spark):
    from surveyspark.operators.sequencing import sequence_within_key

    df = spark.createDataFrame([(k, i, float(i)) for k in range(5) for i in range(4)], "k BIGINT, t BIGINT, v DOUBLE")
    got = sorted(tuple(r) for r in sequence_within_key(spark, df, "k", [F.col("t")], ["v"]).select(
        "k", "t", "seq", "next_v", "is_last").collect())
    assert got == sorted((k, i, i + 1, float(i + 1) if i < 3 else None, i == 3) for k in range(5) for i in range(4))
