"""Keeping the six diabetes reports current while corrections arrive.

Every figure of the reports follows from counts and sums per key combination.  These
totals are kept beside the respondent table, each marked with the table's version.
After a merge only respondents whose row has changed are read: their old answers are
subtracted from the totals and their new ones added.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.functions.rates import percent
from surveyspark.operators.cleaning import clean
from surveyspark.operators.summaries import order_by_keys
from surveyspark.plans.cleaning import responses
from surveyspark.plans.corrections import present, record_changes, respondent_table, unchanged, with_changes
from surveyspark.sources.keyed import KeyedTable
from surveyspark.sources.store import overwrite_table
from surveyspark.sources.workspace import job_dir

KEYS = ("key_1", "key_2", "key_3")


@dataclass(frozen=True)
class Shape:
    """How a report follows from totals: its answer columns in order, the places of
    those that form a stratum (if it gives shares), the column that is summed up, and
    the names in its table."""

    answers: tuple[str, ...]
    names: tuple[str, ...]
    value: str
    strata: tuple[int, ...] = ()
    mean_of: str | None = None
    count: str | None = None


SHAPES = {
    "bmi_diabetes": Shape(("DIABETE3", "SEX"), ("DIABETE3", "SEX"), "avg_bmi", mean_of="_BMI5"),
    "cholesterol_diabetes": Shape(("TOLDHI2", "DIABETE3", "SEX"), ("TOLDHI2", "DIABETE3", "SEX"), "percentage", (0, 2)),
    "smoking_drinking": Shape(("SMOKE100", "_RFDRHV5", "DIABETE3"), ("Smoked", "HeavyDrinker", "DiabetesStatus"), "percentage", (0, 1)),
    "heart_stroke": Shape(("CVDSTRK3", "_MICHD", "DIABETE3"), ("StrokeHistory", "CoronaryHeartDisease", "DiabetesStatus"), "Percentage", (0, 1), count="Count"),
    "highbp_diabetes": Shape(("_RFHYPE5", "DIABETE3", "SEX"), ("_RFHYPE5", "DIABETE3", "SEX"), "percentage", (0, 2)),
    "test": Shape(("GENHLTH", "_AGEG5YR"), ("GENHLTH", "_AGEG5YR"), "diabetes_prevalence"),
}


def report_totals(cleaned: DataFrame, sign: str | None = None) -> DataFrame:
    """Rows and sums of every key combination of every report, in one pass.

    With ``sign``, a column of 1 and -1, rows are added or subtracted."""
    weight = F.col(sign) if sign else F.lit(1)
    cells = []
    for report, shape in SHAPES.items():
        amount = F.col(shape.mean_of) if shape.mean_of else (F.col("DIABETE3") == 1).cast("double")
        keys = [F.col(a).cast("double") for a in shape.answers] + [F.lit(None).cast("double")] * (3 - len(shape.answers))
        cells.append(F.struct(F.lit(report).alias("report"), *[k.alias(n) for k, n in zip(keys, KEYS)], weight.alias("n"), (amount * weight).alias("amount")))
    return add_totals(cleaned.select(F.inline(F.array(*cells))))


def add_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("report", *KEYS).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))


def report_values(totals: DataFrame) -> DataFrame:
    """Each report's mean or percentage per key combination, with its count."""
    shares = [r for r, s in SHAPES.items() if s.strata]
    second = [r for r, s in SHAPES.items() if s.strata == (0, 1)]
    stratum = Window.partitionBy("report", "key_1", F.when(F.col("report").isin(second), F.col("key_2")).otherwise(F.col("key_3")))
    share = percent(F.col("n"), F.sum("n").over(stratum))
    value = (
        F.when(F.col("report") == "bmi_diabetes", F.col("amount") / F.col("n"))
        .when(F.col("report").isin(shares), share)
        .when(F.col("amount") > 0, percent(F.col("amount"), F.col("n")))
    )
    return totals.select("report", *KEYS, "n", value.alias("value"))


def write_reports(values: DataFrame, out_root: str) -> None:
    """Replace the six report tables."""
    for report, shape in SHAPES.items():
        columns = [F.col(k).alias(n) for k, n in zip(KEYS, shape.names)]
        count = [F.col("n").alias(shape.count)] if shape.count else []
        table = values.where(F.col("report") == report).select(*columns, *count, F.col("value").alias(shape.value))
        overwrite_table(order_by_keys(table.coalesce(1), shape.names), os.path.join(out_root, report))


def changed_respondents(table: KeyedTable, since: int, until: int) -> DataFrame:
    """Old rows (``sign`` -1) and new rows (1) of respondents changed in between.

    A merge marks each row that it changes, so only marked rows are compared.  Rows
    without a respondent match none and count as changed."""
    buckets = table.changed_buckets(since, until)
    old, new = table.read(since, buckets), table.read(until, buckets)
    known = old.where("last_change_id is not null").select("resp_id", "last_change_id")
    come = new.where("last_change_id is not null or resp_id is null").join(known, ["resp_id", "last_change_id"], "left_anti")
    keys = come.select(F.col("resp_id").alias("changed_id"))
    gone = old.join(keys, F.col("resp_id").eqNullSafe(F.col("changed_id")), "left_semi")
    return gone.withColumn("sign", F.lit(-1)).unionByName(come.withColumn("sign", F.lit(1)))


def current_totals(table: KeyedTable, totals_path: str) -> DataFrame:
    """Totals of the table's newest version, brought up to date from the newest kept.

    A stop between a merge and this step only means more changes to catch up with."""
    spark, now = table.spark, table.version
    try:
        kept = spark.read.parquet(totals_path)
        last = kept.agg(F.max("version")).first()[0]
    except AnalysisException:
        last = None
    if last != now:
        if last is None:
            totals = report_totals(clean(present(table.read())))
        else:
            changed = changed_respondents(table, last, now).where(~F.col("deleted"))
            difference = report_totals(clean(changed, carry=["sign"]), "sign")
            totals = add_totals(kept.where(F.col("version") == last).drop("version").unionByName(difference)).where("n > 0")
        totals.withColumn("version", F.lit(now)).coalesce(1).write.mode("append").partitionBy("version").parquet(totals_path)
    return spark.read.parquet(totals_path).where(F.col("version") == now).drop("version")


def refresh_reports(spark: SparkSession, landed: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Merge changes into the respondent table under ``root``, replace the six report
    tables there and return every figure before and after.

    A table that does not exist yet starts from ``landed`` rows.  One row per report
    and key combination found on either side: ``report`` (its table), ``key_1`` to
    ``key_3``, ``value_before`` and ``value_after``."""
    table, totals_path = respondent_table(spark, os.path.join(root, "respondents")), os.path.join(root, "report_totals")
    if table.version is None:
        table.replace(unchanged(landed), copies=True)
    before = report_values(current_totals(table, totals_path)).select("report", *KEYS, F.col("value").alias("value_before"), F.lit(None).cast("double").alias("value_after"))
    table.merge(changes, with_changes)
    values = report_values(current_totals(table, totals_path))
    write_reports(values, os.path.join(root, "reports"))
    after = values.select("report", *KEYS, F.lit(None).cast("double").alias("value_before"), F.col("value").alias("value_after"))
    # a combination has one row on each side, so the highest value is the only one
    both = before.unionByName(after).groupBy("report", *KEYS)
    return both.agg(F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"))


def refresh_reports_after_corrections(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the correction feed, bring the six reports up to date and show every
    figure before and after."""
    return refresh_reports(spark, responses(spark, data_dir), record_changes(spark, data_dir), out_root or job_dir(spark, "refreshed_reports"))
