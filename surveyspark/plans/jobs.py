"""Whole jobs: the reporting job and the end-to-end run (intake, store,
reports, training)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.learning.features import assemble_features
from surveyspark.plans import reports
from surveyspark.operators.indexing import dense_index
from surveyspark.operators.sql import union_by_name
from surveyspark.plans.intake import bucket, ingest_extracts
from surveyspark.plans.learning import train_on_rows
from surveyspark.sources.store import STORED_DOCS_SCHEMA, conform
from surveyspark.sources.workspace import job_dir


def reports_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written report: name, table and row count."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(reports.REPORTS[name][1]).alias("table"), "rows"
        )
        for name, path in paths.items()
    ]
    return union_by_name(parts)


def survey_reports_job(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the stored cleaned rows and replace all six report tables;
    returns which tables were written and their sizes."""
    out_root = out_root or job_dir(spark, "reports")
    paths = reports.write_all_reports(spark, reports.stored_docs(spark, data_dir), out_root)
    return reports_summary(spark, paths)


def with_row_keys(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Add ``row_key``, a number that no two lines share: the extract's place among
    all, by path, and the line number.  The same extracts give the same keys."""
    numbers = dense_index(spark, rows.select("source_path").distinct(), ["source_path"], "extract_number")
    key = F.shiftleft(F.col("extract_number"), 32) + F.col("line_no")
    return rows.join(numbers, "source_path").withColumn("row_key", key).drop("extract_number")


def survey_end_to_end(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Intake, store, the six reports and classifier training in sequence.

    The run's extracts are cleaned and appended to this run's store; the
    reports cover the earlier stored rows plus this run's; the classifier is
    trained on this run's cleaned rows.
    Returns one summary row.
    """
    root = out_root or job_dir(spark, "end_to_end")
    store_path = os.path.join(root, "store")
    files, lines = bucket(spark, data_dir)
    run_id = ingest_extracts(files, lines, store_path, run_id=f"run-{uuid.uuid4().hex[:12]}")
    fresh = spark.read.parquet(store_path).where(F.col("run_id") == run_id)
    earlier = conform(reports.stored_docs(spark, data_dir), STORED_DOCS_SCHEMA)
    stored = union_by_name([earlier, conform(fresh, STORED_DOCS_SCHEMA)])
    report_paths = reports.write_all_reports(spark, stored, os.path.join(root, "reports"))
    rows = assemble_features(with_row_keys(spark, fresh).select("row_key", *SURVEY_COLUMNS), id_col="row_key").withColumnRenamed(
        "row_key", "resp_id"
    )
    _, result = train_on_rows(spark, rows, os.path.join(root, "training"))
    m = result.first()
    n_ingested = fresh.count()
    return spark.createDataFrame(
        [(run_id, n_ingested, stored.count(), len(report_paths), int(m["n_train"]), int(m["n_test"]),
          float(m["test_accuracy"]), float(m["test_log_loss"]), float(m["balanced_accuracy"]))],
        "run_id STRING, n_ingested BIGINT, n_stored BIGINT, n_reports INT, n_train BIGINT, n_test BIGINT, "
        "test_accuracy DOUBLE, test_log_loss DOUBLE, balanced_accuracy DOUBLE",
    )
