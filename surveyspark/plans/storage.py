"""Store queries: append a run of cleaned rows, scan the store with its
declared schema, and merge cleaned respondents into a store keyed by
respondent."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.plans.cleaning import cleaned_responses
from surveyspark.plans.cleaning_sql import ANSWERS, CLEANED_RESPONSES_CTE
from surveyspark.plans.reports import stored_docs
from surveyspark.sources.keyed import KeyedTable, upsert
from surveyspark.sources.store import STORED_DOCS_SCHEMA, append_table, conform, document_ids
from surveyspark.sources.workspace import job_dir


def append_run(cleaned: DataFrame, store_path: str, run_id: str | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None, partition_by: Sequence[str] = ("run_id",)) -> str:
    """Append every cleaned row, repeats included, under a new run id and a
    fresh document id per row.  A failed write raises.  Returns the run id.

    Each run has its own partition, so reading one run leaves the others alone;
    pass an empty ``partition_by`` for connectors without partitions."""
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    stamped = cleaned.select(
        document_ids(run_id).alias("doc_id"), F.lit(run_id).alias("run_id"),
        F.localtimestamp().alias("stored_ts"), *[F.col(f"`{c}`") for c in cleaned.columns],
    )
    append_table(stamped, store_path, fmt, options, partition_by)
    return run_id


def append_cleaned_to_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Append this run's cleaned rows to the store; returns the appended rows."""
    store_path = store_path or job_dir(spark, "store")
    run_id = append_run(cleaned_responses(spark, data_dir), store_path)
    appended = spark.read.parquet(store_path).where(F.col("run_id") == run_id)
    return appended.select("doc_id", "run_id", "resp_id", *SURVEY_COLUMNS)


SCAN_SCHEMA = T.StructType([f for f in STORED_DOCS_SCHEMA.fields if f.name != "stored_ts"])


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store, re-run copies included, typed by the declared schema;
    answers an older document layout lacks come back NULL."""
    return conform(stored_docs(spark, data_dir), SCAN_SCHEMA)


def store_upsert_cleaned(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge cleaned respondents into a store keyed by resp_id: new
    respondents are inserted, stored ones replaced.  Returns the store after
    the merge; merging the same input again leaves it unchanged."""
    store = KeyedTable(spark, store_root or job_dir(spark, "keyed_store"), "resp_id")
    updates = cleaned_responses(spark, data_dir)
    if store.version is None:
        return store.replace(updates.dropDuplicates(["resp_id"]))
    return store.merge(updates, lambda current, new: upsert(current, new, "resp_id"))


def answers_key(names: Sequence[str] = SURVEY_COLUMNS) -> Column:
    """All answers of a row as one text, equal for equal answers, NULLs included."""
    return F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("-")) for c in names])


def without_rerun_copies(stored: DataFrame) -> DataFrame:
    """Stored rows without those that another run holds too.

    Rows are copies if all answers are equal.  Of each set of copies the rows of one
    run stay, all of them: the run with most of them, on a tie the first by id.  Only
    the pairs of answers and run that lose are looked up, so a combination of answers
    with very many rows is counted before it is shuffled."""
    keyed = stored.withColumn("answers", answers_key())
    runs = keyed.groupBy("answers", "run_id").agg(F.count(F.lit(1)).alias("n"))
    winners = runs.groupBy("answers").agg(F.min(F.struct(-F.col("n"), "run_id")).getField("run_id").alias("kept"))
    losers = runs.join(winners, "answers").where("run_id != kept").select("answers", "run_id")
    return keyed.join(losers, ["answers", "run_id"], "left_anti").select(*stored.columns)


def drop_rerun_copies(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rid the store of rows that re-runs appended again; returns it afterwards.

    The first call fills the store under ``store_root`` from the stored rows; later
    ones clean that store itself.  It is replaced in one step, so a stop half-way
    leaves it as it was."""
    store = KeyedTable(spark, store_root or job_dir(spark, "store_without_copies"), "doc_id")
    rows = stored_docs(spark, data_dir) if store.version is None else store.read()
    return store.replace(without_rerun_copies(rows))


# SQL of the store without copies: answers are equal, NULLs included, by their partition.
DROP_RERUN_COPIES_SQL = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(SURVEY_COLUMNS)}, run_id) AS n FROM stored_docs)
SELECT doc_id, run_id, stored_ts, {', '.join(SURVEY_COLUMNS)} FROM counted
QUALIFY run_id = first_value(run_id) OVER (PARTITION BY {', '.join(SURVEY_COLUMNS)} ORDER BY n DESC, run_id)
"""

# SQL of what the scan and the keyed merge return, for independent checks.
SCAN_STORE_SQL = "SELECT doc_id, run_id, " + ", ".join(f"{c}::INTEGER AS {c}" for c in SURVEY_COLUMNS) + " FROM stored_docs"

STORE_UPSERT_CLEANED_SQL = f"WITH {CLEANED_RESPONSES_CTE} SELECT DISTINCT resp_id, {ANSWERS} FROM cleaned"
