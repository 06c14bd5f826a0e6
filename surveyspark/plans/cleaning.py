"""Queries over landed respondent rows: projection, completeness, recoding,
sentinel filtering, the whole codebook, rejects, de-duplication and value
profiles.

Each query takes ``(spark, data_dir)`` and reads ``responses`` from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import STRICT_CODEBOOK, SURVEY_CODEBOOK, SURVEY_COLUMNS, Codebook
from surveyspark.functions.codes import complete_condition, is_invalid_code, keep_condition, recode_values
from surveyspark.operators import cleaning as ops
from surveyspark.operators.summaries import stack_rows
from surveyspark.sources.store import overwrite_table
from surveyspark.sources.tables import read_table
from surveyspark.sources.workspace import job_dir


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def cleaned_responses(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ("resp_id",),
                      codebook: Codebook = SURVEY_CODEBOOK) -> DataFrame:
    """The codebook applied to ``responses``, keeping ``carry`` columns."""
    return ops.clean(responses(spark, data_dir), codebook, carry)


def sentinel_codes(codebook: Codebook = SURVEY_CODEBOOK) -> dict[str, tuple[float, ...]]:
    """Drop codes mapped back to raw columns: every rule with drop codes
    except those whose unlisted values borrow another column."""
    return {r.column: r.drop for r in codebook.rules if r.drop and not r.fallback}


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """resp_id and the 25 cleaned answers of every row the codebook keeps."""
    return cleaned_responses(spark, data_dir)


def project_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 answer columns by name, in survey order; fails naming a missing one."""
    return ops.project_columns(responses(spark, data_dir), SURVEY_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all 25 answers present (non-NULL, non-NaN), all columns kept."""
    return ops.drop_incomplete(responses(spark, data_dir), SURVEY_COLUMNS)


def recode_survey_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, each answer recoded from its raw value; nothing dropped."""
    return ops.recode_columns(responses(spark, data_dir), SURVEY_CODEBOOK, ("resp_id",))


def recode_bmi_flag_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overweight flag beside its raw inputs, showing the fallback."""
    rule = SURVEY_CODEBOOK.rule("_RFBMI5")
    return responses(spark, data_dir).select(
        "resp_id", "_RFBMI5", "_RFHYPE5", recode_values(rule.column, rule.recode, rule.fallback).alias("bmi_flag")
    )


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a refusal or unknown code in any filtered answer."""
    return ops.drop_sentinels(responses(spark, data_dir), sentinel_codes())


def clean_survey_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected codebook: unknown overweight codes and non-integral
    answers remove the row; answers come out as INT."""
    return cleaned_responses(spark, data_dir, codebook=STRICT_CODEBOOK)


def quarantine_dirty_responses(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows that cleaning rejects, with reason and raw value, written to a
    quarantine table and read back from it."""
    out_path = out_path or job_dir(spark, "quarantine_responses")
    overwrite_table(ops.rejected(responses(spark, data_dir), SURVEY_CODEBOOK, ("resp_id",)), out_path)
    return spark.read.parquet(out_path)


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per resp_id.  Copies are identical, so any copy is kept;
    ``dropDuplicates`` aggregates map-side, so a respondent landed many
    times collapses before the shuffle."""
    return responses(spark, data_dir).dropDuplicates(["resp_id"])


def code_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answer column: rows, NULLs and values that cannot be codes.

    One global aggregate of 75 counters, unfolded into 25 rows; the input is
    read once and never expanded.
    """
    df = responses(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in SURVEY_COLUMNS:
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(col.isNotNull() & is_invalid_code(col)).alias(f"bad__{c}"))
    wide = df.agg(*aggs)
    entries = [(c, [F.col("__rows"), F.col(f"`null__{c}`"), F.col(f"`bad__{c}`")]) for c in SURVEY_COLUMNS]
    return stack_rows(wide, "column_name", entries, ["n_rows", "n_null", "n_invalid"])


def code_frequency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per (answer column, raw value); NULL and NaN are values too.

    Unpivot and group: the partial aggregate runs in the same stage as the
    unpivot, so only distinct (column, value) pairs are shuffled.
    """
    df = ops.project_columns(responses(spark, data_dir), SURVEY_COLUMNS)
    long = df.unpivot([], list(SURVEY_COLUMNS), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _with_late_rows(landed: DataFrame) -> DataFrame:
    """Add ``late``: the rows of a (file, landing time) that came more than a
    year after the file's first."""
    firsts = landed.groupBy("source_file").agg(F.min("loaded_ts").alias("first"))
    late = F.coalesce(F.col("loaded_ts") > F.col("first") + F.expr("INTERVAL 365 DAYS"), F.lit(False))
    return landed.join(firsts, "source_file").withColumn("late", F.when(late, F.col("rows")).otherwise(0))


def load_accounting_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct respondents, complete rows, rows the
    codebook keeps and rows landed more than a year after the file's first.

    Rows are counted per file and landing time first, so only counts are
    joined to the file's first landing time, and a file holding most rows
    collapses before any shuffle.
    """
    df = responses(spark, data_dir)
    landed = df.groupBy("source_file", "loaded_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complete_condition(SURVEY_COLUMNS)).alias("complete"),
        F.count_if(keep_condition(SURVEY_CODEBOOK)).alias("clean"),
    )
    per_file = _with_late_rows(landed).groupBy("source_file").agg(
        F.sum("rows").alias("n_rows"), F.sum("complete").alias("n_complete"), F.sum("clean").alias("n_clean"), F.sum("late").alias("n_late")
    )
    distinct = df.select("source_file", "resp_id").distinct().groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_respondents")
    )
    return per_file.join(distinct, "source_file").select(
        "source_file", "n_rows", "n_respondents", "n_complete", "n_clean", "n_late"
    )


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file and calendar month of landing: rows landed, and rows
    landed more than 365 days after the file's first row."""
    landed = responses(spark, data_dir).groupBy("source_file", "loaded_ts").agg(F.count(F.lit(1)).alias("rows"))
    month = F.date_trunc("month", F.col("loaded_ts")).cast("timestamp_ntz")
    out = _with_late_rows(landed).groupBy("source_file", month.alias("landing_month")).agg(
        F.sum("rows").alias("n_rows"), F.sum("late").alias("n_late")
    )
    return out.orderBy("source_file", "landing_month")
