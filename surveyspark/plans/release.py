"""Publishing cleaned answers without making people easy to recognise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.plans.cleaning import cleaned_responses
from surveyspark.plans.cleaning_sql import ANSWERS, CLEANED_RESPONSES_CTE
from surveyspark.sources.store import overwrite_table
from surveyspark.sources.workspace import job_dir

TRAITS = ("SEX", "_AGEG5YR")


def suppressed(respondents: DataFrame, k: int, place: str = "state_code", traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """Add ``released`` and hide ``place`` where fewer than ``k`` respondents are alike.

    Respondents are alike if they share place and traits.  In smaller groups the place
    becomes NULL; those who are still fewer than ``k`` by their traits alone are not
    released.  Decisions are made on group sizes, so a group of any size costs one row.
    """
    sizes = respondents.groupBy(place, *traits).agg(F.count(F.lit(1)).alias("alike"))
    hidden = F.col("alike") < k
    left = F.sum(F.when(hidden, F.col("alike"))).over(Window.partitionBy(*traits))
    groups = sizes.select(F.struct(place, *traits).alias("group"), hidden.alias("hidden"), (~hidden | (left >= k)).alias("released"))
    joined = respondents.withColumn("group", F.struct(place, *traits)).join(groups, "group")
    return joined.withColumn(place, F.when(~F.col("hidden"), F.col(place))).drop("group", "hidden")


def release_public_survey(spark: SparkSession, data_dir: str, k: int = 5, out_root: str | None = None) -> DataFrame:
    """Write the cleaned answers of respondents whom at least ``k - 1`` others resemble
    to a public table, without their id, and all others to a table of their own.
    Returns the public table."""
    root = out_root or job_dir(spark, "public_survey")
    cleaned = cleaned_responses(spark, data_dir, ("resp_id", "state_code")).dropDuplicates(["resp_id"])
    decided = suppressed(cleaned, k)
    public = os.path.join(root, "public")
    overwrite_table(decided.where("released").select("state_code", *SURVEY_COLUMNS), public)
    overwrite_table(cleaned.join(decided.where("not released").select("resp_id"), "resp_id", "left_semi"), os.path.join(root, "withheld"))
    return spark.read.parquet(public)


# SQL of the public table for groups of at least five.
RELEASE_PUBLIC_SURVEY_SQL = f"""
WITH {CLEANED_RESPONSES_CTE}, placed AS (SELECT DISTINCT resp_id, state_code, {ANSWERS} FROM cleaned), once AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY state_code, SEX, _AGEG5YR) >= 5 THEN state_code END AS state_code) FROM placed
)
SELECT state_code, {ANSWERS} FROM once
QUALIFY state_code IS NOT NULL OR count(*) OVER (PARTITION BY state_code, SEX, _AGEG5YR) >= 5
"""
