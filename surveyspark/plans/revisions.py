"""How published figures moved as late rows and corrections arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.codebook import LABEL_COLUMN, SURVEY_CODEBOOK
from surveyspark.functions.codes import keep_condition, recode_rule
from surveyspark.operators.changes import clean_feed
from surveyspark.plans.cleaning import responses
from surveyspark.plans.cleaning_sql import ANSWERS, CLEANED_RESPONSES_CTE
from surveyspark.plans.corrections import record_changes


def _month(ts: str) -> Column:
    return F.trunc(F.col(ts).cast("date"), "month").alias("month")


def respondent_months(landed: DataFrame, changes: DataFrame) -> DataFrame:
    """What counted for each respondent from each month on in which something
    about it arrived: ``survey_year``, ``n`` (1 if cleaning keeps the row) and
    ``n_diabetes``.

    The landed row is the earliest version, whenever it arrives; of the changes
    that have arrived, the last by (changed_ts, change_id) decides.  Versions of
    one month are reduced to the deciding one before the shuffle, so a respondent
    changed very often has one row a month."""
    kept = F.coalesce(keep_condition(SURVEY_CODEBOOK), F.lit(False))
    diabetes = kept & (recode_rule(SURVEY_CODEBOOK.rule(LABEL_COLUMN)) == 1)

    def versions(rows: DataFrame, arrived: str, changed: Column, change: Column, there: Column) -> DataFrame:
        return rows.where(F.col(arrived).isNotNull()).select("resp_id", _month(arrived), F.struct(
            changed.alias("changed_ts"), change.alias("change_id"), "survey_year",
            (there & kept).cast("long").alias("n"), (there & diabetes).cast("long").alias("n_diabetes")).alias("version"))

    first = versions(landed, "loaded_ts", F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint"), F.lit(True))
    later = versions(clean_feed(changes), "received_ts", F.col("changed_ts"), F.col("change_id"), F.col("op") != "delete")
    so_far = Window.partitionBy("resp_id").orderBy("month")
    monthly = first.unionByName(later).groupBy("resp_id", "month").agg(F.max("version").alias("version"))
    return monthly.select("resp_id", "month", F.max("version").over(so_far).alias("now")).select("resp_id", "month", "now.survey_year", "now.n", "now.n_diabetes")


def prevalence_revisions(landed: DataFrame, changes: DataFrame) -> DataFrame:
    """Diabetes prevalence per month of publication and survey year.

    Each respondent adds its difference to the month before, so no month is
    computed anew from all rows; the differences are summed up over a table of one
    row per month and year.  Rows and changes that have no time of arrival never
    arrive.  A NULL survey year is a year of its own."""
    states = respondent_months(landed, changes)
    in_turn = Window.partitionBy("resp_id").orderBy("month")
    now = F.struct("survey_year", "n", "n_diabetes")
    moved = states.select("month", now.alias("now"), F.lag(now).over(in_turn).alias("old"))
    back = F.struct(F.col("old.survey_year").alias("survey_year"), (-F.col("old.n")).alias("n"), (-F.col("old.n_diabetes")).alias("n_diabetes"))
    steps = (
        moved.where("old is null or not now <=> old")
        .select("month", F.inline(F.filter(F.array("now", F.when(F.col("old").isNotNull(), back)), lambda s: s.isNotNull())))
        .groupBy("survey_year", "month").agg(F.sum("n").alias("n"), F.sum("n_diabetes").alias("n_diabetes"))
    )
    # one row a month from here on
    arrivals = landed.select(_month("loaded_ts")).union(changes.select(_month("received_ts"))).where("month is not null").distinct()
    months = arrivals.select("month", F.lag("month").over(Window.orderBy("month")).alias("month_before"), F.max("month").over(Window.partitionBy()).alias("last"))
    by_year = Window.partitionBy("survey_year").orderBy("month")
    sums = steps.join(months.select("month", "last"), "month").select(
        "survey_year", "month", F.sum("n").over(by_year).alias("n"), F.sum("n_diabetes").over(by_year).alias("n_diabetes"),
        F.coalesce(F.add_months(F.lead("month").over(by_year), -1), "last").alias("until"))
    published = (
        sums.where("n > 0")
        .select("survey_year", "n", "n_diabetes", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"))
        .join(months.select("month", "month_before"), "month")
        .withColumn("prevalence", F.col("n_diabetes") / F.col("n") * 100)
    )
    previous = F.when(F.lag("month").over(by_year) == F.col("month_before"), F.lag("prevalence").over(by_year))
    return published.select("month", "survey_year", "n", "n_diabetes", "prevalence", (F.col("prevalence") - previous).alias("revision"))


def published_prevalence_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diabetes prevalence that each month's report would have given per survey
    year, from what had arrived by the month's end, and its change since the last."""
    return prevalence_revisions(responses(spark, data_dir), record_changes(spark, data_dir))


# SQL of the same report, rebuilding the respondent table for each month.
PUBLISHED_PREVALENCE_REVISIONS_SQL = f"""
WITH months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS month_before FROM (
    SELECT date_trunc('month', loaded_ts)::DATE AS month FROM responses WHERE loaded_ts IS NOT NULL
    UNION SELECT date_trunc('month', received_ts)::DATE FROM record_changes WHERE received_ts IS NOT NULL)
),
versions AS (
  SELECT DISTINCT resp_id, survey_year, loaded_ts AS arrived, NULL::TIMESTAMP AS changed_ts, NULL::BIGINT AS change_id, 'insert' AS op, {ANSWERS} FROM responses
  UNION ALL
  SELECT DISTINCT resp_id, survey_year, received_ts, changed_ts, change_id, lower(trim(op)), {ANSWERS} FROM record_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
),
latest AS (
  SELECT * FROM months JOIN versions ON arrived < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, resp_id ORDER BY changed_ts DESC NULLS LAST, change_id DESC NULLS LAST) = 1
),
there AS (SELECT * FROM latest WHERE op <> 'delete'),
{CLEANED_RESPONSES_CTE.replace("FROM responses", "FROM there").replace("state_code, final_weight, source_file", "month, month_before")},
figures AS (
  SELECT month, any_value(month_before) AS month_before, survey_year, count(*) AS n, count(*) FILTER (WHERE DIABETE3 = 1) AS n_diabetes
  FROM cleaned GROUP BY month, survey_year
)
SELECT f.month, f.survey_year, f.n, f.n_diabetes, f.n_diabetes / f.n * 100 AS prevalence,
  f.n_diabetes / f.n * 100 - p.n_diabetes / p.n * 100 AS revision
FROM figures f LEFT JOIN figures p ON p.month = f.month_before AND p.survey_year IS NOT DISTINCT FROM f.survey_year
"""
