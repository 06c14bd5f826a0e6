"""The six diabetes reports and the other summaries over the stored table.

Each report is a function of the stored rows, so it can run on any scan of the
store.  The ``*_report`` query functions read ``stored_docs`` from a data
folder, replace the report's table and return what was written.

Plan shape: every report is a scan of three or four columns, a partial and a
final aggregate, and at most a window or join over the aggregated rows (a few
dozen), so the only shuffle moves pre-aggregated counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import RISK_FACTOR_COLUMNS, SURVEY_COLUMNS
from surveyspark.functions.rates import percent
from surveyspark.operators.summaries import (
    conditional_rate,
    group_mean,
    order_by_keys,
    share_via_totals,
    share_within_group,
)
from surveyspark.operators.sql import query_view
from surveyspark.sources.store import overwrite_table
from surveyspark.sources.tables import read_table
from surveyspark.sources.workspace import job_dir


def report_bmi(stored: DataFrame) -> DataFrame:
    """Mean _BMI5 by diabetes status and sex."""
    return order_by_keys(group_mean(stored, ["DIABETE3", "SEX"], "_BMI5", "avg_bmi"), ["DIABETE3", "SEX"])


def report_cholesterol(stored: DataFrame) -> DataFrame:
    """Diabetes split within each cholesterol-by-sex stratum."""
    out = share_within_group(stored, ["TOLDHI2", "SEX"], ["DIABETE3"])
    return order_by_keys(out.select("TOLDHI2", "DIABETE3", "SEX", "percentage"), ["TOLDHI2", "DIABETE3", "SEX"])


def report_smoking_drinking(stored: DataFrame) -> DataFrame:
    """Diabetes split within each smoking-by-heavy-drinking stratum."""
    out = share_within_group(stored, ["SMOKE100", "_RFDRHV5"], ["DIABETE3"]).select(
        F.col("SMOKE100").alias("Smoked"),
        F.col("_RFDRHV5").alias("HeavyDrinker"),
        F.col("DIABETE3").alias("DiabetesStatus"),
        "percentage",
    )
    return order_by_keys(out, ["Smoked", "HeavyDrinker", "DiabetesStatus"])


def report_heart_stroke(stored: DataFrame) -> DataFrame:
    """Diabetes count and split within each stroke-by-heart-disease stratum.

    Fine counts joined to stratum totals, so NULL strata drop out while a
    NULL diabetes status stays a group of its own.
    """
    out = share_via_totals(stored, ["CVDSTRK3", "_MICHD"], ["DIABETE3"], "Count", "Percentage").select(
        F.col("CVDSTRK3").alias("StrokeHistory"),
        F.col("_MICHD").alias("CoronaryHeartDisease"),
        F.col("DIABETE3").alias("DiabetesStatus"),
        "Count",
        "Percentage",
    )
    return order_by_keys(out, ["StrokeHistory", "CoronaryHeartDisease", "DiabetesStatus"])


def report_blood_pressure(stored: DataFrame) -> DataFrame:
    """Diabetes split within each blood-pressure-by-sex stratum."""
    out = share_within_group(stored, ["_RFHYPE5", "SEX"], ["DIABETE3"])
    return order_by_keys(out.select("_RFHYPE5", "DIABETE3", "SEX", "percentage"), ["_RFHYPE5", "DIABETE3", "SEX"])


def report_prevalence(stored: DataFrame) -> DataFrame:
    """Diabetes prevalence by general health and age band; NULL when a group
    has no positive row."""
    out = conditional_rate(stored, ["GENHLTH", "_AGEG5YR"], F.col("DIABETE3") == 1, "diabetes_prevalence")
    return order_by_keys(out, ["GENHLTH", "_AGEG5YR"])


# Report name -> (builder, table it replaces, sort keys).
REPORTS = {
    "report_bmi": (report_bmi, "bmi_diabetes", ["DIABETE3", "SEX"]),
    "report_cholesterol": (report_cholesterol, "cholesterol_diabetes", ["TOLDHI2", "DIABETE3", "SEX"]),
    "report_smoking_drinking": (report_smoking_drinking, "smoking_drinking", ["Smoked", "HeavyDrinker", "DiabetesStatus"]),
    "report_heart_stroke": (report_heart_stroke, "heart_stroke", ["StrokeHistory", "CoronaryHeartDisease", "DiabetesStatus"]),
    "report_blood_pressure": (report_blood_pressure, "highbp_diabetes", ["_RFHYPE5", "DIABETE3", "SEX"]),
    "report_prevalence": (report_prevalence, "test", ["GENHLTH", "_AGEG5YR"]),
}


def write_report(spark: SparkSession, name: str, stored: DataFrame, out_root: str) -> DataFrame:
    """Replace the report's table under ``out_root`` and return it, sorted."""
    build, table, keys = REPORTS[name]
    path = os.path.join(out_root, table)
    overwrite_table(build(stored).coalesce(1), path)
    return order_by_keys(spark.read.parquet(path), keys)


def write_all_reports(spark: SparkSession, stored: DataFrame, out_root: str) -> dict[str, str]:
    """Replace all six report tables; returns report name -> table path."""
    paths = {}
    for name, (build, table, _) in REPORTS.items():
        path = os.path.join(out_root, table)
        overwrite_table(build(stored).coalesce(1), path)
        paths[name] = path
    return paths


def stored_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_docs")


def _report_query(name: str):
    def run(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
        return write_report(spark, name, stored_docs(spark, data_dir), out_root or job_dir(spark, "reports"))

    run.__name__ = f"{name}_query"
    run.__doc__ = f"{REPORTS[name][0].__doc__}  Replaces table {REPORTS[name][1]}."
    return run


report_bmi_query = _report_query("report_bmi")
report_cholesterol_query = _report_query("report_cholesterol")
report_smoking_drinking_query = _report_query("report_smoking_drinking")
report_heart_stroke_query = _report_query("report_heart_stroke")
report_blood_pressure_query = _report_query("report_blood_pressure")
report_prevalence_query = _report_query("report_prevalence")


def prevalence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence by (sex, age band), by sex, by age band and overall, in one
    pass: ``cube`` expands each row into its four grouping sets inside the
    partial aggregate, and ``grouping_id`` names the level."""
    df = stored_docs(spark, data_dir)
    gid = F.grouping_id("SEX", "_AGEG5YR")
    out = df.cube("SEX", "_AGEG5YR").agg(
        gid.alias("__gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("DIABETE3") == 1).alias("n_diabetes"),
    )
    level = (
        F.when(F.col("__gid") == 0, "sex_age")
        .when(F.col("__gid") == 1, "sex")
        .when(F.col("__gid") == 2, "age")
        .otherwise("all")
    )
    return out.select(
        level.alias("level"), "SEX", "_AGEG5YR", "n", "n_diabetes",
        percent(F.col("n_diabetes"), F.col("n")).alias("prevalence"),
    )


def high_bp_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each age band with high blood pressure; NULL when none."""
    out = conditional_rate(stored_docs(spark, data_dir), ["_AGEG5YR"], F.col("_RFHYPE5") == 1, "rate")
    return order_by_keys(out, ["_AGEG5YR"])


def income_share_within_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income band distribution within each education level."""
    out = share_within_group(stored_docs(spark, data_dir), ["EDUCA"], ["INCOME2"], count_alias="n")
    return order_by_keys(out.select("EDUCA", "INCOME2", "n", "percentage"), ["EDUCA", "INCOME2"])


def general_health_share_by_sex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each general-health level within sex, through a join of fine
    counts to sex totals; NULL sex drops out."""
    out = share_via_totals(stored_docs(spark, data_dir), ["SEX"], ["GENHLTH"], "Count", "Percentage")
    return order_by_keys(out.select("SEX", "GENHLTH", "Count", "Percentage"), ["SEX", "GENHLTH"])


def bmi_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of _BMI5 per diabetes status
    and sex, from mergeable quantile sketches (rank error about 1/accuracy)."""
    df = stored_docs(spark, data_dir).where(F.col("_BMI5").isNotNull())
    q = F.percentile_approx(F.col("_BMI5").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    out = df.groupBy("DIABETE3", "SEX").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(
        "DIABETE3", "SEX", "n",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def risk_factor_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence with and without each yes/no risk factor.

    One global aggregate of 52 counters, unfolded into one row per factor
    and value; values that never occur are left out.
    """
    df = stored_docs(spark, data_dir)
    diabetic = F.col("DIABETE3") == 1
    aggs = []
    for f in RISK_FACTOR_COLUMNS:
        for v in (0, 1):
            hit = F.col(f"`{f}`") == v
            aggs.append(F.count_if(hit).alias(f"n__{f}__{v}"))
            aggs.append(F.count_if(hit & diabetic).alias(f"d__{f}__{v}"))
    wide = df.agg(*aggs)
    rows = []
    for f in RISK_FACTOR_COLUMNS:
        for v in (0, 1):
            rows.append(F.struct(
                F.lit(f).alias("factor"), F.lit(v).cast("bigint").alias("value"),
                F.col(f"`n__{f}__{v}`").alias("n"),
                percent(F.col(f"`d__{f}__{v}`"), F.col(f"`n__{f}__{v}`")).alias("prevalence"),
            ))
    return wide.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*").where(F.col("n") > 0)


def store_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run: rows, time span, rows with a missing answer and the
    share of positive labels."""
    df = stored_docs(spark, data_dir)
    present = [c for c in SURVEY_COLUMNS if c in df.columns]
    missing = F.lit(False)
    for c in present:
        missing = missing | F.col(f"`{c}`").isNull()
    out = df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("stored_ts").alias("first_ts"),
        F.max("stored_ts").alias("last_ts"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(F.col("DIABETE3") == 1).alias("__pos"),
    )
    return order_by_keys(
        out.select("run_id", "n_rows", "first_ts", "last_ts", "n_missing",
                   percent(F.col("__pos"), F.col("n_rows")).alias("pct_diabetes")),
        ["run_id"],
    )


# Adult BMI categories (WHO cut-offs 18.5, 25 and 30), on _BMI5 = BMI x 100.
BMI_CATEGORIES = (("underweight", None, 1850), ("normal", 1850, 2500), ("overweight", 2500, 3000), ("obese", 3000, None))


def bmi_category_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence by adult BMI category over the stored rows; rows
    without a BMI form the 'unknown' category."""
    df = stored_docs(spark, data_dir)
    bmi = F.col("_BMI5")
    cat = F.when(bmi.isNull(), F.lit("unknown"))
    order = F.when(bmi.isNull(), F.lit(len(BMI_CATEGORIES)))
    for i, (name, lo, hi) in enumerate(BMI_CATEGORIES):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (bmi >= lo)
        if hi is not None:
            cond = cond & (bmi < hi)
        cat = cat.when(cond, F.lit(name))
        order = order.when(cond, F.lit(i))
    out = df.groupBy(cat.alias("bmi_category"), order.alias("__order")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("DIABETE3") == 1).alias("n_diabetes"),
        F.avg(bmi).alias("avg_bmi"),
    )
    return out.orderBy("__order").select(
        "bmi_category", "n", "n_diabetes", percent(F.col("n_diabetes"), F.col("n")).alias("prevalence"), "avg_bmi"
    )


def risk_factor_odds_ratios(spark: SparkSession, data_dir: str, z: float = 1.959963984540054) -> DataFrame:
    """Odds ratio of diabetes for each yes/no risk factor, with a Woolf
    confidence interval (``z`` = 1.96 for 95%), over stored rows whose factor
    and diabetes status are both 0 or 1.  One global aggregate of four cells
    per factor; ratio and interval are NULL when a cell is empty."""
    df = stored_docs(spark, data_dir)
    y = F.col("DIABETE3")
    aggs = []
    for f in RISK_FACTOR_COLUMNS:
        x = F.col(f"`{f}`")
        for name, xv, yv in (("a", 1, 1), ("b", 1, 0), ("c", 0, 1), ("d", 0, 0)):
            aggs.append(F.count_if((x == xv) & (y == yv)).alias(f"{name}__{f}"))
    wide = df.agg(*aggs)
    rows = []
    for f in RISK_FACTOR_COLUMNS:
        a, b, c, d = (F.col(f"`{n}__{f}`") for n in "abcd")
        ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
        log_or = F.log(a.cast("double")) + F.log(d.cast("double")) - F.log(b.cast("double")) - F.log(c.cast("double"))
        se = F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d)
        rows.append(F.struct(
            F.lit(f).alias("factor"), (a + b + c + d).alias("n"),
            a.alias("exposed_diabetic"), b.alias("exposed_other"), c.alias("unexposed_diabetic"), d.alias("unexposed_other"),
            F.when(ok, F.exp(log_or)).alias("odds_ratio"),
            F.when(ok, F.exp(log_or - F.lit(z) * se)).alias("ci_low"),
            F.when(ok, F.exp(log_or + F.lit(z) * se)).alias("ci_high"),
        ))
    return wide.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


# Runs on any SQL engine that holds the stored rows as ``stored_docs``.
PREVALENCE_BY_INCOME_AND_COVERAGE_SQL = """
SELECT INCOME2 AS income_band, HLTHPLN1 AS has_health_plan, count(*) AS n,
  avg(CASE WHEN DIABETE3 = 1 THEN 100E0 ELSE 0E0 END) AS prevalence
FROM stored_docs
WHERE INCOME2 BETWEEN 1 AND 8 AND HLTHPLN1 IN (0, 1) AND DIABETE3 IS NOT NULL
GROUP BY INCOME2, HLTHPLN1
"""


def prevalence_by_income_and_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence per income band, with and without a health plan; a
    report kept as SQL text and run over a view of the stored rows."""
    return query_view(spark, stored_docs(spark, data_dir), "stored_docs", PREVALENCE_BY_INCOME_AND_COVERAGE_SQL)


# Care skipped over cost, with and without diabetes, by education.
SKIPPED_CARE_SQL = """
WITH grouped AS (
  SELECT EDUCA,
    count(CASE WHEN DIABETE3 = 1 THEN 1 END) AS n_diabetes,
    count(CASE WHEN DIABETE3 = 0 THEN 1 END) AS n_other,
    count(CASE WHEN DIABETE3 = 1 AND MEDCOST = 1 THEN 1 END) * 1E0 AS diabetes_skipped,
    count(CASE WHEN DIABETE3 = 0 AND MEDCOST = 1 THEN 1 END) * 1E0 AS other_skipped
  FROM stored_docs GROUP BY EDUCA
), rates AS (
  SELECT EDUCA, n_diabetes, n_other,
    diabetes_skipped / nullif(n_diabetes, 0) * 100 AS skipped_diabetes,
    other_skipped / nullif(n_other, 0) * 100 AS skipped_other
  FROM grouped
)
SELECT *, skipped_diabetes - skipped_other AS gap FROM rates ORDER BY EDUCA NULLS FIRST
"""


def sql_view(spark: SparkSession, data_dir: str, name: str = "stored_docs", sql: str = SKIPPED_CARE_SQL) -> DataFrame:
    """Run a report that the user keeps as SQL text over the stored rows, which it
    reads under ``name``.  The default text compares care skipped over cost with and
    without diabetes, per education level."""
    return query_view(spark, stored_docs(spark, data_dir), name, sql)


def respondent_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run and yes/no risk flag: rows with the flag 0 or 1 and the
    share with 1, to spot extracts whose coding changed between runs.
    One unpivot and a partial aggregate; rows with other codes or NULL are
    left out for that flag."""
    df = stored_docs(spark, data_dir).select("run_id", *RISK_FACTOR_COLUMNS)
    long = df.unpivot(["run_id"], list(RISK_FACTOR_COLUMNS), "factor", "value").where(F.col("value").isin(0, 1))
    out = long.groupBy("run_id", "factor").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") == 1).alias("n_yes")
    )
    return order_by_keys(
        out.select("run_id", "factor", "n", percent(F.col("n_yes"), F.col("n")).alias("pct_yes")), ["run_id", "factor"]
    )
