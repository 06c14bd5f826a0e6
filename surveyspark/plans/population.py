"""Summaries of cleaned respondents by state, year and sex.

All aggregate before they join: the cleaned rows collapse to one row per
state (or year and sex) in a partial aggregate, and only that small result
meets the 54-row state table, which is broadcast because its size is
fixed.  A state holding a large share of all rows therefore never lands in a
single join or window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.functions.rates import percent
from surveyspark.operators.summaries import order_by_keys, rate_with_counts
from surveyspark.plans.cleaning import cleaned_responses, responses
from surveyspark.sources.tables import read_table

WEIGHT_SUM_TYPE = "decimal(38,12)"


def diabetic():
    """Rows whose cleaned diabetes status is positive."""
    return F.col("DIABETE3") == 1


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "states")


def state_counts(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(diabetic()).alias("n_diabetes")
    )


def prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence per state with name and region; codes absent from the
    state table are left out by the inner join."""
    counts = state_counts(cleaned_responses(spark, data_dir, ("state_code",)))
    ref = F.broadcast(states(spark, data_dir).select("state_code", "state_name", "region"))
    return counts.join(ref, "state_code").select(
        "state_code", "state_name", "region", "n", "n_diabetes",
        percent(F.col("n_diabetes"), F.col("n")).alias("prevalence"),
    )


def top_states_by_prevalence(spark: SparkSession, data_dir: str, k: int = 10, min_n: int = 30) -> DataFrame:
    """The ``k`` states with the highest prevalence among those with at
    least ``min_n`` cleaned rows; ties go to the smaller state code."""
    ranked = (
        prevalence_by_state(spark, data_dir)
        .where(F.col("n") >= min_n)
        .orderBy(F.col("prevalence").desc(), F.col("state_code").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("prevalence").desc(), F.col("state_code").asc())
    return ranked.select("state_code", "state_name", "n", "prevalence", F.row_number().over(w).cast("int").alias("rank"))


def weighted_prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted prevalence per state over one row per respondent with
    a known weight."""
    cleaned = cleaned_responses(spark, data_dir, ("resp_id", "state_code", "final_weight"))
    one_each = cleaned.where(F.col("final_weight").isNotNull()).dropDuplicates(["resp_id"])
    # Weights are summed as DECIMAL: the totals are then the same whatever
    # the partitioning and order of rows, unlike floating-point sums.
    w = F.col("final_weight").cast(WEIGHT_SUM_TYPE)
    agg = one_each.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("__w"),
        F.sum(F.when(diabetic(), w).otherwise(F.lit(0).cast(WEIGHT_SUM_TYPE))).alias("__w1"),
    )
    total = F.col("__w").cast("double")
    return agg.select("state_code", "n", total.alias("weight_total"),
                      (F.col("__w1").cast("double") / total * F.lit(100.0)).alias("weighted_prevalence"))


def prevalence_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence per survey year and recoded sex."""
    cleaned = cleaned_responses(spark, data_dir, ("survey_year",))
    agg = cleaned.groupBy("survey_year", "SEX").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(diabetic()).alias("n_diabetes")
    )
    out = agg.withColumn("prevalence", percent(F.col("n_diabetes"), F.col("n")))
    return order_by_keys(out, ["survey_year", "SEX"])


def mean_bmi_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean _BMI5 per observed state code, codes missing from the state table
    included."""
    cleaned = cleaned_responses(spark, data_dir, ("state_code",))
    return cleaned.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"), F.avg("_BMI5").alias("avg_bmi"))


def respondent_counts_by_year_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows and distinct respondents per survey year and state."""
    return responses(spark, data_dir).groupBy("survey_year", "state_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("resp_id").alias("n_respondents")
    )


def distinct_respondents_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct respondents per state and year from mergeable
    HyperLogLog++ sketches: no per-id shuffle, memory fixed by ``rsd``."""
    return responses(spark, data_dir).groupBy("state_code", "survey_year").agg(
        F.approx_count_distinct("resp_id", rsd).alias("approx_respondents")
    )


def prevalence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence per region over cleaned respondents, one row per
    respondent: plain, and weighted by final_weight over rows with a weight.
    States are summed first and only the per-state rows meet the state table."""
    cleaned = cleaned_responses(spark, data_dir, ("resp_id", "state_code", "final_weight")).dropDuplicates(["resp_id"])
    w = F.col("final_weight").cast(WEIGHT_SUM_TYPE)
    per_state = cleaned.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(diabetic()).alias("n_diabetes"),
        F.sum(w).alias("w"),
        F.sum(F.when(diabetic(), w)).alias("w1"),
    )
    ref = F.broadcast(states(spark, data_dir).select("state_code", "region"))
    per_region = per_state.join(ref, "state_code").groupBy("region").agg(
        F.sum("n").alias("n"), F.sum("n_diabetes").alias("n_diabetes"), F.sum("w").alias("w"), F.sum("w1").alias("w1"),
    )
    return per_region.select(
        "region", "n", "n_diabetes", percent(F.col("n_diabetes"), F.col("n")).alias("prevalence"),
        (F.coalesce(F.col("w1"), F.lit(0)).cast("double") / F.col("w").cast("double") * F.lit(100.0)).alias("weighted_prevalence"),
    )


# Six cleaned flags that mark a present risk factor when 1: overweight, high
# blood pressure, high cholesterol, ever smoked, heavy drinking, stroke.
RISK_COUNT_FLAGS = ("_RFBMI5", "_RFHYPE5", "TOLDHI2", "SMOKE100", "_RFDRHV5", "CVDSTRK3")


def prevalence_by_risk_factor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence by how many of six risk flags a cleaned respondent
    row carries (flag value 1); one aggregation pass."""
    cleaned = cleaned_responses(spark, data_dir, ("resp_id",))
    count = sum((F.col(f"`{c}`") == 1).cast("int") for c in RISK_COUNT_FLAGS)
    out = cleaned.groupBy(count.alias("n_risk_factors")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(diabetic()).alias("n_diabetes")
    )
    return order_by_keys(
        out.select("n_risk_factors", "n", "n_diabetes", percent(F.col("n_diabetes"), F.col("n")).alias("prevalence")),
        ["n_risk_factors"],
    )


def age_standardized_prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence per state, directly standardised to the age
    distribution of all cleaned respondents, beside the crude prevalence.

    Counts per (state, age band) and the overall age shares are small
    aggregates; the standard weights are re-normalised over the bands a
    state has, so a state without some bands is not penalised."""
    cleaned = cleaned_responses(spark, data_dir, ("state_code",))
    cells = cleaned.groupBy("state_code", "_AGEG5YR").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(diabetic()).alias("n_diabetes")
    )
    bands = cells.groupBy("_AGEG5YR").agg(F.sum("n").alias("band_n"))
    weights = bands.select("_AGEG5YR", (F.col("band_n") / F.sum("band_n").over(Window.partitionBy())).alias("w"))
    weighted = cells.join(weights, "_AGEG5YR")
    per_state = weighted.groupBy("state_code").agg(
        F.sum("n").alias("n"),
        F.sum("n_diabetes").alias("n_diabetes"),
        F.sum(F.col("w") * F.col("n_diabetes") / F.col("n")).alias("__wp"),
        F.sum("w").alias("__w"),
    )
    return per_state.select(
        "state_code", "n", "n_diabetes",
        percent(F.col("n_diabetes"), F.col("n")).alias("crude_prevalence"),
        (F.col("__wp") / F.col("__w") * F.lit(100.0)).alias("age_standardized_prevalence"),
    )


def income_gradient_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes prevalence per state and income band over cleaned respondents counted
    once, with the slope of prevalence across a state's bands (least squares, weighted
    by respondents); NULL for a state with one band."""
    once = cleaned_responses(spark, data_dir, ("resp_id", "state_code")).dropDuplicates(["resp_id"])
    bands = rate_with_counts(once, ["state_code", "INCOME2"], F.col("DIABETE3") == 1)
    n, x, y = F.col("n"), F.col("INCOME2"), F.col("prevalence")
    over = lambda value: F.sum(value).over(Window.partitionBy("state_code"))
    # distances from the weighted means keep the sums small
    dx, dy = x - over(n * x) / over(n), y - over(n * y) / over(n)
    apart = bands.withColumn("dx", dx).withColumn("dy", dy)
    slope = F.when(F.count(F.lit(1)).over(Window.partitionBy("state_code")) > 1, F.round(over(n * F.col("dx") * F.col("dy")) / over(n * F.col("dx") ** 2), 6))
    return apart.select("state_code", "INCOME2", "n", F.col("n_hit").alias("n_diabetes"), "prevalence", slope.alias("slope"))
