"""Learning rows, reproducible splits, class counts and feature statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.codebook import FEATURE_COLUMNS, LABEL_COLUMN
from surveyspark.functions.hashing import hash_unit
from surveyspark.operators.summaries import stack_rows


def assemble_features(
    cleaned: DataFrame,
    label: str = LABEL_COLUMN,
    features: Sequence[str] = FEATURE_COLUMNS,
    id_col: str = "resp_id",
    classes: Sequence[float] | None = (0.0, 1.0),
    carry: Sequence[str] = (),
) -> DataFrame:
    """id, ``features`` (unscaled DOUBLE array in the given order),
    ``label`` (DOUBLE) and the ``carry`` columns for rows whose label is one
    of ``classes`` (every row when ``classes`` is None)."""
    rows = cleaned if classes is None else cleaned.where(F.col(label).isin(list(classes)))
    return rows.select(
        F.col(id_col),
        F.array(*[F.col(f"`{c}`").cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
        *carry,
    )


def split_column(seed: int, test_share: float, validation_share: float = 0.0, id_col: str = "resp_id"):
    """'test', 'validation' or 'train' from a seeded hash of the row id.

    u = hash("<seed>:<id>") in [0, 1): test when u < test_share, validation
    for the next ``validation_share`` of the remaining range, else train.
    Depends only on the id and seed, never on partitioning or order.
    """
    u = hash_unit(F.lit(str(seed)), F.col(id_col))
    val_hi = test_share + validation_share * (1.0 - test_share)
    return (
        F.when(u < F.lit(test_share), F.lit("test"))
        .when(u < F.lit(val_hi), F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def train_test_split(rows: DataFrame, seed: int = 7, test_share: float = 0.2, id_col: str = "resp_id") -> DataFrame:
    return rows.withColumn("split", split_column(seed, test_share, 0.0, id_col))


def validation_holdout(rows: DataFrame, seed: int = 7, test_share: float = 0.2, validation_share: float = 0.1,
                       id_col: str = "resp_id") -> DataFrame:
    return rows.withColumn("split", split_column(seed, test_share, validation_share, id_col))


def class_balance(rows: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, share of all rows, and synthetic rows needed to match
    the largest label."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    largest = F.max("n").over(everything)
    return counts.select(
        label, "n", (F.col("n") / total.cast("double")).alias("share"), (largest - F.col("n")).alias("need")
    )


def feature_statistics(rows: DataFrame, names: Sequence[str] = FEATURE_COLUMNS, features: str = "features") -> DataFrame:
    """Mean, sample standard deviation, min and max per feature position, in
    one pass over the rows."""
    aggs = []
    for i in range(len(names)):
        v = F.col(features)[i]
        aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    wide = rows.agg(*aggs)
    entries = [
        (i + 1, [F.lit(n), F.col(f"mean{i}"), F.col(f"std{i}"), F.col(f"min{i}"), F.col(f"max{i}")])
        for i, n in enumerate(names)
    ]
    out = stack_rows(wide, "position", entries, ["name", "mean", "std", "min", "max"])
    return out.withColumn("position", F.col("position").cast("int"))
