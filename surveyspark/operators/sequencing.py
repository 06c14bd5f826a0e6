"""Numbering rows within a key, in order, without one task per key.

A window partitioned by the key hands every row of a key to one task, so a
key holding a large share of all rows would serialise the job.  Here the rows
are range-sorted by (key, order) instead, which splits a large key across
several partitions; rows are numbered inside each partition, and only keys
whose rows cross a partition boundary need an offset.  Each partition has at
most two such keys (its first and last), so the offsets form a table bounded
by twice the partition count, which is broadcast.

Adds ``seq`` (1-based position within the key), ``next_<col>`` for each lead
column (the value on the key's next row, NULL on its last) and ``is_last``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.sources.workspace import shared_root


def sequence_within_key(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    lead_cols: Sequence[str] = (),
    number_type: str = "int",
) -> DataFrame:
    """See the module docstring.  Keys of over two billion rows need ``number_type="bigint"``."""
    shared_root(spark)
    cols = df.columns
    sorted_rows = (
        df.orderBy(F.col(key), *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    run = Window.partitionBy("__pid", key).orderBy("__mid")
    local = sorted_rows.select(
        "*",
        F.row_number().over(run).alias("__local"),
        F.lead("__mid").over(run).isNull().alias("__run_end"),
        *[F.lead(c).over(run).alias(f"__next_{c}") for c in lead_cols],
    )
    runs = sorted_rows.groupBy("__pid", key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.min_by(F.col(c), F.col("__mid")).alias(f"__first_{c}") for c in lead_cols],
    )
    split_keys = runs.groupBy(key).agg(F.count(F.lit(1)).alias("__parts")).where(F.col("__parts") > 1)
    spanning = runs.join(split_keys.select(key), key, "left_semi")
    by_part = Window.partitionBy(key).orderBy("__pid")
    offsets = spanning.select(
        key, "__pid",
        (F.sum("__n").over(by_part) - F.col("__n")).alias("__offset"),
        F.lead("__pid").over(by_part).isNull().alias("__last_part"),
        *[F.lead(f"__first_{c}").over(by_part).alias(f"__carry_{c}") for c in lead_cols],
    )
    joined = local.join(F.broadcast(offsets), ["__pid", key], "left")
    out = [F.col(f"`{c}`") for c in cols]
    out.append((F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0))).cast(number_type).alias("seq"))
    for c in lead_cols:
        out.append(F.when(F.col("__run_end"), F.col(f"__carry_{c}")).otherwise(F.col(f"__next_{c}")).alias(f"next_{c}"))
    out.append((F.col("__run_end") & F.coalesce(F.col("__last_part"), F.lit(True))).alias("is_last"))
    return joined.select(*out)
