"""Grouped summaries: means, counts, conditional rates and shares.

Every summary aggregates first (partial aggregation on the map side, so a hot
key collapses before the shuffle) and only then applies windows or joins to
the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.functions.rates import percent


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on all keys, NULLs first."""
    return df.orderBy(*[F.col(f"`{k}`").asc_nulls_first() for k in keys])


def group_mean(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Unweighted mean of ``measure`` per group; NULL measures are ignored."""
    return df.groupBy(*keys).agg(F.avg(F.col(f"`{measure}`")).cast("double").alias(alias))


def group_count(df: DataFrame, keys: Sequence[str], alias: str = "n") -> DataFrame:
    """Row count per observed key combination (NULL is a key value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def conditional_rate(df: DataFrame, keys: Sequence[str], condition: Column, alias: str) -> DataFrame:
    """Percentage of a group's rows meeting ``condition``; NULL, not 0, when
    no row does (the sum of an all-NULL column is NULL)."""
    hits = F.sum(F.when(condition, F.lit(1)))
    return df.groupBy(*keys).agg(percent(hits, F.count(F.lit(1))).alias(alias))


def rate_with_counts(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """``n``, ``n_hit`` and ``prevalence`` (0 when no row meets ``condition``)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(condition).alias("n_hit"))
        .withColumn("prevalence", percent(F.col("n_hit"), F.col("n")))
    )


def share_within_group(
    df: DataFrame,
    strata: Sequence[str],
    outcome: Sequence[str],
    alias: str = "percentage",
    count_alias: str | None = None,
) -> DataFrame:
    """Each outcome's row count as a percentage of its stratum.

    Counts first, then an unordered whole-partition window over the counted
    rows, so the window only sees one row per observed combination.
    NULL strata are kept as their own stratum.
    """
    keys = list(strata) + [k for k in outcome if k not in strata]
    counted = group_count(df, keys, "__n")
    total = F.sum("__n").over(Window.partitionBy(*[F.col(f"`{s}`") for s in strata]))
    out = counted.withColumn(alias, percent(F.col("__n"), total))
    if count_alias:
        return out.withColumnRenamed("__n", count_alias)
    return out.drop("__n")


def join_group_totals(counts: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of fine counts to coarser totals.  NULL keys do not
    match, so NULL strata drop out."""
    cond = [counts[k] == totals[k] for k in keys]
    return counts.join(totals, cond, "inner").select(counts["*"], *[totals[c] for c in totals.columns if c not in keys])


def share_via_totals(
    df: DataFrame, strata: Sequence[str], outcome: Sequence[str], count_alias: str, pct_alias: str
) -> DataFrame:
    """Share within stratum computed by joining fine counts to stratum totals.

    The totals are derived from the fine counts (not a second scan), and both
    sides are aggregates, so the join is small; rows with a NULL stratum key
    fall out of the join.
    """
    keys = list(strata) + list(outcome)
    counts = group_count(df, keys, count_alias)
    totals = counts.groupBy(*strata).agg(F.sum(count_alias).alias("__total"))
    joined = join_group_totals(counts, totals, strata)
    return joined.withColumn(pct_alias, percent(F.col(count_alias), F.col("__total"))).drop("__total")


def stack_rows(df: DataFrame, id_col: str, entries: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per entry.

    ``entries`` holds (id value, [values]) pairs; used to unfold single-row
    global aggregates without expanding the input rows.
    """
    structs = [
        F.struct(F.lit(key).alias(id_col), *[v.alias(n) for v, n in zip(values, names)])
        for key, values in entries
    ]
    return df.select(F.explode(F.array(*structs)).alias("__s")).select("__s.*")
