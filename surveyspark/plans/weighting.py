"""Raking: sampling weights adjusted so that the respondents that survive cleaning
represent all respondents again."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.codebook import SURVEY_CODEBOOK
from surveyspark.functions.codes import keep_condition
from surveyspark.plans.cleaning import responses

MARGINS = ("state_code", "SEX", "_AGEG5YR")


class UnreachableTargets(ValueError):
    """No factors give every margin its target."""


def raking_factors(cells: np.ndarray, weights: np.ndarray, targets: Sequence[np.ndarray], tolerance: float = 1e-10,
                   accept: float = 1e-6, most: int = 20_000) -> list[np.ndarray]:
    """One factor per value of each margin, by iterative proportional fitting.

    ``cells`` has a row per combination of margin values (as places in ``targets``)
    with its sum of weights.  Each step scales one margin to its targets.  Raises
    ``UnreachableTargets`` if some margin stays further than ``accept`` from its target.
    """
    factors = [np.ones(len(t)) for t in targets]

    def weighed() -> np.ndarray:
        return weights * np.prod([f[cells[:, m]] for m, f in enumerate(factors)], axis=0)

    worst = np.inf
    with np.errstate(all="ignore"):  # factors run off where targets cannot be met
        for _ in range(most):
            for margin, target in enumerate(targets):
                factors[margin] = factors[margin] * target / np.bincount(cells[:, margin], weighed(), len(target))
            worst = max(np.abs(np.bincount(cells[:, m], weighed(), len(t)) / t - 1).max() for m, t in enumerate(targets))
            if worst <= tolerance or not np.isfinite(worst):
                break
    if not worst <= accept:
        raise UnreachableTargets("no factors give every margin its target: too many combinations of values have no respondent")
    return factors


def rake(respondents: DataFrame, kept: str, weight: str, margins: Sequence[str], alias: str = "adjusted_weight") -> DataFrame:
    """Rows where ``kept`` holds, with a weight that restores the margins of all rows.

    Per margin, the values among kept rows share the total weight of all rows in
    proportion to the weight that all rows give them.  Only sums per combination of
    margin values reach the driver."""
    sums = respondents.groupBy(*margins, kept).agg(F.sum(weight).alias("sum")).collect()
    total = sum(r["sum"] for r in sums)
    inside = [r for r in sums if r[kept]]
    if not inside:
        return respondents.where(kept).withColumn(alias, F.col(weight))
    values = [sorted({r[m] for r in inside}) for m in margins]
    places = [{v: i for i, v in enumerate(vs)} for vs in values]
    targets = []
    for margin, place in zip(margins, places):
        own = np.zeros(len(place))
        for r in sums:
            if r[margin] in place:
                own[place[r[margin]]] += r["sum"]
        targets.append(own / own.sum() * total)
    cells = np.array([[place[r[m]] for m, place in zip(margins, places)] for r in inside])
    factors = raking_factors(cells, np.array([r["sum"] for r in inside]), targets)
    products = np.prod([f[cells[:, m]] for m, f in enumerate(factors)], axis=0)
    schema = ", ".join(f"`{m}` {respondents.schema[m].dataType.simpleString()}" for m in margins)
    table = respondents.sparkSession.createDataFrame([(*[r[m] for m in margins], float(p)) for r, p in zip(inside, products)], f"{schema}, factor DOUBLE")
    return respondents.where(kept).join(table, list(margins)).withColumn(alias, F.col(weight) * F.col("factor")).drop("factor")


def rake_respondent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weights of respondents that survive cleaning, adjusted so that they
    represent all respondents by state, sex and age; fails if that is impossible."""
    weighed = (F.col("final_weight") > 0) & (F.col("final_weight") < float("inf"))
    once = responses(spark, data_dir).where(weighed).withColumn("kept", F.coalesce(keep_condition(SURVEY_CODEBOOK), F.lit(False)))
    once = once.select("resp_id", "final_weight", *MARGINS, "kept").dropDuplicates(["resp_id"])
    return rake(once, "kept", "final_weight", MARGINS).select("resp_id", "final_weight", "adjusted_weight")
