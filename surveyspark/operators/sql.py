"""SQL over named DataFrames, and by-name unions.

``query_view`` registers a DataFrame as a temporary view and runs Spark SQL
(non-recursive CTEs included) against it; Catalyst plans SQL and DataFrame
code alike, so the two forms of a report give the same physical plan class.
``union_by_name`` is the N-way ``UNION ALL`` of frames whose columns match by
name, integer and floating types widening to the wider one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Run ``sql`` with ``df`` visible as view ``name``."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` of the frames, columns matched by name; a frame lacking
    a column is an error."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)
