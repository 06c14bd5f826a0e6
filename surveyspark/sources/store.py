"""The stored table of cleaned rows and the report tables.

The store is any Spark data source; Parquet by default.  Format and options
pass straight through, so a document-store or table-format connector can be
used where one is installed.  Writes raise on failure: a report never runs on
a store whose write was silently lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.sources.workspace import job_dir


def append_table(df: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
                 partition_by: Sequence[str] = ()) -> None:
    """Append every row of ``df`` to the table at ``path``; no de-duplication."""
    w = df.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Replace the contents of the table at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").options(**(options or {})).save(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared root and read back, for
    steps that use it several times."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Load the whole table at ``path``, earlier appends included."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# The store of cleaned rows: document id, run, append time, 25 integer answers.
STORED_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("stored_ts", T.TimestampNTZType(), True),
        *[T.StructField(c, T.IntegerType(), True) for c in SURVEY_COLUMNS],
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s fields by name, casting each; a field the input
    lacks (an older document layout) becomes NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def document_ids(run_id: str) -> "F.Column":
    """A 24-hex document id, unique per row of one run.

    Built from the run id and ``monotonically_increasing_id``, which is stable
    for a given input partitioning, so a retried task writes the same ids.
    """
    return F.substring(F.sha2(F.concat_ws(":", F.lit(run_id), F.monotonically_increasing_id().cast("string")), 256), 1, 24)
