"""Reading the landed tables of a data folder.

Tables live as ``<folder>/<name>.parquet``.  Reads are plain
``spark.read.parquet`` so that column pruning and filter pushdown reach the
files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveyspark.codebook import SURVEY_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def answers_schema(answer_type: T.DataType) -> list[T.StructField]:
    return [T.StructField(c, answer_type, True) for c in SURVEY_COLUMNS]


# Landed respondent rows: identity, provenance, weight, then the 25 answers.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("resp_id", T.LongType(), True),
        T.StructField("survey_year", T.IntegerType(), True),
        T.StructField("state_code", T.IntegerType(), True),
        T.StructField("seqno", T.StringType(), True),
        T.StructField("interview_ts", T.TimestampNTZType(), True),
        T.StructField("loaded_ts", T.TimestampNTZType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("final_weight", T.DoubleType(), True),
        *answers_schema(T.DoubleType()),
    ]
)

# Correction feed: one change per row, a full new image of the answers.
RECORD_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("resp_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_ts", T.TimestampNTZType(), True),
        T.StructField("received_ts", T.TimestampNTZType(), True),
        T.StructField("survey_year", T.IntegerType(), True),
        T.StructField("state_code", T.IntegerType(), True),
        T.StructField("seqno", T.StringType(), True),
        T.StructField("final_weight", T.DoubleType(), True),
        *answers_schema(T.DoubleType()),
    ]
)

EXTRACT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_ts", T.TimestampNTZType(), True),
        T.StructField("etag", T.StringType(), True),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_path", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
