"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.decontamination import benchmark_matches
from surveyspark.llm.language import UNKNOWN, learn_profiles
from surveyspark.llm.lines import drop_repeated_lines
from surveyspark.llm.near_duplicates import near_duplicate_groups
from surveyspark.llm.packing import pack_documents
from surveyspark.llm.shared import row_key, saved
from surveyspark.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null, empty or without a letter."""
    guess = learn_profiles(docs).guess(F.col("text"))
    return docs.select(F.struct("*").alias("doc"), guess.alias("guess")).where(F.col("guess.lang_pred") != UNKNOWN).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share; documents stay, even if emptied."""
    cleaned = drop_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Rows get numbers of their own first, so those that repeat an id, or have none,
    are judged each by its text."""
    rows = saved(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicate_groups(rows.select("number", "doc.text"), "number").select(F.col("doc_id").alias("number"), F.col("component_id").alias("group"))
    members = saved(rows.select("number", "doc.doc_id").join(groups, "number"), "members")
    first = members.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "number")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = members.join(first, "group").where("number != first.number").select("number")
    return rows.join(copies, "number", "left_anti").select("doc.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = saved(benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).select("row").distinct(), "contaminated")
    return docs.select(row_key("doc_id", "text").alias("row"), F.struct("*").alias("doc")).join(found, "row", "left_anti").select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("repeated_lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each starts from the written
    result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
