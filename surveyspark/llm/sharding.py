"""Cutting a table into contiguous shards of equal size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyspark.llm.shared import saved
from surveyspark.sources.tables import read_table


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of a partition and sum the sizes before each."""
    part, row, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = batch.column("size").to_numpy(zero_copy_only=False)
        ends = total + np.cumsum(sizes, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(np.arange(row, row + len(sizes))), pa.array(ends - sizes)],
            [*batch.schema.names, "part", "part_row", "part_before"],
        )
        if len(sizes):
            row, total = row + len(sizes), int(ends[-1])


def balanced_shards(rows: DataFrame, size: Column, order_by: list[str], shards: int) -> DataFrame:
    """Give each row a ``shard`` and its ``slot`` there, both counted from 0.

    Rows are sorted by ``order_by`` over the whole cluster.  The sizes before a
    row are the totals of earlier partitions plus the sum inside its own, and
    the shard is the equal share of all bytes in which the row begins.  Shards
    are therefore contiguous in the sort order and differ from the equal share
    by less than one row.  A null size counts as 0.  Null keys come first.
    Rows tied in the whole key may take each other's slot.  An empty table
    stays empty.  Result columns are ``row`` (the input row), ``size``,
    ``shard`` and ``slot``, so no input name can clash.

    The driver sees nothing: one total a partition and one row a shard are
    joined back.
    """
    keys = [F.col(f"row.`{c}`") for c in order_by]
    table = rows.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    schema = T.StructType([*table.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("part_row", T.LongType()), T.StructField("part_before", T.LongType())])
    # written once: every later step sees the same partition boundaries
    numbered = saved(table.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_positions, schema), "shard-positions")

    totals = numbered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(everything), F.lit(1)).alias("all_bytes"),
    )
    placed = (
        numbered.join(F.broadcast(starts), "part")  # a row a partition
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor((F.col("bytes_before") + F.col("part_before")) / F.col("all_bytes") * shards)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("part_row"))
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("row", "size", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal bytes, contiguous by document id."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(docs, F.col("n_bytes") + 16, ["doc_id", "text_crc32"], 40).select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
