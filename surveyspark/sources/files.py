"""The intake bucket read from real files on any Hadoop path (``s3a://``,
``hdfs://``, ``file:``).

``list_objects`` gives the listing table (path, bucket, size_bytes,
modified_ts, etag) through the ``binaryFile`` source without reading file
contents.  ``read_lines`` gives the line table (file_path, line_no, line)
through the ``text`` source: a file may be split over several tasks, so line
numbers are the count of lines in the file's earlier splits (one small row
per split) plus the position inside the split.  Both feed the same
per-header parser as the tables in ``extracts``.

Credentials come from the session's Hadoop configuration only.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every object below ``root`` (recursively), optionally filtered by a
    case-sensitive file-name glob such as ``*.csv``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select("path", "length", "modificationTime")
    return files.select(
        _relative(F.col("path"), root).alias("path"),
        F.lit(root).alias("bucket"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"),
        F.md5(F.concat_ws(":", F.col("path"), F.col("length").cast("string"),
                          F.col("modificationTime").cast("string"))).alias("etag"),
    )


def _relative(path: "F.Column", root: str) -> "F.Column":
    """``path`` with everything up to and including ``root`` removed, whatever
    scheme prefix the source reports (``file:``, ``file://``, ``s3a://``)."""
    part = root.split("://", 1)[-1]
    if part.startswith("file:"):
        part = part[len("file:"):]
    part = part.rstrip("/")
    return F.regexp_extract(path, ".*?" + re.escape(part) + "/(.*)$", 1)


def read_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Lines of the given objects (paths relative to ``root``) with 1-based
    line numbers, in parallel over file splits."""
    full = [f"{root.rstrip('/')}/{p}" for p in paths]
    text = spark.read.text(full).select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
        F.col("value").alias("line"),
    )
    splits = text.groupBy("__file", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    in_file = Window.partitionBy("__file").orderBy("__block")
    offsets = splits.select(
        "__file", "__block", "__first", (F.sum("__n").over(in_file) - F.col("__n")).alias("__before")
    )
    return text.join(offsets, ["__file", "__block"]).select(
        _relative(F.col("__file"), root).alias("file_path"),
        (F.col("__before") + (F.col("__mid") - F.col("__first")) + 1).cast("int").alias("line_no"),
        "line",
    )
