"""Removing lines that many documents repeat: menus, footers, notices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from surveyspark.llm.shared import row_key
from surveyspark.sources.tables import read_table

_CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and normalised line, with the line's positions."""
    for batch in batches:
        rows, keys, places = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            found: dict[bytes, list[int]] = {}
            for at, line in enumerate((text or "").encode().split(b"\n")):
                # strip() and lower() of bytes touch ASCII white space and A-Z alone
                if key := line.strip().lower():
                    found.setdefault(key, []).append(at)
            rows += [row] * len(found)
            keys += [hashlib.blake2b(x, digest_size=16).digest() for x in found]
            places += found.values()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
            ["doc", "line", "places"],
        )


@arrow_udf(_CLEANED)
def _without(text: pa.Array, places: pa.Array) -> pa.Array:
    """Rebuild each text from the lines whose positions are not listed."""
    out = []
    for value, gone in zip(text.to_pylist(), places.to_pylist(), strict=True):
        lines = (value or "").split("\n")
        drop = {x for some in gone or () for x in some}
        left = [x for at, x in enumerate(lines) if at not in drop] if drop else lines
        out.append({"text": "\n".join(left), "n_lines": len(lines), "n_dropped": len(drop)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10) -> DataFrame:
    """Drop every line that at least ``min_documents`` documents hold.

    Lines end at ``\\n`` and count as equal when they differ only in ASCII white
    space at the ends or in the case of A-Z.  Blank lines always stay.  All
    columns come back, with ``text_col`` rebuilt from the other lines in order,
    and ``n_lines`` (before dropping) and ``n_dropped`` added; input columns of
    these two names are replaced.

    Each row counts as one document, however often a line occurs in it.  A null
    text is one empty line and comes back as an empty text.  Rows that repeat an
    id, or have none, are cleaned each by itself.

    Only hashes are counted, partly before the shuffle, so a line in a third of
    all documents costs no more than a rare one.  Texts move once.
    """
    docs = docs.drop("n_lines", "n_dropped") if text_col not in ("n_lines", "n_dropped") else docs
    key = row_key(id_col, text_col)
    lines = docs.select(key.alias("doc"), F.col(text_col).alias("text")).mapInArrow(_line_keys, "doc struct<a:bigint,b:bigint>, line binary, places array<int>")
    common = lines.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("line")
    # copies of one row have equal positions: a set keeps them once
    gone = lines.join(common, "line").groupBy("doc").agg(F.collect_set("places").alias("places"))
    columns = [F.col(f"row.`{c}`") for c in docs.columns]
    cleaned = (
        docs.select(F.struct("*").alias("row"), key.alias("doc")).join(gone, "doc", "left")
        .select("row", _without(F.col(f"row.`{text_col}`"), "places").alias("new"))
    )
    columns[docs.columns.index(text_col)] = F.col("new.text").alias(text_col)
    return cleaned.select(*columns, "new.n_lines", "new.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found, lines dropped and a digest of what stays, for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
