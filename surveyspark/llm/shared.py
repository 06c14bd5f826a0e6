"""Helpers that the corpus operators share: tables written to cut lineage,
row keys that tell documents apart, and raw bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.sources.workspace import job_dir

# Text handled at once inside a task; NumPy needs some forty bytes of memory a byte.
SLICE_BYTES = 2 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and Spark
    plans them with the table's real size.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str | Column) -> Column:
    """128 bits that tell rows apart by ``columns``; nulls compare equal."""
    return F.struct(F.xxhash64(F.lit(1), *columns).alias("a"), F.xxhash64(F.lit(2), *columns).alias("b"))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes; a longer
    value comes alone and whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and where each row starts;
    a null counts as empty."""
    values = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


_held: dict[str, Any] = {}


def kept_by_worker(name: str, build: Callable[[], Any]) -> Any:
    """What a Python worker keeps between tasks, built when it is first asked for.

    Only the latest is kept: workers outlive the jobs they serve, and what earlier
    operators remember would add up."""
    if name not in _held:
        _held.clear()
        _held[name] = build()
    return _held[name]
