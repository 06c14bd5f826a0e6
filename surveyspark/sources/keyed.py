"""Tables with one row a key, updated by merges that rewrite only what they touch.

Rows lie in buckets by a hash of their key.  A merge reads the buckets of its
updates, writes them anew beside the old ones and then commits a new version: one
small manifest that names the folder of every bucket.  Readers follow the newest
manifest, so a merge that stops before its commit leaves the table as it was, and a
merge may read the table that it replaces.  Earlier versions stay readable, which
also tells what has changed since.

A table has one writer at a time.  Choose the number of buckets so that one holds
about a gigabyte; it is fixed when the table is created.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """See the module docstring."""

    spark: SparkSession
    root: str
    key: str
    buckets: int = 32

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("bucket INT, path STRING, columns STRING, version BIGINT").parquet(os.path.join(self.root, "versions"))
        except AnalysisException:
            return None

    @property
    def version(self) -> int | None:
        """The newest committed version, None before the first."""
        manifests = self._manifests()
        return None if manifests is None else manifests.agg(F.max("version")).first()[0]

    def _manifest(self, version: int | None) -> tuple[dict[int, str | None], T.StructType]:
        """Folder of every bucket (None where it has no row) and the table's columns."""
        version = self.version if version is None else version
        rows = self._manifests().where(F.col("version") == version).collect()
        return {r["bucket"]: r["path"] for r in rows}, T.StructType.fromJson(json.loads(rows[0]["columns"]))

    def read(self, version: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The table as of ``version`` (the newest by default), or some of its buckets."""
        paths, schema = self._manifest(version)
        wanted = [path for bucket, path in sorted(paths.items()) if path and (only is None or bucket in set(only))]
        return self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema)

    def changed_buckets(self, since: int, until: int | None = None) -> list[int]:
        """Buckets that merges after ``since`` have written."""
        before, after = self._manifest(since)[0], self._manifest(until)[0]
        return sorted(b for b in after if before.get(b) != after[b])

    def _bucket(self, number: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(number)).cast("int")

    def _commit(self, rows: DataFrame, paths: dict[int, str | None], touched: Iterable[int], copies: bool = False) -> None:
        version = (self.version or 0) + 1
        folder = os.path.join(self.root, "data", f"{version:08d}-{uuid.uuid4().hex[:8]}")
        dealt = rows.withColumn(_BUCKET, self._bucket(len(paths))).repartition(_BUCKET)
        if copies:  # they share a bucket, so they are dropped without another shuffle
            dealt = dealt.dropDuplicates([_BUCKET, self.key])
        dealt.write.partitionBy(_BUCKET).parquet(folder)
        written = self.spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(_BUCKET, T.IntegerType())])).parquet(folder)
        filled = {r[0] for r in written.select(_BUCKET).distinct().collect()}
        paths = paths | {b: os.path.join(folder, f"{_BUCKET}={b}") if b in filled else None for b in touched}
        columns = rows.schema.json()
        manifest = self.spark.createDataFrame([(b, path, columns, version) for b, path in paths.items()], "bucket INT, path STRING, columns STRING, version BIGINT")
        manifest.coalesce(1).write.mode("append").partitionBy("version").parquet(os.path.join(self.root, "versions"))

    def replace(self, rows: DataFrame, copies: bool = False) -> DataFrame:
        """Make ``rows`` the whole table; returns it.

        They have one row a key, or with ``copies`` any number, of which one is kept."""
        number = self.buckets if self.version is None else len(self._manifest(None)[0])
        self._commit(rows, dict.fromkeys(range(number)), range(number), copies)
        return self.read()

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the buckets that hold keys of ``updates`` with
        ``combine(their rows, updates)``; returns the table.

        ``combine`` must keep the key of every row.  Without updates nothing is
        written."""
        paths, _ = self._manifest(None)
        touched = [r[0] for r in updates.select(self._bucket(len(paths))).distinct().collect()]
        if touched:
            self._commit(combine(self.read(only=touched), updates), paths, touched)
        return self.read()


def upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """One row per key: the update's row where there is one, else the current row.
    Copies of one key in ``updates`` must be identical."""
    fresh = updates.dropDuplicates([key])
    return current.join(fresh.select(key), key, "left_anti").unionByName(fresh)
