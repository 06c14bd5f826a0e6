"""Bucket extracts: per-header parsing checked against Python's csv module,
odd lines, failures, audit and resumable intake."""

from __future__ import annotations

import csv
import io
import os

import pytest

from surveyspark.codebook import SURVEY_COLUMNS
from surveyspark.sources.tables import EXTRACT_FILES_SCHEMA, EXTRACT_LINES_SCHEMA

from conftest import duck


def brute_force_records(data_dir: str, prefix: str = "landing/") -> list[tuple]:
    """Every record parsed file by file with the csv module."""
    con = duck(data_dir)
    paths = [r[0] for r in con.execute(
        "SELECT path FROM extract_files WHERE starts_with(path, ?) AND ends_with(path, '.csv')", [prefix]).fetchall()]
    out = []
    for p in paths:
        lines = con.execute("SELECT line_no, line FROM extract_lines WHERE file_path = ? ORDER BY line_no", [p]).fetchall()
        header = next(csv.reader(io.StringIO(lines[0][1])))
        for no, text in lines[1:]:
            if text.strip() == "":
                continue
            fields = next(csv.reader(io.StringIO(text)))
            rec = dict(zip(header, fields))
            vals = []
            for c in SURVEY_COLUMNS:
                v = rec.get(c)
                vals.append(float(v) if v not in (None, "") and v.strip() != "" else None)
            out.append((p, no, *vals))
    return out


def bucket_of(spark, files: dict[str, list[str]]):
    listing = [(p, "b", sum(len(x) + 1 for x in ls), None, f"e{i}") for i, (p, ls) in enumerate(files.items())]
    lines = [(i * 1000 + n, p, n + 1, text) for i, (p, ls) in enumerate(files.items()) for n, text in enumerate(ls)]
    return (spark.createDataFrame(listing, EXTRACT_FILES_SCHEMA), spark.createDataFrame(lines, EXTRACT_LINES_SCHEMA))


HEADER = ",".join(SURVEY_COLUMNS)
ROW = ",".join(["3", "2500"] + ["1"] * 23)


def test_line_numbers_survive_file_splits(spark, scratch):
    from surveyspark.sources.files import read_lines

    root = f"{scratch}/split"
    os.makedirs(f"{root}/landing", exist_ok=True)
    # Made-up text for the test, long enough to be cut into many splits.
    texts = {f"landing/f{i}.csv": [f"{i},{n}," + "x" * (n % 37) for n in range(1, 400)] for i in range(3)}
    for path, ls in texts.items():
        with open(f"{root}/{path}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(ls) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = {(r.file_path, r.line_no): r.line for r in read_lines(spark, root, list(texts)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = {(p, n + 1): line for p, ls in texts.items() for n, line in enumerate(ls)}
    assert got == want
