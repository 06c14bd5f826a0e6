"""The corpus pipeline over a small table whose rows are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def invented_text(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8))) for _ in range(count))


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    asked = "what does the keeper of the old tower carry up the stairs on the first day of spring"
    near = invented_text(1, 200)
    rows = [
        (1, near), (2, near + " end"), (3, near),
        (3, invented_text(2)),  # repeats an id, but not a text
        (None, invented_text(3)), (4, None), (5, ""), (6, "12 !"), (7, invented_text(4) + " " + asked),
        (8, invented_text(5)), (8, invented_text(5)),
        *[(100 + i, f"{invented_text(100 + i)}\nRead more") for i in range(10)],
    ]
    # the last four columns are unknown to the stages and named like their own
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string, doc int, number int, guess string"
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "r", 1, 2, "g") for i, t in rows], columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, asked), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    got = kept.collect()
    others = [(1, near), (3, invented_text(2)), (None, invented_text(3)), (8, invented_text(5)), *[(100 + i, invented_text(100 + i)) for i in range(10)]]
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(others, key=str)
    assert {(r.row, r.doc, r.number, r.guess) for r in got} == {("r", 1, 2, "g")}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(p.doc_id) for p in pieces) == sorted(str(i) for i, _ in others)
    assert all(bytes(p.ids)[-4:] == b"\2\0\0\0" for p in pieces)


def test_an_empty_table_stays_empty(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
