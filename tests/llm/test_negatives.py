"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm import negatives
from surveyspark.llm.negatives import hard_negatives, upper_bounds


def plain(vectors: dict[int, np.ndarray], labels: dict[int, int]) -> list[tuple]:
    """The first 3 negatives for the first 2 positives of every fifth vector."""
    whole = {i: np.floor(256 * v.astype(float)).astype(np.int64) for i, v in vectors.items()}
    found = []
    for anchor in (i for i in whole if i % 5 == 0):
        score = {i: int(whole[anchor] @ v) for i, v in whole.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if labels[i] == labels[anchor]][:2]:
            fit = [i for i in best if labels[i] != labels[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            found += [(anchor, positive, at + 1, i, score[positive], score[i]) for at, i in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize("list_bytes, members", [(1 << 26, 8192), (8000, 7)])
def test_same_as_a_search_of_all_rows(spark, monkeypatch, list_bytes, members):
    monkeypatch.setattr(negatives, "LIST_BYTES", list_bytes)
    monkeypatch.setattr(negatives, "MEMBERS", members)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8)) / 3
    vectors = {i: (centres[i % 6] + rng.normal(size=8) / 8).astype(np.float32) for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 340)}  # copies, so ties
    vectors |= {340: np.zeros(8, np.float32)}
    labels = {i: int(rng.integers(0, 3)) for i in vectors}
    rows = [(i, v.tolist(), labels[i], "x") for i, v in vectors.items()]
    odd = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows += [(1000 + 5 * i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, [0.5] * 8, None, "x"), (None, [0.5] * 8, 1, "x"), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, positives=2, negatives=3)
    assert sorted(map(tuple, got.collect())) == plain(vectors, labels)


def test_vectors_of_another_length_and_empty_tables(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 0.1], 0), (2, [0.6, 0.1], 1), (3, [1.0], 1), (5, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in got] == [(0, 1, 2)]
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_bounds_hold_for_every_member():
    rng = np.random.default_rng(2)
    members, candidates = np.array([1.0, 2, 0]) + rng.normal(size=(20, 3)) / 9, rng.normal(size=(500, 3))
    bounds = upper_bounds(members, candidates)
    assert (members @ candidates.T <= np.linalg.norm(members, axis=1)[:, None] * bounds).all()
    assert (bounds < 0.5 * np.linalg.norm(candidates, axis=1)).sum() > 100  # and rule many out
