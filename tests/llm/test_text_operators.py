"""Line, near-duplicate and passage removal against brute force, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from surveyspark.llm.components import connected_components
from surveyspark.llm.lines import drop_repeated_lines
from surveyspark.llm.near_duplicates import _mostly_among, near_duplicate_groups


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) rows made up for the tests, with
    columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "src", None, "x", 1) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, line string, n_lines int")

    return build


def invented_texts(seed: int, count: int) -> list[tuple[int | None, str | None]]:
    """Texts of made-up words with copies, edited copies and odd values."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7))) for _ in range(300)] + ["é", "Ünder", "x\x0by"]
    texts: list[str | None] = []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            copy = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choice(words) + rng.choice(["", "", ".\n"]) for _ in range(rng.choice([1, 2, 20, 80]))))
    texts += [None, "", " \n ", "\n\n", "a" * 300, "a" * 300, "same line\n" * 3]
    return list(enumerate(texts))


def test_lines_match_brute_force(documents):
    rows = invented_texts(1, 60) + [(100 + i, f"own {i}\n \tCommon LINE\r\ncommon line") for i in range(4)]
    key = lambda line: re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    counts: dict[str, int] = {}
    for _, text in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {""}:
            counts[k] = counts.get(k, 0) + 1
    got = {r.doc_id: r for r in drop_repeated_lines(documents(rows), min_documents=4).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts.get(key(x), 0) < 4]
        assert (got[doc].text, got[doc].n_lines, got[doc].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[100].text == "own 0" and got[100].line == "x"


def test_lines_of_repeated_and_missing_ids(documents):
    rows = [(1, "a\nb")] * 2 + [(1, "a\nc"), (None, "a\nd")]
    got = sorted(r.text for r in drop_repeated_lines(documents(rows), min_documents=3).collect())
    assert got == ["b", "b", "c", "d"]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(documents, width, percent):
    rows = invented_texts(2, 150)
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = {r.doc_id: r for r in near_duplicate_groups(documents(rows), width=width, percent=percent).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_large_near_duplicate_group_is_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("surveyspark.llm.near_duplicates.BLOCK", 8)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[: i % 55], f"own{i}", *base[i % 55 + 1 :]])) for i in range(40)] + [(99, " ".join(base))]
    got = near_duplicate_groups(documents(rows), width=3, percent=85).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_near_duplicates_without_an_id_stay_alone(documents):
    got = near_duplicate_groups(documents([(None, "a b c"), (None, "a b c"), (3, "a b c")])).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in got if r.doc_id) == [(False, 3, True)]
    assert [r.kept for r in got] == [True] * 3


def test_a_repeated_id_may_hold_an_empty_text(documents):
    same = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, same), (2, same + " more"), (2, None), (2, ""), (1, " ")]
    got = near_duplicate_groups(documents(rows), width=3, percent=85).where("n_shingles > 0").collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(1, 1, True), (2, 1, False)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_few_rows_pass_the_bitmap_and_all_wanted_ones(spark):
    rows, wanted = spark.range(20_000), spark.range(0, 20_000, 97)
    passed = {r.id for r in _mostly_among(rows, wanted, "id").collect()}
    assert passed >= set(range(0, 20_000, 97)) and len(passed) < 250
    assert _mostly_among(rows, wanted.limit(0), "id").count() == 0
