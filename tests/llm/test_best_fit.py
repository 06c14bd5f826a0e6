"""Packing into few sequences: exact ids, whole documents, and as few sequences as hoped."""

from __future__ import annotations

import os

import numpy as np
import pytest

from surveyspark.llm.best_fit import pack_tightly, whole_plan


@pytest.fixture()
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_join_to_the_tokenizers_ids(spark, tokenizer_path):
    from tokenizers import Tokenizer

    # texts made up for the test
    texts = ["It's 3.5, don't!?  Two  spaces \n\n\nlines \n x", "ÉCOLE wörld’s ΣΣ İx 漢字", "<|endoftext|> x", None, "", "long words here " * 50, " \t\x0b\x1c.\x1c,a\xa0b", "ab", "ab"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, "ab", 0), (None, "no id", 1)]
    pieces = pack_tightly(spark.createDataFrame(rows, "doc_id int, text string, length int"), tokenizer_path, length=32).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    for doc, text in enumerate(texts):
        own = sorted((p.piece, p.start, p.length, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        if doc == 7:  # the row that repeats an id is a document of its own
            assert own[0] == own[1] and len(own) == 2
            own = own[:1]
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == ids
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == 32 for p in own[1:])
        assert [p[1] for p in own] == [0, *np.cumsum([p[2] for p in own])[:-1]]
    filled: dict[int, list] = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in filled.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 32


def test_empty_table(spark, tokenizer_path):
    assert pack_tightly(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0


@pytest.mark.parametrize("low, high, most", [(1, 700, 1.001), (400, 1000, 1.04), (680, 683, 1.01), (1100, 2048, None)])
def test_plans_use_every_length_and_few_sequences(low, high, most):
    sizes = np.random.default_rng(low).integers(low, high, 4000)
    counts = dict(zip(*(a.tolist() for a in np.unique(sizes, return_counts=True))))
    used: dict[int, int] = {}
    plan = whole_plan(counts, 2048)
    for config, number in plan:
        assert sum(config) <= 2048
        for length in config:
            used[length] = used.get(length, 0) + number
    assert used == counts
    sequences = sum(n for _, n in plan)
    # longer than half a sequence: one each
    assert sequences == 4000 if most is None else sequences <= most * np.ceil(sizes.sum() / 2048) + 1
