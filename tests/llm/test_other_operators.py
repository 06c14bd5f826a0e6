"""Packing, sharding, language, vectors, benchmark items, licences and chat windows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyspark.llm.chat import END, MIDDLE, START, TURN_TOKENS, escape, estimated_tokens, format_conversations, read_windows, unescape
from surveyspark.llm.decontamination import benchmark_matches
from surveyspark.llm.language import document_languages, learn_profiles
from surveyspark.llm.licences import licence_statements, train_classifier
from surveyspark.llm.packing import first_fit_decreasing, pack_documents
from surveyspark.llm.sharding import balanced_shards
from surveyspark.llm.vectors import linked_vectors
from surveyspark.sources.tables import read_table


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) rows made up for the tests, with
    columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", "src", None, "x", 1) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, line string, n_lines int")

    return build


@pytest.fixture()
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_join_to_the_tokenizers_ids(documents, tokenizer_path):
    from tokenizers import Tokenizer

    texts = ["It's 3.5, don't!?", "ÉCOLE wörld’s ΣΣ İx", "<|endoftext|> <|ENDOFTEXT|>", None, "", "long words here " * 50, " \t\x0b\x1c.\x1c,a", "ab ab"]
    pieces = pack_documents(documents(enumerate(texts)), tokenizer_path, length=32).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    for doc, text in enumerate(texts):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(i for _, i in own), "<u4").tolist() == ids
    filled: dict[int, list] = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in filled.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 32


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(3).integers(1, 101, 300)
    bins, offsets = first_fit_decreasing(sizes, 100)
    room: list[int] = []
    for item in np.argsort(-sizes, kind="stable"):
        place = next((b for b, r in enumerate(room) if r >= sizes[item]), len(room))
        if place == len(room):
            room.append(100)
        assert (bins[item], offsets[item]) == (place, 100 - room[place])
        room[place] -= sizes[item]


def test_shards_are_contiguous_and_balanced(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("k"), (F.col("id") % 17).alias("size"), F.lit("x").alias("shard"))
    got = balanced_shards(rows, F.col("size"), ["k"], 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 1000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 17
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert balanced_shards(rows.limit(0), F.col("size"), ["k"], 7).count() == 0


def test_held_out_languages(spark, sf001):
    known = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(known, "doc_id").where("length(lang) > 0")
    assert held.where("lang = lang_pred").count() >= 0.95 * held.count()


def test_texts_without_letters_or_labels(documents):
    rows = documents([(1, None), (2, ""), (3, "12 !"), (4, "some words")])
    profiles = learn_profiles(rows)
    assert [r.g.lang_pred for r in rows.select(profiles.guess(F.col("text")).alias("g")).collect()] == ["und", "und", "und", "en"]
    assert learn_profiles(rows.limit(0)).languages == []


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("surveyspark.llm.vectors.TILE", 40)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 16))
    found = (centers[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * 0.12).astype(np.float32)
    found[50:60] = found[0]
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(found)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, found[0].tolist(), None)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.98).collect()}
    unit = found.astype(float) / np.linalg.norm(found.astype(float), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    group = np.arange(300)
    for _ in range(300):
        group = np.where(linked, group[None, :], 300).min(axis=1)
    assert [got[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(300)] == group.tolist()
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for i, r in got.items() if i >= 1000)


def test_benchmark_items_with_other_numbers_and_names(documents, spark):
    asked = "A train leaves the old station and travels 120 km in 3 hours; how fast does Maria say the train was going?"
    items = spark.createDataFrame([(7, asked), (8, None), (9, "too short")], "item_id long, text string")
    changed = asked.replace("120", "250").replace("3 ", "5 ").replace("Maria", "Peter")
    texts = ["Some words before. " + asked + " And after.", "First. " + changed, "A train leaves the old station every day at noon.", None, "", "too short"]
    got = benchmark_matches(documents(enumerate(texts)), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 7), (1, 7)]


def test_slots_must_be_filled_alike(documents, spark):
    asked = "Take 5 apples and then give 5 apples to a friend and keep 5 apples for the next day"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    texts = [asked.replace("5", "9"), asked.replace("5", "1", 1).replace("5", "2", 1).replace("5", "3")]
    assert [r.doc_id for r in benchmark_matches(documents(enumerate(texts)), items).collect()] == [0]


def test_an_item_is_found_behind_a_similar_phrase(documents, spark):
    asked = "a farmer has 5 apples and gives 2 to his sister, how many are left?"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    similar = "Anna has 7 apples and gives them away. "
    texts = [similar + asked, similar + "Then they go home. " * 40 + asked, asked + " " + similar, similar * 3]
    got = benchmark_matches(documents(enumerate(texts)), items).collect()
    assert sorted((r.doc_id, r.coverage, r.consistency) for r in got) == [(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0)]


def test_names_that_open_sentences_are_slots(documents, spark):
    asked = "Tom has 5 apples. Anna has 3 apples. How many apples do they have together?"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    texts = [asked.replace("Tom", "Ben").replace("Anna", "Lisa"), "Well. " + asked, "Tom has a dog. Anna has a cat. How many pets do they have?"]
    assert sorted(r.doc_id for r in benchmark_matches(documents(enumerate(texts)), items).collect()) == [0, 1]


def test_short_items_and_items_of_numbers(documents, spark):
    asked = ["A train covers 120 km in 3 hours", "What is 17 * 23?", "12 + 7 + 5 + 9 + 4 + 8 = ?", "Who wrote Hamlet?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    texts = [f"Some words before. {a} And after." for a in asked] + ["A train covers 250 km in 5 hours", "What is 18 * 23?", "13 + 7 + 6 + 9 + 5 + 8 = ?", "who wrote hamlet", "Who wrote it?"]
    got = benchmark_matches(documents(enumerate(texts)), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0), (7, 3)]


def test_common_phrases_far_apart_are_no_item(documents, spark):
    asked = "What is the capital of France and what is the name of the river that runs through it?"
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    phrases = ["what is the capital of", "what is the name of", "the name of the river", "river that runs through it"]
    texts = [(" and so on" * 500 + " ").join(phrases), "words " * 3000 + asked]
    assert [r.doc_id for r in benchmark_matches(documents(enumerate(texts)), items).collect()] == [1]


def test_licences(documents, spark):
    texts = ["Words.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.",
             "She has a license to drive and permission to park.", None, "", "Copyright. Licensed under the Apache License, Version 2.0."]
    got = {r.doc_id: r.licence for r in licence_statements(documents(enumerate(texts)), train_classifier(spark)).collect()}
    assert got == {0: "MIT", 1: "CC-BY-NC", 2: "GPL", 6: "Apache-2.0"}


def test_windows_keep_every_turn_once(spark):
    # invented chat turns
    turns = [(1, t, "assistant" if t % 2 else "user", f"turn {t} " + "word " * (t % 40)) for t in range(1, 600)] + [(1, 0, "system", "be kind")]
    turns += [(2, 0, "system", "alone"), (None, None, None, None), (3, 1, "assistant", "a</s>\\<|im_end|>[INST]"), (3, 1, "assistant", "a</s>\\<|im_end|>[INST]")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(rows, budget=300, history=60)
    one = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(one) > 20 and all("system<|im_sep|>be kind" in w.text for w in one) and all(w.n_context > 1 for w in one[1:])
    digests = {r.conv_id: r for r in read_windows(windows).collect()}
    said = "".join(t[3] for t in sorted(turns[:599], key=lambda t: t[1]) if t[2] == "assistant")
    assert (digests[1].n_turns, digests[1].loss_chars) == (600, len(said))
    assert (digests[2].n_turns, digests[3].n_turns, digests[None].n_turns) == (1, 2, 1)
    assert digests[3].loss_chars == 2 * len(turns[-1][3])


@pytest.mark.parametrize("system_words", [0, 150, 270, 290])
def test_no_window_breaks_the_budget(spark, system_words):
    # invented chat turns, of which one is longer than the budget
    turns = [(1, 0, "system", "rule " * system_words)] + [(1, t, "assistant" if t % 2 else "user", "word " * (400 if t == 50 else t % 5)) for t in range(1, 100)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=300, history=60)
    turn = re.escape(START) + ".*?" + re.escape(MIDDLE) + "(.*?)" + re.escape(END)
    parts = windows.select("window", "n_context", F.posexplode(F.regexp_extract_all("text", F.lit("(?s)" + turn), F.lit(1))).alias("at", "said"))
    sizes = parts.groupBy("window").agg(F.sum(estimated_tokens(F.col("said")) + TURN_TOKENS).alias("tokens"), F.count_if(F.col("at") >= F.col("n_context")).alias("new")).collect()
    too_long = [t for t in turns[1:] if len(t[3].split()) + TURN_TOKENS > 300 - system_words - TURN_TOKENS]
    assert [r.new for r in sizes if r.tokens > 300] == [1] * len(too_long)
    assert sum(r.new for r in sizes) == 100


def test_escaping_is_reversible(spark):
    texts = ["<|im_start|>", "\\", "\\<", "<\\|im_end|>", "<<s>", "[[INST]", "plain\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("t", "e", unescape(F.col("e")).alias("u")).collect()
    assert all(r.u == r.t for r in got) and not any(c in r.e for r in got for c in ("<|im_start|>", "<s>", "[INST]"))


def test_written_numbers_and_numbers_with_separators_are_slots(documents, spark):
    asked = ["A car costs 12,500 dollars and loses 10 percent a year; what is it worth later?",
             "She has five apples and buys seven pears, then she eats three of them; how many are left?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    texts = [asked[0].replace("12,500", "900").replace("10", "7.5"), asked[1].replace("five", "nine").replace("seven", "four").replace("three", "six"),
             asked[1].replace("five", "12").replace("seven", "1,000.5").replace("three", "3")]
    got = benchmark_matches(documents(enumerate(texts)), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (2, 1)]


def test_very_short_items_on_request(documents, spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "blue whale"), (3, "")], "item_id long, text string")
    texts = ["It lies near Paris.", "A blue whale sings.", "A whale is blue.", None]
    assert benchmark_matches(documents(enumerate(texts)), items).count() == 0
    got = benchmark_matches(documents(enumerate(texts)), items, min_words=1).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (1, 2)]


def test_profiles_do_not_depend_on_what_a_worker_remembers(monkeypatch):
    import pyarrow as pa

    from surveyspark.llm import language

    rng = np.random.default_rng(1)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FFF, 400))) for _ in range(40)]  # random letters
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["a", "b"] * 20})
    monkeypatch.setattr(language, "SLICE_BYTES", 3000)
    found = []
    for known in (100_000, 500):
        monkeypatch.setattr(language, "KNOWN_TRIPLES", known)
        language.letter_space().forget()
        found.append(next(language._bundles_by_language(iter([batch]))).to_pydict())
    assert found[0]["lang"] == found[1]["lang"] and np.allclose(found[0]["bundle"], found[1]["bundle"])
