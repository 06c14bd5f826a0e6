"""Telling the language of a text with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from surveyspark.llm.shared import kept_by_worker, slices
from surveyspark.sources.tables import read_table

DIMENSIONS = 512
SYMBOLS = 128  # 0 is a word's edge, a-z have their own, other letters share the rest
KNOWN_TRIPLES = 100_000  # letter triples whose vectors a worker remembers, 50 MB
SLICE_BYTES = 1 << 19  # text read at once; it can add a third as many triples
UNKNOWN = "und"
_GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


class LetterSpace:
    """Vectors of letter triples, and bundles of them for texts.

    Every letter has a random vector of +1 and -1.  A triple binds its letters:
    the first is rotated twice, the second once, and the three are multiplied.
    The seed is fixed, so all workers agree without exchanging vectors.
    """

    def __init__(self) -> None:
        points = np.arange(0x110000)
        self.symbol = np.zeros(0x110000, np.int64)
        letters = np.array([chr(p).isalpha() for p in points])
        self.symbol[letters] = 27 + points[letters] % (SYMBOLS - 27)
        self.symbol[ord("a") : ord("z") + 1] = np.arange(1, 27)
        self.letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.forget()

    def forget(self) -> None:
        self.row = np.full(SYMBOLS**3, -1, np.int32)  # where a triple's vector lies, once it was needed
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)

    @property
    def full(self) -> bool:
        return len(self.vectors) > KNOWN_TRIPLES

    def triples(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the vector rows of its letter triples; empty without a letter."""
        padded = [f" {t.lower()} " for t in texts]
        symbols = self.symbol[np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.cumsum([len(t) for t in padded])
        starts = np.append(0, ends[:-1])
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0  # a run of other characters is one edge
        keep[starts] = True
        place = np.append(0, np.cumsum(keep))
        symbols = symbols[keep]
        codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        rows = self.row[codes]
        if (new := np.unique(codes[rows < 0])).size:
            a, b, c = new // SYMBOLS**2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
            bound = np.roll(self.letters[a], 2, 1) * np.roll(self.letters[b], 1, 1) * self.letters[c]
            self.row[new] = np.arange(len(self.vectors), len(self.vectors) + len(new))
            self.vectors = np.concatenate([self.vectors, bound])
            rows = self.row[codes]
        for start, end in zip(place[starts], place[ends], strict=True):
            yield rows[start : max(start, end - 2)]

    def bundle(self, counts: np.ndarray) -> np.ndarray:
        """The sum of the triples' vectors, each times its count."""
        used = np.flatnonzero(counts)
        return counts[used].astype(np.float32) @ self.vectors[used].astype(np.float32)


def letter_space() -> LetterSpace:
    """The worker's letter space, built once and kept between tasks."""
    return kept_by_worker("letters", LetterSpace)


def _bundles_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bundle for each language that a task has seen."""
    space, counts, bundles = letter_space(), {}, {}

    def add_up() -> None:
        for name, found in counts.items():
            bundles[name] = bundles.get(name, 0) + space.bundle(found).astype(np.float64)
        counts.clear()

    for batch in slices(batches, "text", SLICE_BYTES):
        if space.full:
            add_up()
            space.forget()
        names = batch.column("lang").to_pylist()
        for name, rows in zip(names, space.triples(batch.column("text").to_pylist()), strict=True):
            known = counts.get(name, np.zeros(0, np.int64))
            found = np.bincount(rows, minlength=len(known))
            found[: len(known)] += known
            counts[name] = found
    add_up()
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(bundles), pa.string()), pa.array(list(bundles.values()), pa.list_(pa.float64()))], ["lang", "bundle"])


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype of length 1 for each language."""

    languages: list[str]
    prototypes: np.ndarray

    def guess(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score``: the language whose prototype
        has the highest cosine with the text's bundle, and that cosine (0 if
        negative).  A text that is null or has no letter is ``und`` with score 0."""
        languages, prototypes = self.languages, self.prototypes

        def guessed(texts: pa.Array) -> pa.Array:
            space, names, scores = letter_space(), [], []
            for batch in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", SLICE_BYTES):
                if space.full:
                    space.forget()
                for rows in space.triples([x or "" for x in batch.column(0).to_pylist()]):
                    if not len(rows) or not languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    vector = space.bundle(np.bincount(rows))
                    likeness = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                    best = int(np.argmax(likeness))
                    names.append(languages[best])
                    scores.append(float(min(1.0, max(0.0, likeness[best]))))
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

        guessed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return arrow_udf(guessed, _GUESS)(text)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Bundle all texts of each language into its prototype.

    Rows without a text or a language are left out; repeated rows count each
    time.  Tasks add up their own texts first, so the driver receives a few
    hundred numbers for each language, however large the corpus is.  Without
    any labelled row there are no profiles, and every guess is ``und``.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    summed = (
        labelled.mapInArrow(_bundles_by_language, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle").alias("at", "value"))
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("bundle"))
        .orderBy("lang").collect()
    )
    vectors = {r.lang: np.array([x.value for x in r.bundle]) for r in summed}
    vectors = {k: v / n for k, v in vectors.items() if (n := np.linalg.norm(v)) > 0}
    return LanguageProfiles(list(vectors), np.array(list(vectors.values()), np.float32).reshape(-1, DIMENSIONS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language, from profiles learnt on three of four
    labelled documents; ``held_out`` marks the fourth."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), profiles.guess(F.col("text")).alias("guess")).select("doc_id", "held_out", "guess.lang_pred", "guess.score")
