"""Packing tokenised documents into as few sequences of one length as possible."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.llm.packing import _BYTE_NAMES
from surveyspark.llm.shared import kept_by_worker, saved
from surveyspark.sources.tables import read_table

# The linear program: how often it is solved, its steps, how strongly each step moves the
# prices, and what part of the best worth a configuration needs to take part in a step.
ROUNDS, STEPS, RATE, SLACK = 4, 30, 0.1, 0.999
BATCH_TOKENS = 1 << 20
# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# --- the plan: which lengths share a sequence --------------------------------

def knapsack(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity`` the highest price of lengths that fit it,
    and the place of a length taken there (-1: as with one less room)."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if upto[room]:
            offers = best[room - lengths[: upto[room]]] + prices[: upto[room]]
            at = int(offers.argmax())
            if offers[at] > best[room]:
                best[room], taken[room] = offers[at], at
    return best, taken


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int, steps: int = STEPS) -> dict[tuple[int, ...], float]:
    """Nearly optimal shares of the configuration linear program.

    A configuration is a multiset of lengths that fits one sequence; the program
    covers the count of every length with the least sum of shares.  It is solved by
    multiplicative weights: lengths have prices, and in each step one knapsack
    table names for every length the configuration worth most that holds it.  Those
    worth nearly as much as the best take part in this step, and lengths covered
    faster than the rest get cheaper.  Configurations are places in ``lengths``.
    """
    shares: dict[tuple[int, ...], float] = {}
    covered = np.zeros(len(lengths))
    for _ in range(steps):
        prices = lengths * np.exp(-RATE * (covered - covered.mean()))
        best, taken = knapsack(prices, lengths, capacity)
        worth = best[capacity - lengths] + prices
        chosen = np.flatnonzero(worth >= SLACK * worth.max())
        now = np.zeros(len(lengths))
        step = []
        for at in chosen.tolist():
            config, room = [at], capacity - int(lengths[at])
            while room > 0:
                if taken[room] < 0:
                    room -= 1
                else:
                    config.append(int(taken[room]))
                    room -= int(lengths[taken[room]])
            share = counts[at] / config.count(at)
            step.append((tuple(sorted(config, reverse=True)), share))
            np.add.at(now, config, share)
        part = (now / counts).mean()  # of all counts, which this step covers on average
        covered += now / counts / part
        for config, share in step:
            shares[config] = shares.get(config, 0.0) + share / part / steps
    return shares


def _use(config: tuple[int, ...], most: float, left: np.ndarray) -> int:
    """Take ``config`` from ``left`` up to ``most`` times while its lengths last."""
    places, times = np.unique(config, return_counts=True)
    number = int(min(most, (left[places] // times).min()))
    left[places] -= number * times
    return number


def _best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for what is left: the longest length first, each time with the
    best fit for the room that remains.

    A filling is used as often as its lengths last, so there are at most as many
    fillings as lengths."""
    plan = []
    left = left.copy()
    while left.any():
        config, room, rest = [], capacity, left.copy()
        while True:
            fits = np.flatnonzero(rest[: np.searchsorted(lengths, room, side="right")])
            if not len(fits):
                break
            at = int(fits[-1])
            number = min(int(rest[at]), room // int(lengths[at]))
            config += [at] * number
            rest[at] -= number
            room -= number * int(lengths[at])
        plan.append((tuple(config), _use(tuple(config), np.inf, left)))
    return plan


def whole_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Configurations (lengths in one sequence) with the number of sequences of each;
    every length is used exactly as often as it occurs.

    Shares of the linear program are rounded down to what their lengths allow.  The
    program is then solved again for the pieces left over, a few times, and the rest
    is placed by best fit.  Of these plans the one with the fewest sequences is taken.
    """
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[n] for n in lengths.tolist()], np.int64)
    done: list[tuple[tuple[int, ...], int]] = []
    plans = []
    for _ in range(ROUNDS):
        some = np.flatnonzero(left)
        if len(some):
            shares = fractional_plan(lengths[some], left[some], capacity)
            for config, share in sorted(shares.items(), key=lambda c: (-c[1], c[0])):
                config = tuple(some[list(config)].tolist())
                if number := _use(config, share, left):
                    done.append((config, number))
            plans.append(done + _best_fit(lengths, left, capacity))
    fewest = min(plans, key=lambda plan: sum(n for _, n in plan), default=[])
    return [(lengths[list(config)].tolist(), n) for config, n in fewest]


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Where the n-th piece of each length goes: ranges of n, sorted by length and
    start, with the first sequence and the offset of each."""
    rows, sequence, before = [], 0, {}
    for config, number in plan:
        offset = 0
        for length in config:
            first = before.get(length, 0)
            before[length] = first + number
            rows.append((length, first, sequence, offset))
            offset += length
        sequence += number
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"key": (table[:, 0] << 45) + table[:, 1], "first": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


# --- the pieces ---------------------------------------------------------------

def load_encoder(path: str):
    """An encoder for a tokenizer file of byte-level BPE, which gives the same ids.

    It writes ids straight to a buffer and so is several times as fast as the file's
    own library.  It needs ids in the order of the merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        own = json.load(file)
    special = {t["content"]: t["id"] for t in own["added_tokens"]}
    ids = own["model"]["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in own["model"]["merges"]]
    if own["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path} is no plain byte-level BPE with ids in the order of its merges")
    bytes_of = {chr(name): byte for byte, name in _BYTE_NAMES.items()}
    ranks = {bytes(bytes_of.get(c, ord(c)) for c in token): i for token, i in ids.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(batch: pa.RecordBatch, rows: list[tuple], task: int) -> pa.RecordBatch:
    row, piece, start, length, ids, nth = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
         pa.array(ids, pa.binary()), pa.array([task] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
        ["doc", "piece", "start", "length", "ids", "task", "nth"])


def _cutter(tokenizer_path: str, end_id: int, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of each document, numbered within this task and length.

        Ids take two bytes each where that is enough, until they are placed."""
        encoder = kept_by_worker(f"encoder of {tokenizer_path}", lambda: load_encoder(tokenizer_path))
        task = TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py() or ""
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"), np.uint32(end_id))
                ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
                total = len(ids)
                first = (total - 1) % length + 1  # the first piece is the short one
                for piece, stop in enumerate(range(first, total + 1, length)):
                    start = max(0, stop - length)
                    rows.append((row, piece, start, stop - start, ids[start:stop].tobytes(), seen[stop - start]))
                    seen[stop - start] += 1
                    held += stop - start
                    if held >= BATCH_TOKENS:
                        yield _pieces(batch, rows, task)
                        rows, held = [], 0
            if rows:
                yield _pieces(batch, rows, task)

    return cut


def _placer(places: dict[str, np.ndarray]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(places["key"], (batch.column("length").to_numpy() << 45) + rank, side="right") - 1
            kept = [batch.column(c) for c in ("doc", "piece", "start", "length")]
            ids = [np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes() for i, n in zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())]
            sequence = places["sequence"][at] + rank - places["first"][at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary()), pa.array(sequence), pa.array(places["offset"][at])],
                                             ["doc", "piece", "start", "length", "ids", "sequence_id", "offset"])

    return place


def pack_tightly(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into few sequences of at most ``length`` ids.

    A document stays whole unless it is longer than a sequence; then it is cut
    into pieces of ``length`` ids, of which the first may be shorter.  Only the
    count of pieces of each length reaches the driver, at most ``length`` numbers.
    There a configuration linear program is solved by multiplicative weights and
    rounded (``whole_plan``).  Pieces of one length are alike to the plan, so each
    is placed by its number among them: its number within its task and the counts
    of earlier tasks.  The plan grows with ``length``, never with the documents.

    One row a piece: the id column, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` there.  A null or empty text is the closing id
    alone.  Rows that repeat an id or a text are documents of their own, and an
    empty table gives no pieces.  A task holds one text at a time beside a batch of
    pieces, so a text must fit a worker's memory with its ids, about ten times its
    size.  Executors must find ``tokenizer_path`` on their own disks.
    """
    doc_type = docs.schema[id_col].dataType.simpleString()
    cut = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _cutter(tokenizer_path, end_id, length), f"doc {doc_type}, piece int, start bigint, length bigint, ids binary, task int, nth bigint")
    pieces = saved(cut, "pieces")  # numbers hold for the pieces that were written
    counts = pieces.groupBy("length", "task").count()
    plan = whole_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, length)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).select("doc", "piece", "start", "length", "ids", (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(
        _placer(_places(plan)), f"doc {doc_type}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    ).withColumnRenamed("doc", id_col)


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_tightly(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
