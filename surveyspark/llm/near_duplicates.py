"""Finding documents whose word shingles are nearly the same."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.components import connected_components
from surveyspark.llm.shared import raw_text, saved, slices
from surveyspark.sources.tables import read_table

BAND_ROWS = 5
MISSED = 1e-5  # chance that banding misses a pair which is just similar enough
FILTER_BITS = 1 << 26  # of the bitmap that marks candidates, 8 MB on every machine
SKETCHED_BYTES = 1 << 19  # text sketched at once; hashing needs some eighty times its size
BLOCK = 1024  # documents of one side when members of a large group are compared

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and how many words precede each text."""
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]  # words don't reach over the border of two texts
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _powers(_STEP, len(data)), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _powers(_STEP_BACK, len(data))[start]
    return _mixed(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text as 64-bit hashes.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text with
    fewer words has its whole sequence as the only shingle; one without words
    has none.
    """
    data, offsets = raw_text(texts)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    words, first = _words(data, offsets)
    count = max(0, len(words) - width + 1)
    rolling = np.zeros(count, np.uint64)
    for at in range(width):
        rolling = rolling * np.uint64(_STEP) + words[at : at + count]
    rolling = _mixed(rolling)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(rolling[a : b - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            whole = 0
            for word in words[a:b].tolist():
                whole = (whole * _STEP + word) % (1 << 64)
            out.append(_mixed(np.array([whole + b - a], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def band_count(similarity: float) -> int:
    """Bands of ``BAND_ROWS`` minima needed to miss at most ``MISSED`` of the pairs."""
    return math.ceil(math.log(MISSED) / math.log1p(-(similarity**BAND_ROWS)))


def minima(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """The lowest value of each of ``hashes`` universal hash functions over each
    set; no set may be empty."""
    numbers = np.random.default_rng(11).integers(0, 1 << 63, (hashes, 2), np.uint64)
    joined = np.concatenate(sets)
    starts = np.append(0, np.cumsum([len(s) for s in sets])[:-1])
    out = np.empty((len(sets), hashes), np.uint64)
    for at, (factor, shift) in enumerate(numbers):
        out[:, at] = np.minimum.reduceat(joined * (factor | np.uint64(1)) + shift, starts)
    return out


def _sketcher(width: int, bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SKETCHED_BYTES):
            sets = shingle_sets(batch.column("text"), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            prints = np.zeros((len(sets), 2), np.uint64)
            keys: list = [None] * len(sets)
            if full:
                some = [sets[i] for i in full]
                lows = minima(some, bands * BAND_ROWS).reshape(len(some), bands, BAND_ROWS)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), lows.shape[:2]).copy()
                for at in range(BAND_ROWS):
                    key = _mixed(key * np.uint64(_STEP) + lows[:, :, at])
                for row, s, k in zip(full, some, key.view(np.int64), strict=True):
                    prints[row] = _mixed(s + np.uint64(1)).sum(), np.bitwise_xor.reduce(_mixed(s ^ np.uint64(_STEP)))
                    keys[row] = k
            signed = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(signed[:, 0]), pa.array(signed[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return sketch


def _linker(width: int, percent: int):
    def link(group: pa.Table) -> pa.Table:
        """Links that join similar documents of one group into trees.

        Pairs whose signatures agree too little to be similar are left out; of the
        others the likeliest come first, and each is decided on the full sets,
        unless earlier links already connect it.
        """
        sets = shingle_sets(pa.concat_arrays(group.column("text").chunks), width)
        full = [i for i, s in enumerate(sets) if len(s)]  # a repeated id may bring an empty text along
        sets = [sets[i] for i in full]
        ids = group.column("doc_id").take(full).to_pylist()
        side = np.array(group.column("side").take(full).to_pylist())
        across = len(set(side.tolist())) > 1
        pairs = []
        if len(ids) > 2:
            hashes = 128
            low = minima(sets, hashes)
            share = percent / 100
            least = hashes * (share - 5 * math.sqrt(share * (1 - share) / hashes))
            for i in range(len(ids) - 1):
                agree = (low[i + 1 :] == low[i]).sum(axis=1)
                near = np.flatnonzero((agree >= least) & ((side[i + 1 :] != side[i]) | (not across)))
                pairs.append(np.stack([np.full(len(near), i), near + i + 1, agree[near]], 1))
            pairs = np.concatenate(pairs)
            pairs = pairs[np.argsort(-pairs[:, 2], kind="stable"), :2]
        else:
            pairs = np.array([[0, 1]] if len(ids) == 2 else []).reshape(-1, 2).astype(int)
        root = np.arange(len(ids))
        links = []
        for i, j in pairs.tolist():
            if root[i] == root[j]:
                continue
            small, large = sorted((len(sets[i]), len(sets[j])))
            if 100 * small < percent * large:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= percent * (small + large - shared):
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
        return pa.table({"u": pa.array([x for x, _ in links], pa.int64()), "v": pa.array([x for _, x in links], pa.int64())})

    return link


def _mostly_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``wanted``, and a few others.

    The keys are marked in a bitmap of ``FILTER_BITS`` that all machines get, so rows
    that surely match nothing stay out of the shuffle of an exact join."""
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    position = F.bitmap_bit_position(slot)
    marks = wanted.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(F.bitmap_construct_agg(position).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.bit_get(byte, (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("page")).where(marked).drop("page", "marks")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` % of their word shingles.

    Documents are linked when 100 * intersection >= percent * union of their sets
    of ``width``-word shingles; groups are what links connect.  One row a document:
    ``doc_id``, ``n_shingles``, ``component_id`` (lowest id of its group) and
    ``kept`` (whether it is that id).

    1. Each text is reduced to minima of many universal hash functions, in bands.
       Texts with one and the same set continue as a single document.
    2. Documents that agree in a whole band are candidates.  Each is tied to the
       lowest of its bucket only, so a large bucket makes no pairs, and the
       candidates fall into groups.
    3. Members of a group are compared with each other in blocks on signatures and
       then on full sets, and the links found are connected once more.

    A similar pair is overlooked with a chance below ``MISSED``.  Texts that are
    null or have no word are linked with nothing.  Ids are integers; rows without
    an id stay alone and are kept, with a null ``component_id``.  Rows that repeat
    an id count as one node of the graph.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(texts.mapInArrow(_sketcher(width, band_count(percent / 100)), "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>"), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    able = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = able.groupBy(*same).agg(F.min("doc_id").alias("node"))

    banded = able.join(nodes, same).where("doc_id = node").select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center < last").select("band", "center")
    candidates = saved(connected_components(banded.join(buckets, "band").where("node > center").select("node", "center")), "candidates")

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = candidates.join(blocks, "component").withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(F.col("node").alias("doc_id"), "component", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    links = _mostly_among(texts, candidates.select(F.col("node").alias("doc_id")), "doc_id").join(members, "doc_id").groupBy("component", "low", "high").applyInArrow(_linker(width, percent), "u bigint, v bigint")

    found = connected_components(links)
    groups = nodes.join(found, nodes.node == found.node, "left").select(*same, F.coalesce("component", nodes.node).alias("group_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("bands").join(groups, same, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, percent=85)
