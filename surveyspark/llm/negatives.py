"""Mining hard negatives: rows of another label that score close to an anchor's positives."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyspark.llm.shared import saved

FIT_SAMPLE = 20_000  # anchors, lowest hashes first, on which cluster centres are fitted
MEMBERS = 8192  # most anchors that walk a list together
LIST_BYTES = 64 << 20  # vectors of one part of a list, in double precision
STEP = 64  # candidates read first from a list; each step reads twice as many
PRODUCT = 1 << 21  # most scores held at once
_KEYS = ["kind", "width", "cluster", "part"]


def fit_centres(units: np.ndarray, number: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``number`` groups of directions (k-means on the sphere)."""
    centres = units[:: max(1, len(units) // number)][:number].copy()
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        for at in range(len(centres)):
            total = units[nearest == at].sum(axis=0)
            if np.linalg.norm(total) > 0:
                centres[at] = total / np.linalg.norm(total)
    return centres


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(-1, width)


def upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate a number that, times the length of any member, is no less
    than their inner product.

    No member lies farther than the cluster's radius from its centre, so the angle
    between a member and a candidate is at least that of the candidate to the centre
    less the radius."""
    centre = members.mean(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    radius = np.arccos(np.clip(_unit(members) @ centre, -1, 1)).max()
    away = np.arccos(np.clip(_unit(candidates) @ centre, -1, 1)) - radius
    return np.linalg.norm(candidates, axis=1) * (np.cos(np.maximum(away, 0)) + 1e-6)  # rounding included


def _walker(best: int, same: bool):
    def walk(members: pa.Table, candidates: pa.Table) -> pa.Table:
        """The ``best`` candidates of this part for each request of each member."""
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        width = len(members.column("vector")[0]) if members.num_rows else 0
        if members.num_rows and candidates.num_rows and width:
            vectors, labels = _matrix(members.column("vector"), width), members.column("label").to_numpy()
            ids = members.column("id").to_numpy()
            requests = members.column("requests").combine_chunks()
            owner = np.repeat(np.arange(len(ids)), np.diff(requests.offsets.to_numpy()))
            requests = requests.flatten()
            low, high = requests.field("low").to_numpy(), requests.field("high").to_numpy()
            others = _matrix(candidates.column("vector"), width)
            bounds = upper_bounds(vectors, others)
            order = np.argsort(-bounds, kind="stable")  # the list that all members share
            other_ids, other_labels = candidates.column("id").to_numpy(), candidates.column("label").to_numpy()
            sizes = np.linalg.norm(vectors, axis=1)
            worst = low.astype(np.float64)  # no lower score is of use to a request
            held = np.zeros((3, 0), np.int64)  # request, score and id of the best so far
            start, step = 0, STEP
            walking = np.arange(len(owner))
            while start < len(order):
                # certified: whatever follows scores less than what the request holds
                walking = walking[sizes[owner[walking]] * bounds[order[start]] >= worst[walking]]
                if not len(walking):
                    break
                read = order[start : start + max(1, min(step, PRODUCT // len(walking)))]
                start, step = start + len(read), 2 * step
                rows, place = np.unique(owner[walking], return_inverse=True)
                scores = vectors[rows] @ others[read].T
                usable = (labels[rows, None] == other_labels[None, read]) == same
                usable &= ids[rows, None] != other_ids[None, read]
                scores = scores[place]
                at, column = np.nonzero(usable[place] & (scores >= worst[walking, None]) & (scores <= high[walking, None]))
                new = np.stack([walking[at], scores[at, column].astype(np.int64), other_ids[read[column]]])
                held = np.concatenate([held, new], axis=1)
                held = held[:, np.lexsort((held[2], -held[1], held[0]))]
                first = np.searchsorted(held[0], held[0])
                held = held[:, np.arange(held.shape[1]) - first < best]
                full = np.flatnonzero(np.bincount(held[0], minlength=len(owner)) == best)
                last = np.searchsorted(held[0], full, side="right") - 1
                worst[full] = held[1][last]
            found.append((requests.field("request").to_numpy()[held[0]], ids[owner[held[0]]], held[2], held[1]))
        request, anchor, other, score = found[-1] if len(found) > 1 else (np.zeros(0, np.int64),) * 4
        return pa.table({"anchor_id": anchor, "request": request, "other_id": other, "score": score})

    return walk


def _nearest(anchors: DataFrame, rows: DataFrame, best: int, same: bool, parts: int) -> DataFrame:
    """Per anchor and request the ``best`` rows by score, ties by the smaller id.

    ``anchors`` hold ``requests`` (a number with the lowest and highest score of use).
    Rows of the anchor's label are wanted if ``same`` holds, else all others."""
    kind = F.col("label") if same else F.lit(0).cast("long")
    part = F.sequence(F.lit(0), F.lit(parts - 1))
    members = anchors.select(kind.alias("kind"), "width", "cluster", F.explode(part).alias("part"), "id", "label", "vector", "requests")
    clusters = [r[0] for r in anchors.select("cluster").distinct().collect()]  # as many as centres and their blocks
    if not clusters:
        clusters = [0]
    lists = rows.select(kind.alias("kind"), "width", F.explode(F.lit(clusters).cast("array<int>")).alias("cluster"),
                        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "label", "vector")
    found = members.groupBy(*_KEYS).cogroup(lists.groupBy(*_KEYS)).applyInArrow(
        _walker(best, same), "anchor_id bigint, request bigint, other_id bigint, score bigint")
    ranked = Window.partitionBy("anchor_id", "request").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)


def _clustered(anchors: DataFrame) -> DataFrame:
    """Give anchors of similar direction one ``cluster`` number; a cluster of more
    than ``MEMBERS`` anchors is dealt into blocks with numbers of their own."""
    count = anchors.count()
    sample = anchors.orderBy(F.xxhash64("id")).limit(FIT_SAMPLE).select("vector", "width").toPandas()
    centres = {
        int(width): fit_centres(_unit(np.stack(own["vector"].to_numpy()).astype(np.float64)), max(1, round(math.sqrt(count) / 4)))
        for width, own in sample.groupby("width") if width
    }

    @F.pandas_udf("int")
    def nearest(vectors):
        return vectors.map(lambda v: int((centres[len(v)] @ v).argmax()) if len(v) in centres else 0)

    placed = saved(anchors.withColumn("centre", nearest("vector")), "anchors")
    sizes = placed.groupBy("centre").count().collect()
    blocks, first = [1] * (max([r["centre"] for r in sizes], default=0) + 1), []
    for r in sizes:
        blocks[r["centre"]] = math.ceil(r["count"] / MEMBERS)
    for at in range(len(blocks)):
        first.append(sum(blocks[:at]))
    at = F.col("centre") + 1
    block = F.pmod(F.xxhash64("id"), F.element_at(F.lit(blocks), at))
    return placed.withColumn("cluster", (F.element_at(F.lit(first), at) + block).cast("int")).drop("centre")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label
    that score from ``percent[0]`` to ``percent[1]`` per cent of the positive.

    A score is the inner product with the anchor, of components rounded down to
    steps of 1/``scale``, as a whole number.  Positives are the other rows of the
    anchor's label with the highest scores.  Ties go to the smaller id.  One row a
    negative: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Anchors of similar direction form a cluster.  For each cluster the candidates
    are sorted once by an upper bound of their score with any member.  Every member
    walks that list and stops when the next bound is below what it holds, which
    proves its result.  Lists are dealt into parts of bounded size that tasks walk
    by themselves, and only each part's best rows meet.  The number of clusters
    grows with the root of the number of anchors; their centres are fitted on at
    most ``FIT_SAMPLE`` anchors, which affects speed alone.

    Rows take no part without an id, label or vector, with an empty vector, or with
    a component that is null or not finite; nor do vectors of another length score
    with each other.  Of rows that share an id, that with the lowest label and
    vector counts.  An empty table gives no rows.  Scores are exact below 2**53.
    """
    part = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(part) > 0) & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(part, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"))).alias("row")
    rows = saved(vectors.where(usable).groupBy(F.col(id_col).cast("long").alias("id")).agg(one).select("id", "row.*").withColumn("width", F.size("vector")), "vectors")
    total = rows.agg(F.count("*").alias("n"), F.max("width").alias("width")).first()
    parts = max(1, math.ceil(total["n"] * (total["width"] or 0) * 8 / LIST_BYTES))
    anchors = _clustered(rows.where("anchor"))

    def request(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("long").alias("request"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    any_score = F.array(request(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    close = _nearest(anchors.withColumn("requests", any_score), rows, positives, True, parts)
    close = saved(close.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * p / 100 for p in percent)
    wanted = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(request(F.col("positive_id"), F.ceil(low), F.floor(high))).alias("requests"))
    far = _nearest(anchors.join(wanted, "id"), rows, negatives, False, parts).withColumnRenamed("request", "positive_id")
    return far.join(close, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
