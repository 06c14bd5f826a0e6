"""Linking embeddings that point in nearly the same direction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.components import connected_components
from surveyspark.llm.shared import saved
from surveyspark.sources.tables import read_table

TILE = 2048  # vectors on one side of a tile product
ROWS = 256  # rows of a product held at once


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the scale of each, and the exact length of
    what rounding removed from each."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)


def _comparer(min_cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Count each vector's links in one tile product, and give links that
        join the linked ones into trees."""
        side = group.column("side").to_numpy()
        order = np.argsort(side, kind="stable")
        across = side[order[0]] != side[order[-1]]
        cut = int(np.searchsorted(side[order], side[order[-1]])) if across else 0
        nodes = group.column("node").to_numpy()[order]
        copies = group.column("copies").to_numpy()[order]
        width = len(group.column("vector")[0])
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in group.column("vector").chunks])
        units = flat.reshape(-1, width).astype(np.float64)[order]
        units /= np.abs(units).max(axis=1)[:, None]  # keeps squares of tiny and huge numbers finite
        units /= np.linalg.norm(units, axis=1)[:, None]
        codes, scale, error = quantise(units)
        # whole numbers below 2**24 are exact in float32, which multiplies fastest
        kind = np.float32 if width * 127 * 127 < 1 << 24 else np.float64
        codes = codes.astype(kind)
        links = np.zeros(len(nodes), np.int64)
        root = np.arange(len(nodes))
        trees: list[tuple[int, int]] = []
        for start in range(0, cut if across else len(nodes), ROWS):
            stop = min(start + ROWS, cut if across else len(nodes))
            first = cut if across else start
            near = (codes[start:stop] @ codes[first:].T) * scale[start:stop, None] * scale[None, first:]
            # |u.v - estimate| <= |e_u| |v| + |u - e_u| |e_v|
            near += error[start:stop, None] + (1 + error[start:stop, None]) * error[None, first:]
            left, right = np.nonzero(near >= min_cosine - 1e-5)
            left, right = left + start, right + first
            left, right = left[left < right], right[left < right]
            for at in range(0, len(left), 1 << 16):
                u, v = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
                linked = np.einsum("ij,ij->i", units[u], units[v]) >= min_cosine
                u, v = u[linked], v[linked]
                np.add.at(links, u, copies[v])
                np.add.at(links, v, copies[u])
                apart = root[u] != root[v]
                while apart.any():  # join two trees at a time until these links join none
                    u, v = u[apart], v[apart]
                    trees.append((int(nodes[u[0]]), int(nodes[v[0]])))
                    root[root == root[v[0]]] = root[u[0]]
                    apart = root[u] != root[v]
        found = np.flatnonzero(links)
        return pa.table({
            "node": pa.array([*nodes[found].tolist(), *(u for u, _ in trees)], pa.int64()),
            "linked": pa.array([None] * len(found) + [v for _, v in trees], pa.int64()),
            "n_links": pa.array([*links[found].tolist(), *[0] * len(trees)], pa.int64()),
        })

    return compare


def linked_vectors(vectors: DataFrame, min_cosine: float, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine is at least ``min_cosine``.

    One row a vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (lowest id reachable over links) and ``kept`` (whether it is
    that id).

    Equal vectors are first joined into one with a count, so copies cost nothing
    more.  The rest of a group is dealt into tiles, and each pair of tiles is one
    task: an int8 product with an upper bound of its rounding error rules out
    almost all pairs, and the others are decided in double precision.  A task
    returns counts and the links of a spanning tree, never all pairs.

    Vectors that are null, zero, or hold a null or a number that is not finite
    are linked with nothing, as are those without a group or of another length.
    Rows without an id stay alone.  Rows that repeat an id are told apart while
    comparing, and share their component.
    """
    part = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("group"))
    usable = F.col("vec_id").isNotNull() & F.col("group").isNotNull() & F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn("width", F.size("vector"))
    distinct = saved(rows.where("usable").groupBy("group", "width", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    tiles = distinct.groupBy("group", "width").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    side = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = distinct.join(tiles, ["group", "width"]).withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("group", "width", "vector", "node", "copies", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    found = saved(dealt.groupBy("group", "width", "low", "high").applyInArrow(_comparer(min_cosine), "node bigint, linked bigint, n_links bigint"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    components = connected_components(found.where("linked is not null").select("node", "linked"))
    known = distinct.join(counts, "node", "left").join(components, "node", "left").select("group", "width", "vector", "node", "copies", "others", "component")
    return (
        rows.join(known.withColumn("usable", F.lit(True)), ["usable", "group", "width", "vector"], "left")
        .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("component", "node", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), 0.98)
