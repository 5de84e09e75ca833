"""Near-duplicate vectors through a pivot-permutation index.

A few vectors of the corpus serve as pivots, no two of them near copies of each other. Each vector is described by its nearest pivots in order, and is listed
under the first of them. Vectors that meet in a list and share enough of their nearest pivots are compared exactly.
Long lists are compared block by block in tasks of their own, and tasks return counts and local groups instead of
pairs, so groups of thousands of near copies stay cheap to hold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import components, slices, written
from strata.llm.simhash import roots

#: Nearest pivots that describe a vector, those it is listed under, and those a pair must share.
NEAREST, LISTED, SHARED = 10, 5, 2
BLOCK = 2048
ROWS = 512


def pivot_count(vectors: int) -> int:
    """A power of two near the square root of the number of vectors, 64 to 4096."""
    return int(2 ** np.clip(np.round(np.log2(max(1, vectors)) / 2), 6, 12))


def apart(points: np.ndarray, threshold: float) -> np.ndarray:
    """The unit vectors of ``points`` without those close to an earlier one that stays.

    A large group of near copies would supply many pivots, and which of them are nearest to a member would be chance.
    With one pivot for the group, all members share it. Vectors linked through a common neighbour have a cosine of
    about ``threshold`` squared, so that is where pivots count as close.
    """
    stays = np.ones(len(points), bool)
    for i in range(len(points)):
        if stays[i]:
            stays[i + 1:] &= points[i + 1:] @ points[i] < threshold * threshold
    return points[stays]


def _nearest(pivots: np.ndarray, nearest: int):
    kind = pa.list_(pa.int32())

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def run(vectors: pa.Array) -> pa.Array:
        parts = []
        for rows in slices(vectors, 4096):
            x = np.array(rows, float)
            x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ pivots.T
            parts.append(pa.array(np.argsort(-x, axis=1, kind="stable")[:, :nearest].astype(np.int32).tolist(), kind))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run


def _marks(near: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """One row for each of ``near`` with a 1 for every pivot that is ``chosen`` in it."""
    names, at = np.unique(near[chosen], return_inverse=True)
    marks = np.zeros((len(near), len(names)), np.float32)
    marks[np.nonzero(chosen)[0], at] = 1
    return marks


def _compare(threshold: float, listed: int, shared: int):
    """Counts of links and local groups for one pair of blocks of one pivot's list."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node, many, block = (np.array(table[c]) for c in ("node", "many", "block"))
        near = np.array(table["near"].to_pylist(), np.int32).reshape(len(node), -1)
        x = np.array(table["embedding"].combine_chunks().flatten(), float).reshape(len(node), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        pivot, low, high = table["pivot"][0].as_py(), table["low"][0].as_py(), table["high"][0].as_py()
        has = _marks(near, near >= 0)
        # A pair meets in every list that both are under; it counts in the one with the smallest number.
        earlier = _marks(near[:, :listed], near[:, :listed] < pivot)
        needed = min(shared, near.shape[1])
        links, p = np.zeros(len(node), np.int64), np.arange(len(node))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        for start in range(0, len(left), ROWS):
            own = left[start:start + ROWS]
            close = x[own] @ x[right].T >= threshold
            if low == high:
                close &= own[:, None] < right
            if not close.any():
                continue
            close &= (has[own] @ has[right].T >= needed) & (earlier[own] @ earlier[right].T == 0)
            links[own] += (close @ many[right].astype(float)).astype(np.int64)
            links[right] += (many[own].astype(float) @ close).astype(np.int64)
            i, j = np.nonzero(close)
            p = roots(len(p), own[i], right[j], p)
        found = links > 0
        return pa.table({"node": node[found], "root": node[p[found]], "links": links[found]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, pivots: int | None = None, nearest: int = NEAREST, listed: int = LISTED, shared: int = SHARED) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Returns vec_id, n_links, component_id (the
    smallest linked vec_id, its own included) and kept (whether that is its own), one row for each given. A vector that
    is null, zero or not finite throughout, and one without label or vec_id, has no links. Only vectors of equal length
    are compared. ``pivots``: how many vectors, picked by a hash of their id, may serve as reference points; near copies among them
    do not.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    usable = F.coalesce((size > 0) & (size < float("inf")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = written(vectors.select("vec_id", "label", "embedding", usable.alias("usable"), F.size("embedding").alias("dims"), F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g")), "vectors")
    same = ["label", "dims", "h", "g"]
    groups = rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("many"), F.first("embedding").alias("embedding"))
    groups = written(groups, "vector-groups")
    parts = []
    for row in groups.groupBy("dims").agg(F.count("*").alias("n")).orderBy("dims").collect():
        own = groups.where(F.col("dims") == row["dims"])
        points = own.orderBy(F.xxhash64("node"), "node").limit(pivots or pivot_count(row["n"])).select("embedding").collect()
        points = np.array([r[0] for r in points], float)
        points = apart(points / np.linalg.norm(points, axis=1, keepdims=True), threshold)
        parts.append(own.withColumn("near", _nearest(points, nearest)("embedding")))
    nodes = rows.where("usable").select("vec_id", *same)
    if not parts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexed = parts[0]
    for part in parts[1:]:
        indexed = indexed.unionByName(part)
    entries = written(indexed.withColumn("pivot", F.explode(F.slice("near", 1, listed))), "pivot-lists")
    lists = entries.groupBy("label", "dims", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = entries.join(lists, ["label", "dims", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("label", "dims", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "many", "near", "embedding")
    found = written(dealt.groupBy("label", "dims", "pivot", "low", "high").applyInArrow(_compare(threshold, listed, shared), "node long, root long, links long"), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node")
    named = groups.select(*same, "node", "many").join(linked, "node", "left").select(*same, (F.col("many") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    good = nodes.join(named, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.unionByName(alone).select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
