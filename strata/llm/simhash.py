"""SimHash near-duplicates through a hierarchical index over Gray-ordered fingerprints.

Fingerprints within ``distance`` bits agree wholly on at least one of ``distance + 1`` bit bands, so every close
pair meets in the group of some band value. Groups are dealt out by that value, and in each the fingerprints are
sorted by Gray rank, which puts those that differ in few bits side by side. Upper nodes hold the bits on which all
their fingerprints agree; walking down pairs of nodes adds up the differing agreed bits and drops a pair of whole
groups as soon as they exceed the limit.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import components, per_text, written

SEED = 42
FAN = 8
#: Pairs of nodes compared at a time, and fingerprints gathered before whole groups are searched.
PAIRS = 1 << 20
GATHER = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = list(accumulate(map(len, words), lambda at, size: at + size + 1))
    starts = [0, *(x + 1 for x in ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [line[a:b] for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1:])], repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``fp`` (long) of every row, with the columns named in ``also``."""
    column = per_text(lambda: lambda texts: [fingerprint(t, shingle) for t in texts], T.LongType())
    return docs.select("doc_id", column(F.col("text")).alias("fp"), *also)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each word in the reflected Gray code."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def roots(n: int, a: np.ndarray, b: np.ndarray, parent: np.ndarray | None = None) -> np.ndarray:
    """Smallest position linked with each of ``n`` positions, going on from ``parent``."""
    p = np.arange(n) if parent is None else parent
    while len(a):
        ra, rb = p[a], p[b]
        open_ = ra != rb
        if not open_.any():
            break
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(p, np.maximum(ra, rb), np.minimum(ra, rb))
        while (q := p[p]).tobytes() != p.tobytes():
            p = q
    return p


def close_groups(key: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """Smallest position reachable from each fingerprint by links within its key; rows sorted by key, then Gray rank."""
    n = len(fp)
    near = [(np.flatnonzero((key[k:] == key[:-k]) & (np.bitwise_count(fp[k:] ^ fp[:-k]) <= distance)), k) for k in range(1, min(FAN, n - 1) + 1)]
    p = roots(n, np.concatenate([i for i, _ in near] or [np.zeros(0, int)]), np.concatenate([i + k for i, k in near] or [np.zeros(0, int)]))
    ones, zeros, low, high = fp, ~fp, key, key
    levels = [(ones, zeros, low, high)]
    while len(ones) > FAN:
        cuts = np.arange(0, len(ones), FAN)
        ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
        low, high = low[cuts], high[np.minimum(cuts + FAN, len(high)) - 1]
        levels.append((ones, zeros, low, high))
    top = np.arange(len(ones))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    stack = [(len(levels) - 1, a[a <= b], b[a <= b])]
    while stack:
        level, a, b = stack.pop()
        ones, zeros, low, high = levels[level]
        differ = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        keep = (differ <= distance) & (low[b] <= high[a])
        a, b = a[keep], b[keep]
        if level == 0:
            p = roots(n, a, b, p)
            continue
        # A pair of groups that one component already holds whole has nothing left to link.
        width = FAN ** level
        cuts = np.arange(0, n, width)
        least, most = np.minimum.reduceat(p, cuts), np.maximum.reduceat(p, cuts)
        done = (least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])
        a, b = a[~done], b[~done]
        below = len(levels[level - 1][0])
        for at in range(0, len(a), PAIRS // FAN ** 2):
            x, y = a[at:at + PAIRS // FAN ** 2], b[at:at + PAIRS // FAN ** 2]
            x = (x[:, None, None] * FAN + np.arange(FAN)[:, None] + np.zeros(FAN, int)).ravel()
            y = (y[:, None, None] * FAN + np.arange(FAN) + np.zeros((FAN, 1), int)).ravel()
            fits = (x <= y) & (y < below) & (x < below)
            stack.append((level - 1, x[fits], y[fits]))
    return p


def _links(distance: int):
    """Links of each fingerprint's node with the first of its local group, from rows sorted by band value."""

    def search(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, fp, node = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((gray_rank(fp), key))
        key, fp, node = key[order], fp[order], node[order]
        p = close_groups(key, fp, distance)
        linked = p != np.arange(len(p))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[p[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            key, fp, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            fp = fp.view(np.uint64)
            if held and size + len(key) > GATHER and len(key):
                cut = int(np.searchsorted(key, held[-1][0][-1], "right"))  # groups stay whole
                if cut < len(key):
                    yield search([*held, (key[:cut], fp[:cut], node[:cut])])
                    held, size, key, fp, node = [], 0, key[cut:], fp[cut:], node[cut:]
            if len(key):
                held.append((key, fp, node))
                size += len(key)
        if held:
            yield search(held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fp`` (long) and ``component_id``, the smallest doc_id reachable by fingerprint links.

    Null and empty texts have fingerprint 0 and link like any other. A row without doc_id gets the component of
    its fingerprint, null if no row of that fingerprint has an id. Repeated rows are returned as often as given. Columns
    named in ``also`` are carried along.
    """
    rows = written(fingerprints(docs, shingle, also), "fingerprints")
    nodes = written(rows.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "fingerprint-nodes")
    bands, at = [], 0
    for i in range(distance + 1):
        width = (64 - at) // (distance + 1 - i)
        part = F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1))
        bands.append(part + F.lit(i << 58))
        at += width
    spread = nodes.select(F.explode(F.array(*bands)).alias("key"), "fp", "node").repartition("key").sortWithinPartitions("key")
    groups = components(spread.mapInArrow(_links(distance), "a long, b long"))
    named = nodes.join(groups, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return rows.join(named, "fp", "left").select("doc_id", "fp", "component_id", *also)


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Different texts that share a doc_id are judged apart. Rows without doc_id belong to the group of their fingerprint, and
    one of them stays where no row of it has an id.
    """
    marked = docs.withColumn("_text", F.xxhash64("text"))
    found = near_duplicates(marked, shingle, distance, also=["_text"])
    alone = F.when(F.col("component_id").isNull(), F.col("fp"))
    first = found.groupBy("component_id", alone).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_text")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first._text").alias("_own"))
    kept = marked.join(first, marked["doc_id"].eqNullSafe(F.col("_id")) & (marked["_text"] == F.col("_own")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)
