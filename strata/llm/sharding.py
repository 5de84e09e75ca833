"""Shards of nearly equal bytes, by Karmarkar-Karp differencing over groups of equal texts.

A group is never divided. Each starts as a partial partition: its bytes in one subset, nothing in the others. The two
partial partitions with the largest spread are combined again and again, the heaviest subset of one with the lightest
of the other, until one is left. Groups are differenced in chunks; each chunk leaves one partial partition, and those
are differenced in the same way, so neither a task nor the driver holds more than one chunk.
"""

from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import running_total, written

CHUNK = 1 << 15


def difference(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions (rows of subset sums) into one.

    Returns for each row where each of its subsets went, and the sums of the result.
    """
    n, k = parts.shape
    sums, joined = [row.tolist() for row in parts], []
    heap = [(min(s) - max(s), i) for i, s in enumerate(sums)]
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        _, b = heap[0]
        down = sorted(range(k), key=sums[a].__getitem__, reverse=True)
        up = sorted(range(k), key=sums[b].__getitem__)
        total = [sums[a][x] + sums[b][y] for x, y in zip(down, up)]
        sums[a] = sums[b] = None
        joined.append((a, b, down, up))
        sums.append(total)
        heapreplace(heap, (min(total) - max(total), len(sums) - 1))
    went = {len(sums) - 1: list(range(k))}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, down, up = joined[node - n]
        to = went.pop(node)
        went[a], went[b] = [0] * k, [0] * k
        for place, x, y in zip(to, down, up):
            went[a][x] = went[b][y] = place
    return np.array([went[i] for i in range(n)], np.int32).reshape(n, k), np.array(sums[-1] if n else [0] * k, np.int64)


def _chunk(shards: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        parts = np.array(table["sums"].combine_chunks().flatten()).reshape(-1, shards)
        went, sums = difference(parts)
        whole = [sums.tolist()] + [None] * (len(parts) - 1)
        return pa.table({"item": table["item"], "chunk": table["chunk"], "went": pa.array(went.tolist(), pa.list_(pa.int32())), "whole": pa.array(whole, pa.list_(pa.int64()))})

    return run


def assign(items: DataFrame, shards: int, chunk: int = CHUNK) -> DataFrame:
    """``item`` and ``went`` (target of each subset) for partial partitions ``item long, sums array<long>``."""
    chunks = -(-items.count() // chunk) or 1
    done = written(items.withColumn("chunk", F.pmod(F.xxhash64("item"), F.lit(chunks))).groupBy("chunk").applyInArrow(
        _chunk(shards), "item long, chunk long, went array<int>, whole array<long>"), "shard-chunks")
    if chunks == 1:
        return done.select("item", "went")
    above = assign(done.where("whole is not null").select(F.col("chunk").alias("item"), F.col("whole").alias("sums")), shards, chunk)
    above = above.select(F.col("item").alias("chunk"), F.col("went").alias("above"))
    return done.join(above, "chunk").select("item", F.transform("went", lambda place: F.get("above", place)).alias("went"))


def shard(docs: DataFrame, shards: int = 16, chunk: int = CHUNK) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot, the row's place in its shard without gaps.
    Null and empty texts are one group of size 1 each. A group larger than a shard's share fills a shard alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("item")), "shard-rows")
    sums = F.array(*[F.lit(0).cast("long")] * (shards - 1), F.sum("size"))
    placed = assign(written(rows.groupBy("item").agg(sums.alias("sums")), "shard-groups"), shards, chunk)
    placed = written(rows.join(placed.select("item", F.get("went", F.lit(shards - 1)).alias("shard")), "item").drop("item").withColumn("one", F.lit(1).cast("long")), "shard-placed")
    return running_total(placed, "shard", "doc_id", "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
