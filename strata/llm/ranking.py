"""The best documents for each of a set of items, by integer scores over shared terms.

A document is a vector of impacts, one for each of its terms that an item holds. Vectors are ordered by length and read in
buckets of similar length, longest first. A bucket is skipped for an item when even a vector of its greatest length that
points the same way could not reach the item's tenth best score so far (Cauchy-Schwarz). Inside a bucket, the item's
heaviest terms are added up first, and the lengths of what is left of both vectors bound the rest; only vectors that can
still reach the tenth best score are scored in full, in 64-bit integers.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text, written

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Items are searched for together until they hold so many terms. Buckets hold so many cells of vectors by terms.
TERMS, CELLS = 20_000, 2 ** 22
#: Heaviest terms of an item that are compared before the full score.
HEAVY = 6
#: Documents with the longest vectors that set the first bounds.
FIRST = 8192

COUNTS = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType()))])
RANKED = "item int, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode().lower())


def blocks(items: DataFrame, most: int = TERMS) -> Iterator[list[tuple[object, Counter]]]:
    """The items, each with its terms and how often it has them, in lists of bounded size."""
    block, held = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        terms = Counter(terms_of(row["text"]))
        if block and held + len(terms) > most:
            yield block
            block, held = [], 0
        block.append((row["item_id"], terms))
        held += len(terms)
    if block:
        yield block


def counter(ids: dict[bytes, int]):
    """Number of terms of each text, and those of them that have an id, with their counts."""

    def count(text: str | None) -> tuple:
        terms = terms_of(text)
        known = Counter(map(ids.get, terms))
        known.pop(None, None)
        return len(terms), list(known), list(known.values())

    return lambda: lambda texts: [count(t) for t in texts]


class Best:
    """The ``k`` best documents of each item so far: highest score, then lowest doc_id, null last."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.floors = k, floors.copy()
        self.rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in floors]

    def add(self, item: int, score: np.ndarray, doc: np.ndarray, null: np.ndarray) -> None:
        score, doc, null = (np.concatenate(pair) for pair in zip(self.rows[item], (score, doc, null)))
        first = np.lexsort((doc, null, -score))[:self.k]
        self.rows[item] = score[first], doc[first], null[first]
        if len(first) == self.k:
            self.floors[item] = max(self.floors[item], score[first[-1]])

    def table(self) -> pa.RecordBatch:
        score, doc, null = (np.concatenate(part) for part in zip(*self.rows))
        item = np.repeat(np.arange(len(self.rows), dtype=np.int32), [len(r[0]) for r in self.rows])
        return pa.record_batch({"item": item, "doc_id": pa.array(doc, mask=null), "score": score})


class Items:
    """Items as sparse vectors of term weights, heaviest first."""

    def __init__(self, block: list[tuple[object, Counter]], ids: dict[bytes, int], weights: np.ndarray):
        self.width, self.rows = len(ids), []
        for _, terms in block:
            at = np.array([ids[t] for t in terms], np.int64)
            weight = weights[at] * np.array(list(terms.values()), np.int64)
            order = np.argsort(-weight, kind="stable")
            self.rows.append((at[order], weight[order]))
        self.lengths = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for _, w in self.rows])
        self.rest = [math.sqrt(float((w[HEAVY:].astype(float) ** 2).sum())) for _, w in self.rows]

    def search(self, batch: pa.RecordBatch, best: Best) -> None:
        """Add the documents of one batch, ordered by falling length, to the best ones."""
        size = max(1, CELLS // max(1, self.width))
        for start in range(0, batch.num_rows, size):
            bucket = batch.slice(start, size)
            length, doc = np.array(bucket["length"]), bucket["doc_id"]
            # A little room covers the rounding of lengths; a score equal to the floor can still win by its doc_id.
            open_items = np.flatnonzero(self.lengths * length.max() * (1 + 1e-9) >= best.floors)
            if not len(open_items):
                continue
            null, doc = np.array(doc.is_null()), np.array(doc.fill_null(0))
            sizes = np.array([len(x) for x in bucket["terms"]])
            impacts = np.zeros((len(length), self.width), np.int64)
            impacts[np.repeat(np.arange(len(length)), sizes), np.array(bucket["terms"].flatten())] = np.array(bucket["impacts"].flatten())
            for i in open_items:
                terms, weight = self.rows[i]
                own = impacts[:, terms[:HEAVY]]
                left = np.sqrt(np.maximum(0, length ** 2 * (1 + 1e-9) - (own.astype(float) ** 2).sum(1)))
                able = np.flatnonzero(own @ weight[:HEAVY] + left * self.rest[i] * (1 + 1e-9) >= best.floors[i])
                score = impacts[np.ix_(able, terms)] @ weight
                good = (score > 0) & (score >= best.floors[i])
                if good.any():
                    best.add(i, score[good], doc[able[good]], null[able[good]])


def searcher(items: Items, floors: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(floors, k)
        for batch in batches:
            items.search(batch, best)
        yield best.table()

    return run


def rank_block(docs: DataFrame, block: list[tuple[object, Counter]], k: int) -> DataFrame:
    """item (place in ``block``), rank, doc_id and score of the ``k`` best documents of each item."""
    spark = docs.sparkSession
    ids = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
    counted = written(docs.select("doc_id", per_text(counter(ids), COUNTS)(F.col("text")).alias("c")).select("doc_id", "c.*").where("n > 0"), "term-counts")
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(ids), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    items = Items(block, ids, weights)

    slow = F.expr(f"8 * (25 + (75 * n * {total}L) div {max(1, length)}L)")
    vectors = counted.where(F.size("terms") > 0).select("doc_id", "terms", F.transform("counts", lambda tf: F.call_function("div", 1_000_000_000 * tf, 1000 * tf + slow)).alias("impacts"))
    vectors = vectors.withColumn("length", F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda s, v: s + v.cast("double") * v)))
    # Copies have equal lengths; the hash deals them out to several tasks.
    vectors = vectors.withColumn("spread", F.xxhash64("doc_id", F.monotonically_increasing_id()))
    vectors = written(vectors.repartitionByRange(F.desc("length"), "spread").sortWithinPartitions(F.desc("length")).drop("spread"), "impact-vectors")

    # The k-th best score among any documents is a lower bound of the k-th best of all.
    first = vectors.orderBy(F.desc("length")).limit(FIRST).mapInArrow(searcher(items, np.zeros(len(block), np.int64), k), RANKED)
    floors = np.zeros(len(block), np.int64)
    for row in first.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k).collect():
        floors[row["item"]] = row["least"]
    reach = min((float(f / n) for f, n in zip(floors, items.lengths) if n > 0), default=0.0)
    found = vectors.where(F.col("length") >= reach * (1 - 1e-9)).mapInArrow(searcher(items, floors, k), RANKED)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` (doc_id, text) for every row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A term of an item counts as often as the item has it; it weighs more
    the fewer documents hold it, and counts less the longer the document. Equal scores rank by doc_id, null last. Repeated
    rows are ranked each for itself, on both sides. Null and empty texts have no terms, so they match nothing.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in blocks(items):
        names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item int, item_id {kind}")
        ranked = rank_block(docs, block, k).join(F.broadcast(names), "item")
        found = found.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
