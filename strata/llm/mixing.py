"""Mixing of sources to target weights along a training curriculum, in DataFrame operations only.

Each source gets a share of the mix by its weight, and its weight changes linearly over training. The integral of that
schedule says how many of its words training has asked for by any time; the inverse gives the time, from 0 to 1, at
which a document's words are due. Sorting by that position yields the training order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import running_total, written

WEIGHTS = (3, 1, 2)
#: Relative weight of a source at the start and at the end of training.
RAMPS = ((2, 1), (1, 3), (1, 1))
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, amount: float = 1.5, most: int = 2) -> DataFrame:
    """Add ``target``, ``first`` and ``last`` (the ramp) to ``sizes`` (source, source_size), one row a source.

    Sources in code point order, null last, take ``weights`` and ``ramps`` in turn. The mix has ``amount`` times all
    words. No target exceeds ``most`` times its source; the others take over the excess by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.pmod("turn", F.lit(len(values))).cast("int"))
    rows = sizes.withColumn("turn", turn).select("source", "source_size", pick(weights).alias("weight"), pick([r[0] for r in ramps]).alias("first"), pick([r[1] for r in ramps]).alias("last"))
    # In the order in which sources reach their limit, what is left for each weight is largest where limits stop to bind.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    level = rows.withColumn("level", (amount * F.sum("source_size").over(everything) - capped) / F.sum("weight").over(after))
    return level.select("source", "source_size", "first", "last", F.least(most * F.col("source_size").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def plan(docs: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, amount: float = 1.5, most: int = 2, also: Sequence[str] = ()) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source; other columns are ignored).

    Returns doc_id, size (words; null and empty texts have none), source_size, target (its source's words in the mix),
    taken (words taken, repeats counted) and ``passes``: pass number, words taken and training position of each time
    the document is used. Documents of a source are taken in the order of a hash of their id, all once before any
    again; the last one is taken in part, so a source meets its target to the word. Columns named in ``also`` are carried along.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select("doc_id", *also, "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), size.alias("size")), "mix-sizes")
    due = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, ramps, amount, most)
    due = due.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    placed = running_total(rows.drop("source"), "key", "doc_id", "size", "before").join(due, "key")

    def use(number):
        start = number * F.col("source_size") + F.col("before")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        asked = F.least(F.lit(1.0), (start + taken / 2) / F.nullif("target", F.lit(0.0)))
        both = F.col("first") + F.col("last")
        position = asked * both / (F.col("first") + F.sqrt(F.col("first") * F.col("first") + (F.col("last") - F.col("first")) * both * asked))
        return F.struct(number.alias("pass"), taken.alias("taken"), position.alias("position"))

    uses = F.filter(F.transform(F.array(*[F.lit(i).cast("long") for i in range(most)]), use), lambda u: u["taken"] > 0)
    total = F.aggregate("passes", F.lit(0).cast("long"), lambda sum_, u: sum_ + u["taken"])
    return placed.withColumn("passes", uses).select("doc_id", "size", "source_size", "target", total.alias("taken"), "passes", *also)


def in_training_order(planned: DataFrame) -> DataFrame:
    """Planned documents sorted by the position of their first use; those never used come last."""
    return planned.orderBy(F.get("passes", F.lit(0))["position"].asc_nulls_last(), "doc_id")


def mix(docs: DataFrame, weights: tuple = WEIGHTS, ramps: tuple = RAMPS, amount: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus in training order: each row of ``docs`` as often as it is used, with all its columns.

    Documents stay whole. Of the one that the plan takes in part, the mix has all or nothing, whichever is nearer to the
    target. Repeated rows count once each, and rows without doc_id like any other. Texts without words are never used.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")), "mix-rows")
    planned = plan(rows.select("_row", "_doc.doc_id", "_doc.text", "_doc.source"), weights, ramps, amount, most, also=["_row"])
    uses = planned.select("_row", "size", F.explode("passes").alias("_use")).where(2 * F.col("_use.taken") >= F.col("size"))
    used = rows.join(uses.select("_row", "_use.position"), "_row")
    return used.orderBy("position", "_doc.doc_id", "_row").select("_doc.*")
