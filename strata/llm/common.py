"""Helpers shared by the corpus operators: Arrow text functions, written tables and link components."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from strata.session import run_folder

#: Texts turned into Python objects at a time.
SLICE = 256
#: Running totals are summed over 2 ** PART_BITS parts of each group first.
PART_BITS = 10


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: lineage ends here and lost executors cost no rework."""
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_written(df: DataFrame) -> DataFrame:
    """The rows of a table read from files, in the order in which they were written.

    A scan deals out files by size, so a sorted table loses its order once it has more than one file. Spark numbers the
    files of a write by partition.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    placed = df.select(*df.columns, part.alias("_part"), name.alias("_name"), F.col("_metadata.row_index").alias("_row"))
    return placed.orderBy("_part", "_name", "_row").select(*df.columns)


def slices(array: pa.Array, rows: int = SLICE) -> Iterator[list]:
    for start in range(0, len(array), rows):
        yield array.slice(start, rows).to_pylist()


def per_text(make: Callable[[], Callable[[list], list]], result: T.DataType) -> Callable[[Column], Column]:
    """A column function over whole texts.

    ``make`` runs once in each task and returns a function from a list of texts (some None) to a list of results.
    It counts as non-deterministic so that the planner never evaluates it twice for one row.
    """
    kind = to_arrow_type(result)

    @F.arrow_udf(result)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = make()
        for batch in batches:
            parts = [pa.array(score(texts), kind) for texts in slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run.asNondeterministic()


def in_remainder(key: str, remainder: int, divisor: int = 4) -> Column:
    """Whether the CRC-32 of the key's text leaves ``remainder``: a split that never changes."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % divisor == remainder, F.lit(False))


def running_total(df: DataFrame, by: str, key: str, weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the earlier rows of the same ``by``, in the order of a hash of ``key``.

    The hash range is cut into parts whose sums are added up first, so that no value of ``by`` is one task. ``by`` must
    not be null. With equal keys the order is that of the weight; rows equal in both are interchangeable.
    """
    cut = df.withColumn("_hash", F.xxhash64(key)).withColumn("_part", F.shiftrightunsigned("_hash", 64 - PART_BITS))
    sums = cut.groupBy(by, "_part").agg(F.sum(weight).alias("_sum"))
    before = sums.withColumn("_before", F.sum("_sum").over(Window.partitionBy(by).orderBy("_part")) - F.col("_sum")).drop("_sum")
    earlier = Window.partitionBy(by, "_part").orderBy("_hash", key, weight).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    return cut.join(before, [by, "_part"]).withColumn(name, total).drop("_hash", "_part", "_before")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links ``(a long, b long)``: one row ``(node, root)`` for every linked node.

    ``root`` is the smallest node of the component and has a row of its own. Alternates the two star steps
    (point larger neighbours at the smallest one, then smaller ones) until the links no longer change. Minimums
    are aggregated before each shuffle and links are spread by join, so a node with millions of links is no
    single task. Each step ends in a written table.
    """
    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = written(small.select("x.*").where("a <> b").distinct(), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
