"""Keys, order and ids: first-seen dedup, lowest-id dedup, sequential ids, limits, idempotent insert.

Order is data here: every frame carries explicit position columns, and every
"first" or "lowest" choice is an ``min_by`` / ``min`` over them, never an
arbitrary survivor. Sequential numbering never sorts a whole group in one
task: rows are counted per bounded bucket, running offsets are taken over
that small count table, and rows are numbered inside their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.sources import tables

#: Positions numbered together by :func:`assign_ids`.
RANGE = 4096


def null_safe_join_cond(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def first_seen(df: DataFrame, key: Sequence[str], order: Sequence[str], count_col: str | None = None) -> DataFrame:
    """The first row per key in ``order`` (nulls in the key compare equal).

    A keyed aggregation with map-side partial ``min_by``: a hot key is
    combined before the shuffle instead of landing whole in one task.
    """
    others = [c for c in df.columns if c not in key]
    ord_struct = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.struct(*[F.col(c) for c in others]), ord_struct).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*key).agg(*aggs)
    return out.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others], *([count_col] if count_col else []))


def sequence(df: DataFrame, group: Sequence[str], bucket: Sequence[str], order: Sequence[str],
             out: str = "seq", start: int | Column = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` within ``group`` in (bucket, order) order.

    ``bucket`` is a prefix of the ordering that splits a group into bounded
    pieces (e.g. one country page of a listing). Rows are counted per bucket,
    offsets are a running sum over that small table, and only a bucket's rows
    are sorted together.
    """
    gb = list(group) + list(bucket)
    counts = df.groupBy(*gb).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1) if group else \
        Window.orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(c).alias(f"_b_{c}") for c in gb],
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    joined = df.join(offsets, [df[c].eqNullSafe(offsets[f"_b_{c}"]) for c in gb], "inner")
    joined = joined.select(*[df[c] for c in df.columns], offsets["_off"])
    inner = Window.partitionBy(*gb).orderBy(*(list(order) or list(bucket)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return joined.withColumn(out, (F.row_number().over(inner) - 1 + F.col("_off") + start_col)).drop("_off")


def ranked(df: DataFrame, order: Sequence[str], folder: str, out: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... by ``order``, nulls first. The last column of ``order`` must tell rows apart.

    Rows are dealt out by range, so each task sorts its share, also when most names are null or equal. The sorted rows
    are written to ``folder`` with their place within their task; counts per task make it a rank.
    """
    place = F.monotonically_increasing_id()  # the task in the upper 31 bits, the row within it in the lower 33
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    dealt = tables.materialize(df.sparkSession, dealt, folder, "ranked")
    task = F.shiftright("_place", 33)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return dealt.join(before, task == F.col("_task")).select(*df.columns, rank.alias(out))


def dedup_first_seen(sections: DataFrame) -> DataFrame:
    """The country catalogue: first occurrence per (name, link) across index pages.

    Input: index_sections rows (fetch_id, section, section_pos, item_pos, name, link).
    Output: name, link, section, index_fetch_id, section_pos, item_pos, occurrences.
    """
    df = sections.select("name", "link", "section", F.col("fetch_id").alias("index_fetch_id"), "section_pos",
                         "item_pos")
    return first_seen(df, ["name", "link"], ["index_fetch_id", "section_pos", "item_pos"], "occurrences").select(
        "name", "link", "section", "index_fetch_id", "section_pos", "item_pos", "occurrences"
    )


def min_id_removals(df: DataFrame, key: Sequence[str], nulls_group: bool = True, id_col: str = "id") -> DataFrame:
    """Rows that are not the lowest id of their key group: (id, kept_id).

    ``nulls_group``: nulls compare equal (layer tables); otherwise rows with a
    null key part are exempt (queue and parent-id keys).
    """
    src = df
    if not nulls_group:
        cond = None
        for c in key:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        src = df.filter(cond)
    kept = src.groupBy(*key).agg(F.min(id_col).alias("kept_id"))
    kept = kept.select(*[F.col(c).alias(f"_k_{c}") for c in key], "kept_id")
    cond = [src[c].eqNullSafe(kept[f"_k_{c}"]) for c in key]
    return src.join(kept, cond, "inner").select(F.col(id_col).alias("id"), "kept_id").filter(
        F.col("id") != F.col("kept_id")
    )


def keep_min_id(df: DataFrame, key: Sequence[str], nulls_group: bool = True, id_col: str = "id") -> DataFrame:
    """``df`` without the rows :func:`min_id_removals` reports."""
    removed = min_id_removals(df, key, nulls_group, id_col)
    return df.join(removed.select(F.col("id").alias(id_col)), id_col, "left_anti")


def assign_ids(new_rows: DataFrame, order: Sequence[str], high_water: int | Column, ranged: str | None = None,
               out: str = "id") -> DataFrame:
    """Ids above ``high_water`` that rise strictly with ``order`` (gaps allowed, never reused).

    ``ranged`` is the numeric position in ``order`` (by default the last column) whose values are cut into ranges of
    ``RANGE``: rows are sorted one range at a time, so a large alliance is spread over many tasks.
    """
    at = list(order).index(ranged or order[-1])
    start = (high_water if isinstance(high_water, Column) else F.lit(high_water)) + 1
    cut = new_rows.withColumn("_range", F.floor(F.col(order[at]) / RANGE))
    return sequence(cut, [], [*order[:at], "_range"], order[at:], out=out, start=start).drop("_range")


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """The largest id of a stored table (0 when empty); one small aggregate."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def _lex_le(cols: Sequence[str], values: Sequence) -> Column:
    """(cols) <= (values) in lexicographic order."""
    cond = F.lit(True)
    for c, v in reversed(list(zip(cols, values))):
        cond = (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & cond)
    return cond


def limit_entries(rows: DataFrame, limit: int | None, mode: str, link_col: str = "item_link",
                  order: Sequence[str] = ("section_pos", "item_pos")) -> DataFrame:
    """Cut listings by a run's item limit.

    Mode 'load': the first ``limit`` rows. Mode 'extract': rows up to the
    ``limit``-th row with a non-blank link; blank-link rows before it pass free.
    A null limit keeps everything; a limit <= 0 keeps nothing. The cut-off
    position is one small top-N; rows are then kept by a plain filter.
    """
    if limit is None:
        return rows
    if limit <= 0:
        return rows.limit(0)
    counted = rows
    if mode != "load":
        counted = rows.filter(
            F.length(F.regexp_replace(F.coalesce(F.col(link_col), F.lit("")), r"(?U)^\s+|\s+$", "")) > 0
        )
    top = counted.select(*order).orderBy(*order).limit(limit)
    stats = top.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*order)).alias("last")).first()
    if stats["n"] < limit:
        return rows
    last = stats["last"]
    return rows.filter(_lex_le(order, [last[c] for c in order]))
