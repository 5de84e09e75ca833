"""Warehouse repair: migrate legacy rows, backfill ids, remove duplicates and orphans.

Each step is a pure function from a dict of tables (name -> DataFrame) to the
next dict plus a report frame. Lookups are keyed aggregations (``min(id)`` per
key) joined back, never correlated per-row searches, so a hot key is combined
map-side and no step needs a nested-loop join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import keys

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Family:
    """The layers and the queue of one entity, how their rows are told apart and which table names countries."""
    raw: str
    bronze: str
    silver: str
    queue: str
    link: str
    queue_key: tuple[str, str]
    mentions: str

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(("alliances", "raw_countries", self.raw, self.bronze, self.silver, self.queue, self.mentions)))

    @property
    def unique(self) -> tuple[tuple[str, tuple[str, ...], bool], ...]:
        """Table, key and whether nulls in the key compare equal, in the order in which copies are removed."""
        raw_keys = {"raw_countries": ("id_alliance", "country_name", "link"), self.raw: ("id_alliance", "country_name", self.link)}
        return (*[(table, key, True) for table, key in raw_keys.items()], (self.bronze, ("raw_id",), False),
                (self.silver, ("bronze_id",), False), (self.silver, raw_keys[self.raw], True), (self.queue, self.queue_key, False))


def _entity(plural: str, link: str) -> Family:
    return Family(f"raw_{plural}", f"bronze_{plural}", f"silver_{plural}", f"retry_{plural}", link, ("id_alliance", link), f"raw_{plural}")


PERSONS = _entity("persons", "person_link")
WEAPONS = _entity("weapons", "weapon_link")
#: Raw countries are a layer and the country dimension at once; stored weapons tell which countries are missing.
COUNTRIES = Family("raw_countries", "bronze_countries", "silver_countries", "retry_countries", "link", ("section", "link"), "raw_weapons")


def _report(table: str, df: DataFrame, *cols) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), *cols)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- migrate

def migrate_legacy(queue: DataFrame, alliances: DataFrame, of: Family = PERSONS) -> DataFrame:
    """Alliance text to id_alliance (exact stripped name; unknown stays null), then lowest id per key."""
    if "alliance" not in queue.columns:
        return keys.keep_min_id(queue, list(of.queue_key), nulls_group=False)
    names = alliances.select(F.col("alliance_name").alias("_name"), F.col("id_alliance").alias("_aid"))
    legacy = text.blank_to_null(F.col("alliance"))
    q = queue.withColumn("_legacy", F.when(F.col("id_alliance").isNull(), legacy))
    q = q.join(names, F.col("_legacy") == F.col("_name"), "left")
    q = q.withColumn("id_alliance", F.coalesce("id_alliance", "_aid")).drop("_legacy", "_name", "_aid")
    return keys.keep_min_id(q, list(of.queue_key), nulls_group=False)


# ---------------------------------------------------------------- backfills

def _lookup(df: DataFrame, parent: DataFrame, fk: str, cols: dict[str, str]) -> DataFrame:
    """Fill nulls of ``cols`` (child col -> parent col) from the parent row named by ``fk``, where both tables have them."""
    cols = {c: pc for c, pc in cols.items() if c in df.columns and pc in parent.columns}
    p = parent.select(F.col("id").alias("_pid"), *[F.col(pc).alias(f"_p_{pc}") for pc in set(cols.values())])
    j = df.join(p, df[fk] == F.col("_pid"), "left")
    out = j.select(*[
        F.coalesce(F.col(c), F.col(f"_p_{cols[c]}")).alias(c) if c in cols else F.col(c) for c in df.columns
    ])
    return out


def backfill_retry_raw_id(queue: DataFrame, raw: DataFrame, link_col: str = "person_link") -> DataFrame:
    """Null queue raw_id to the lowest raw id with the same id_alliance and link (exact)."""
    lowest = raw.filter(F.col("id_alliance").isNotNull() & F.col(link_col).isNotNull()).groupBy(
        F.col("id_alliance").alias("_a"), F.col(link_col).alias("_l")).agg(F.min("id").alias("_rid"))
    j = queue.join(lowest, (queue["id_alliance"] == F.col("_a")) & (queue[link_col] == F.col("_l")), "left")
    return j.select(*[F.coalesce("raw_id", "_rid").alias("raw_id") if c == "raw_id" else F.col(c)
                      for c in queue.columns])


def _link_queue(t: Tables, of: Family) -> DataFrame:
    """The queue with null raw_ids filled; a queue that names its alliance only by section goes by that exact name."""
    queue = t[of.queue]
    if "section" not in queue.columns:
        return backfill_retry_raw_id(queue, t[of.raw], of.link)
    names = t["alliances"].select(F.col("alliance_name").alias("section"), "id_alliance")
    return backfill_retry_raw_id(queue.join(names, "section", "left"), t[of.raw], of.link).select(*queue.columns)


def backfill_lineage(t: Tables, of: Family = PERSONS) -> Tables:
    """Fill null lineage and reference ids from parent rows: raw->bronze, bronze->silver, raw->queue."""
    raw = t[of.raw]
    bronze = _lookup(t[of.bronze], raw, "raw_id", {"country_id": "country_id"})
    silver = _lookup(t[of.silver], bronze, "bronze_id", {"raw_id": "raw_id", "country_id": "country_id"})
    queue = _lookup(t[of.queue], raw, "raw_id", {"id_alliance": "id_alliance"})
    queue = _link_queue({**t, of.queue: queue}, of)
    queue = _lookup(queue, raw, "raw_id", {"country_id": "country_id"})
    return {**t, of.bronze: bronze, of.silver: silver, of.queue: queue}


def backfill_country_id(raw_persons: DataFrame, raw_countries: DataFrame) -> DataFrame:
    """Null country_id to the lowest country in the alliance: by link, or by name when the link is null.

    Output keeps every raw_persons column plus ``filled``.
    """
    by_link = raw_countries.filter(F.col("link").isNotNull()).groupBy(
        F.col("id_alliance").alias("_a1"), F.col("link").alias("_l")).agg(F.min("id").alias("_by_link"))
    by_name = raw_countries.filter(F.col("country_name").isNotNull()).groupBy(
        F.col("id_alliance").alias("_a2"), F.col("country_name").alias("_n")).agg(F.min("id").alias("_by_name"))
    j = raw_persons.join(by_link, (raw_persons["id_alliance"] == F.col("_a1"))
                         & (raw_persons["country_link"] == F.col("_l")), "left")
    j = j.join(by_name, (F.col("id_alliance") == F.col("_a2")) & F.col("country_link").isNull()
               & (F.col("country_name") == F.col("_n")), "left")
    found = F.when(F.col("country_link").isNotNull(), F.col("_by_link")).otherwise(F.col("_by_name"))
    filled = F.col("country_id").isNull() & found.isNotNull()
    return j.select(*[F.coalesce("country_id", found).alias("country_id") if c == "country_id" else F.col(c)
                      for c in raw_persons.columns], filled.alias("filled"))


def infer_missing_countries(raw_persons: DataFrame, raw_countries: DataFrame, high_water: int | None = None,
                            created_at=None) -> DataFrame:
    """Stub countries for (id_alliance, country_name, country_link) that persons mention and the dimension lacks."""
    cand = raw_persons.filter(F.col("id_alliance").isNotNull()
                              & (F.col("country_name").isNotNull() | F.col("country_link").isNotNull()))
    cand = cand.groupBy("id_alliance", "country_name", "country_link").agg(F.min("id").alias("_first"))
    have = raw_countries.select(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                                F.coalesce("link", F.lit("")).alias("_l"))
    missing = cand.join(have, cand["id_alliance"].eqNullSafe(F.col("_a")) & cand["country_name"].eqNullSafe(
        F.col("_n")) & (F.coalesce(cand["country_link"], F.lit("")) == F.col("_l")), "left_anti")
    hw = keys.max_id(raw_countries) if high_water is None else high_water
    ided = keys.assign_ids(missing, ["_first", "id_alliance"], hw, ranged="_first")
    out = ided.select("id", "id_alliance", "country_name", F.col("country_link").alias("link"),
                      F.lit("{}").alias("payload"))
    if created_at is not None:
        out = out.withColumn("created_at", F.lit(created_at).cast("timestamp"))
    return out


# ---------------------------------------------------------------- dedup, cascade, purge

def dedup_keep_min_id(t: Tables, steps=PERSONS.unique) -> tuple[Tables, DataFrame]:
    """Remove all but the lowest id per key, step by step; report (table_name, id, kept_id)."""
    out, reports = dict(t), []
    for table, key, nulls_group in steps:
        removed = keys.min_id_removals(out[table], list(key), nulls_group)
        reports.append(_report(table, removed, "id", "kept_id"))
        out[table] = out[table].join(removed.select("id"), "id", "left_anti")
    return out, _union(reports)


def cascade_delete(t: Tables, deleted_countries: DataFrame, deleted_raw: DataFrame,
                   deleted_bronze: DataFrame | None = None, of: Family = PERSONS) -> tuple[Tables, DataFrame]:
    """Drop lineage children of deleted raw rows; null references to deleted countries.

    deleted_countries / deleted_raw (/ deleted_bronze, rows already removed
    elsewhere): one ``id`` column each. Report: table_name, id, action.
    """
    out, reports = dict(t), []
    dr = deleted_raw.select(F.col("id").alias("_rid")).distinct()
    dc = deleted_countries.select(F.col("id").alias("_cid")).distinct()
    bronze, silver, queue = t[of.bronze], t[of.silver], t[of.queue]
    via_raw = F.col("raw_id") == F.col("_rid")
    bronze_gone = bronze.join(dr, via_raw, "left_semi")
    bg = bronze_gone.select(F.col("id").alias("_bid"))
    if deleted_bronze is not None:
        bg = bg.unionByName(deleted_bronze.select(F.col("id").alias("_bid"))).distinct()
    silver_gone = silver.join(dr, via_raw, "left_semi").unionByName(
        silver.join(bg, F.col("bronze_id") == F.col("_bid"), "left_semi")).dropDuplicates(["id"])
    queue_gone = queue.join(dr, via_raw, "left_semi")
    for name, gone in ((of.bronze, bronze_gone), (of.silver, silver_gone), (of.queue, queue_gone)):
        reports.append(_report(name, gone, "id", F.lit("delete").alias("action")))
    out[of.raw] = t[of.raw].join(dr, F.col("id") == F.col("_rid"), "left_anti")
    out[of.bronze] = bronze.join(dr, via_raw, "left_anti")
    out[of.silver] = silver.join(silver_gone.select("id"), "id", "left_anti").select(*silver.columns)
    out[of.queue] = queue.join(dr, via_raw, "left_anti")
    for name in dict.fromkeys((of.raw, of.bronze, of.silver, of.queue, of.mentions)):
        df = out[name]
        if "country_id" in df.columns:
            j = df.join(dc, df["country_id"] == F.col("_cid"), "left")
            hit = F.col("_cid").isNotNull()
            reports.append(_report(name, j.filter(hit), "id", F.lit("null_country_id").alias("action")))
            out[name] = j.select(*[F.when(~hit, F.col(c)).alias(c) if c == "country_id" else F.col(c) for c in df.columns])
    out["raw_countries"] = out["raw_countries"].join(dc, F.col("id") == F.col("_cid"), "left_anti")
    return out, _union(reports)


def _orphans(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``child`` with ``_reason``: the first of its parent ids that is null or names no row."""
    reason = F.lit(None).cast("string")
    for column, parent in reversed(parents.items()):
        reason = F.when(F.col(column).isNull(), f"null_{column}").when(F.col(f"_{column}").isNull(), f"dangling_{column}").otherwise(reason)
        child = child.join(parent.select(F.col("id").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
    return child.withColumn("_reason", reason)


def purge_orphans(t: Tables, of: Family = PERSONS) -> tuple[Tables, DataFrame]:
    """Drop bronze rows without a raw row, then silver rows without a bronze or raw row."""
    out, reports = dict(t), []
    for name, parents in ((of.bronze, {"raw_id": of.raw}), (of.silver, {"bronze_id": of.bronze, "raw_id": of.raw})):
        rows = _orphans(out[name], {column: out[parent] for column, parent in parents.items()})
        reports.append(_report(name, rows.filter(F.col("_reason").isNotNull()), "id", F.col("_reason").alias("reason")))
        out[name] = rows.filter(F.col("_reason").isNull()).select(*out[name].columns)
    return out, _union(reports)


# ---------------------------------------------------------------- audit

UNIQUE_KEYS = (
    ("raw_countries", "unique(id_alliance, country_name, coalesce(link,''))",
     ("id_alliance", "country_name", ("link",))),
    ("raw_persons", "unique(id_alliance, country_name, coalesce(person_link,''))",
     ("id_alliance", "country_name", ("person_link",))),
    ("bronze_persons", "unique(raw_id)", ("raw_id",)),
    ("silver_persons", "unique(bronze_id)", ("bronze_id",)),
    ("silver_persons", "unique(raw_id)", ("raw_id",)),
    ("retry_persons", "unique(id_alliance, person_link)", ("id_alliance", "person_link")),
    ("retry_persons", "unique(raw_id)", ("raw_id",)),
)

FOREIGN_KEYS = (
    ("id_alliance", "alliances", "id_alliance",
     ("raw_countries", "raw_persons", "bronze_persons", "silver_persons", "retry_persons")),
    ("country_id", "raw_countries", "id", ("raw_persons", "bronze_persons", "silver_persons", "retry_persons")),
    ("raw_id", "raw_persons", "id", ("bronze_persons", "silver_persons", "retry_persons")),
    ("bronze_id", "bronze_persons", "id", ("silver_persons",)),
)


def unique_violations(t: Tables) -> DataFrame:
    out = []
    for table, name, cols in UNIQUE_KEYS:
        df = t[table]
        kcols, cond = [], F.lit(True)
        for i, c in enumerate(cols):
            if isinstance(c, tuple):
                kcols.append(F.coalesce(F.col(c[0]), F.lit("")).alias(f"_k{i}"))
            else:
                kcols.append(F.col(c).alias(f"_k{i}"))
                cond = cond & F.col(c).isNotNull()
        keyed = df.filter(cond).select("id", *kcols)
        removed = keys.min_id_removals(keyed, [f"_k{i}" for i in range(len(cols))], nulls_group=False)
        out.append(removed.select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "id"))
    return _union(out)


def fk_violations(t: Tables) -> DataFrame:
    out = []
    for col, parent, pcol, children in FOREIGN_KEYS:
        p = t[parent].select(F.col(pcol).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
        for child in children:
            df = t[child]
            bad = df.filter(F.col(col).isNotNull()).join(p, F.col(col) == F.col("_pk"), "left_anti")
            out.append(bad.select(F.lit(child).alias("table_name"), F.lit(f"fk({col})").alias("constraint_name"),
                                  "id"))
    return _union(out)


def constraint_violations(t: Tables) -> DataFrame:
    """Every row breaking a unique key (all but the lowest id of a group) or naming a missing parent."""
    return unique_violations(t).unionByName(fk_violations(t))


# ---------------------------------------------------------------- the whole repair

def repair(t: Tables, keep: Callable[[DataFrame, str], DataFrame], created_at=None, of: Family = PERSONS,
           high_water: int | None = None) -> tuple[Tables, dict]:
    """Run every step in order; ``keep`` materialises a frame (cuts lineage between steps).

    Only the tables a step changes are materialised after it. Stub countries get
    ids above ``high_water``. Returns the repaired tables and each step's report.
    """
    def keep_some(tt: Tables, names, step: str) -> Tables:
        return {k: (keep(v, f"{step}_{k}") if k in names else v) for k, v in tt.items()}

    t = dict(t)
    t[of.queue] = keep(migrate_legacy(t[of.queue], t["alliances"], of), "s1_retry")
    t = keep_some(backfill_lineage(t, of), (of.bronze, of.silver, of.queue), "s2")
    # Duplicates in raw, bronze and silver. Children of a removed row go before the next step looks for duplicates,
    # so that the copy which stays is never one that a later cascade would take.
    *layer_keys, queue_key = of.unique
    dedup_reps, cascade_reps = [], []
    for i, step in enumerate(layer_keys):
        after, rep = dedup_keep_min_id(t, (step,))
        rep = keep(rep, f"s3_{i}_removed")
        dedup_reps.append(rep)
        if rep.isEmpty():
            continue
        changed = {step[0]}
        if step[0] != of.silver:
            gone = [rep.select("id").filter(F.lit(name == step[0])) for name in ("raw_countries", of.raw, of.bronze)]
            after, cascaded = cascade_delete(after, *gone, of=of)
            cascaded = keep(cascaded, f"s3_{i}_cascade")
            cascade_reps.append(cascaded)
            changed |= {row["table_name"] for row in cascaded.select("table_name").distinct().collect()}
        t = {**t, **keep_some({name: after[name] for name in changed}, changed, f"s3_{i}")}
    dedup_rep = _union(dedup_reps)
    cascade_rep = _union(cascade_reps) if cascade_reps else None
    t, purge_rep = purge_orphans(t, of)
    t = keep_some(t, (of.bronze, of.silver), "s5")
    stubs = infer_missing_countries(t[of.mentions], t["raw_countries"], high_water, created_at)
    stubs = keep(stubs, "s6_stubs")
    t["raw_countries"] = t["raw_countries"].unionByName(stubs, allowMissingColumns=True)
    t[of.mentions] = backfill_country_id(t[of.mentions], t["raw_countries"]).drop("filled")
    t[of.queue] = _link_queue(t, of)
    t = keep_some(t, {"raw_countries", of.mentions, of.queue}, "s7")
    t = backfill_lineage(t, of)
    t, queue_rep = dedup_keep_min_id(t, (queue_key,))
    t = keep_some(t, (of.bronze, of.silver, of.queue), "s8")
    reports = dict(dedup=dedup_rep, cascade=cascade_rep, purge=purge_rep, stubs=stubs, queue_dedup=queue_rep)
    return t, reports


def repair_report(before: Tables, after: Tables) -> DataFrame:
    """rows_before, rows_after, rows_changed (kept rows whose values differ) and rows_kept per table, in one job."""
    parts = []
    for name, b in before.items():
        a = after[name]
        pk = "id_alliance" if name == "alliances" else "id"
        cols = [c for c in a.columns if c in b.columns and c not in (pk, "alliance")]
        bb = b.select(F.col(pk).alias("_pk"), *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(1).alias("_in_b"))
        aa = a.select(F.col(pk).alias("_pk"), *cols, F.lit(1).alias("_in_a"))
        j = aa.join(bb, "_pk", "full_outer")
        diff = F.lit(False)
        for c in cols:
            diff = diff | ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
        parts.append(j.agg(
            F.count("_in_b").alias("rows_before"), F.count("_in_a").alias("rows_after"),
            F.count_if(both & diff).alias("rows_changed"), F.count_if(both).alias("rows_kept"),
        ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "rows_changed", "rows_kept"))
    return _union(parts)
