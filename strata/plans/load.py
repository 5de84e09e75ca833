"""Loading envelopes into the layered warehouse (idempotent, first write wins).

Per envelope, in listing order: 'load' envelopes get a raw row (an existing
raw key keeps its row and payload), a bronze row unless the raw row has one,
a silver row unless the raw row, its bronze row or its raw key has one, and
leave the queue; 'queue' envelopes get a raw row and are upserted into the
retry queue; 'rejected' ones are returned and never stored. The last envelope
per raw key decides whether it stays queued.

Everything is set-based: each rule is a keyed aggregation or join, new rows
are materialised once under the run folder, and only then appended (parents
before children), so a rerun of the same batch adds no layer rows. Of the
stored layers a load reads only the parts that its raw keys fall into.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import presets
from strata.functions import text
from strata.operators import envelopes as env_ops
from strata.operators import keys, layers, retry
from strata.plans.warehouse import Warehouse
from strata.sources import tables
from strata.sources.snapshots import envelope_json

ORDER = ("section_pos", "item_pos")


@dataclass
class LoadResult:
    results: DataFrame      # section, item_pos, item_link, route, raw_new, silver_new
    rejected: DataFrame     # rejected envelopes
    changes: DataFrame      # table_name, inserted, updated, deleted, affected
    loaded: DataFrame       # first load envelope per raw row: section, order, raw_id, bronze_id, id_alliance, country_id


@dataclass(frozen=True)
class Layout:
    """Table names and key columns of one entity's layers."""
    entity: str
    raw: str
    bronze: str
    silver: str
    queue: str
    link_col: str           # link column in raw/silver tables
    name_col: str | None    # list-name column in raw tables

    @staticmethod
    def of(entity: str) -> "Layout":
        if entity == "country":
            return Layout("country", "raw_countries", "bronze_countries", "silver_countries", "retry_countries",
                          "link", None)
        p = presets.PRESETS[entity]
        return Layout(entity, f"raw_{p.plural}", f"bronze_{p.plural}", f"silver_{p.plural}", f"retry_{p.plural}",
                      p.link_col, p.name_col)


def normalize_country_envelopes(country_env: DataFrame) -> DataFrame:
    """Country envelopes in the common listing shape used by the loader.

    A section that several index pages have becomes one: it stands where it first appears, and its items are numbered
    through in page order. So section and item position name one envelope, as in a snapshot document.
    """
    if "index_fetch_id" in country_env.columns:
        earlier = Window.orderBy("index_fetch_id").rowsBetween(Window.unboundedPreceding, -1)
        pages = country_env.groupBy("index_fetch_id").agg((F.max("section_pos") + 1).alias("_n")).select(
            "index_fetch_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
        of_page = country_env.groupBy("section", "index_fetch_id").agg(F.min("section_pos").alias("_at"), (F.max("item_pos") + 1).alias("_n"))
        one = Window.partitionBy("section").orderBy("index_fetch_id")
        moved = of_page.join(pages, "index_fetch_id").select(
            F.col("section").alias("_section"), F.col("index_fetch_id").alias("_page"),
            F.first(F.col("_at") + F.col("_before")).over(one).alias("_section_pos"), (F.sum("_n").over(one) - F.col("_n")).alias("_items"))
        country_env = country_env.join(moved, F.col("section").eqNullSafe(F.col("_section")) & (F.col("index_fetch_id") == F.col("_page")))
        country_env = country_env.withColumn("section_pos", F.col("_section_pos").cast("int")).withColumn(
            "item_pos", (F.col("item_pos") + F.col("_items")).cast("int"))
    return country_env.select(
        F.lit("country").alias("entity"), "section", "section_pos", "item_pos",
        F.col("basic.name").alias("country_name"), F.col("basic.link").alias("country_link"),
        F.lit(None).cast("string").alias("item_name"), F.lit(None).cast("string").alias("item_link"),
        "basic", "details", "error",
    )


def load_layers(wh: Warehouse, envelopes: DataFrame, entity: str, scratch: str, now=None) -> LoadResult:
    """Load one entity's envelopes into ``wh``; see the module docstring for the rules.

    An optional ``queued_raw_id`` names the stored raw row that an envelope belongs to, whatever its raw key.
    """
    spark = wh.spark
    now = now or dt.datetime(2026, 12, 31)
    ts = F.lit(now).cast("timestamp")
    lay = Layout.of(entity)
    is_country = entity == "country"
    preset = None if is_country else presets.PRESETS[entity]
    link = "country_link" if is_country else "item_link"

    env = envelopes.withColumn("route", env_ops.route(F.col("details"), F.col("error")))
    if "queued_raw_id" not in env.columns:
        env = env.withColumn("queued_raw_id", F.lit(None).cast("long"))
    stored = env.filter(F.col("route").isin("load", "queue"))
    size = stored.count()

    # Alliances (parents first).
    dim = layers.alliance_dimension(wh.read("alliances"), stored.select("section", *ORDER), order=ORDER,
                                    high_water=wh.reserve("alliances", size))
    dim = tables.materialize(spark, dim, scratch, "alliance_dimension")
    new_alliances = dim.filter("is_new")
    wh.append("alliances", new_alliances.select("id_alliance", "alliance_name", ts.alias("created_at")))
    rows = layers.alliance_ids(stored, dim.select("id_alliance", "alliance_name"))
    parts = _touched_parts(wh, rows, lay, link)

    # Countries referenced by persons or weapons.
    stubs = None
    if not is_country:
        refs = rows.select("id_alliance", "country_name", "country_link", "section_pos", "item_pos",
                           F.col("item_pos").alias("_o3"))
        resolved, stubs = layers.resolve_country(refs, wh.read("raw_countries"), order=("section_pos", "item_pos", "_o3"),
                                                 high_water=wh.reserve("raw_countries", size))
        resolved = tables.materialize(spark, resolved, scratch, "resolved_countries")
        stubs = tables.materialize(spark, stubs.withColumn("created_at", ts), scratch, "stub_countries")
        wh.append("raw_countries", stubs)
        rows = layers.country_ids(rows, resolved)
    else:
        rows = rows.withColumn("country_id", F.lit(None).cast("long"))

    # Raw rows: first write per key wins, within and across batches. A queued raw row needs no key.
    rows = rows.withColumn("_klink", F.coalesce(F.col(link), F.lit("")))
    kcols = ["id_alliance", "country_name", "_klink"]
    existing = wh.read(lay.raw, parts).groupBy(
        F.col("id_alliance").alias("_e_id_alliance"), F.col("country_name").alias("_e_country_name"),
        F.coalesce(F.col(lay.link_col), F.lit("")).alias("_e__klink")).agg(F.min("id").alias("ex_id"))
    firsts = rows.filter(F.col("queued_raw_id").isNull()).groupBy(*kcols).agg(F.min(F.struct(*ORDER)).alias("_first"))
    firsts = firsts.join(existing, [firsts[c].eqNullSafe(F.col(f"_e_{c}")) for c in kcols], "left").select(*kcols, "_first", "ex_id")
    new_keys = keys.assign_ids(firsts.filter(F.col("ex_id").isNull()).select(*kcols, "_first.*"), list(ORDER),
                               wh.reserve(lay.raw, size), out="new_id")
    new_keys = new_keys.select(*[F.col(c).alias(f"_n_{c}") for c in kcols], "new_id")
    key_ids = firsts.join(new_keys, [firsts[c].eqNullSafe(F.col(f"_n_{c}")) for c in kcols], "left").select(
        *[F.col(c).alias(f"_k_{c}") for c in kcols], F.coalesce("ex_id", "new_id").alias("_key_id"),
        F.when(F.col("ex_id").isNull(), F.col("_first")).alias("_made_by"))
    rows = rows.join(key_ids, [rows[c].eqNullSafe(F.col(f"_k_{c}")) for c in kcols], "left")
    own = F.col("queued_raw_id").isNull()
    rows = rows.withColumn("raw_id", F.coalesce("queued_raw_id", "_key_id")).withColumn(
        "raw_new", own & F.coalesce(F.struct(*ORDER) == F.col("_made_by"), F.lit(False))).withColumn("stray", ~own)
    payload = envelope_json(F.col("basic"), F.col("details"), F.col("error")) if is_country else layers.entity_payload(preset)
    rows = rows.withColumn("payload", payload).drop(*[f"_k_{c}" for c in kcols], "_key_id", "_made_by")
    rows = tables.materialize(spark, rows, scratch, f"{entity}_rows")

    new_raw = rows.filter("raw_new")
    if is_country:
        raw_out = new_raw.select(F.col("raw_id").alias("id"), "id_alliance", "country_name",
                                 F.col("country_link").alias("link"), "payload", ts.alias("created_at"))
    else:
        raw_out = new_raw.select(F.col("raw_id").alias("id"), "id_alliance", "country_id", "country_name",
                                 "country_link", F.col("item_name").alias(lay.name_col),
                                 F.col("item_link").alias(lay.link_col), "payload", ts.alias("created_at"))
    wh.append(lay.raw, raw_out)

    # Bronze: first load envelope per raw row, unless the raw row has one.
    loads = rows.filter(F.col("route") == "load")
    load_first = keys.first_seen(loads, ["raw_id"], list(ORDER))
    ex_bronze = wh.read(lay.bronze, parts).filter(F.col("raw_id").isNotNull()).groupBy("raw_id").agg(F.min("id").alias("ex_bronze"))
    lf = load_first.join(ex_bronze, "raw_id", "left")
    new_bronze = keys.assign_ids(lf.filter(F.col("ex_bronze").isNull()).select("raw_id", *ORDER), list(ORDER),
                                 wh.reserve(lay.bronze, size), out="new_bronze")
    lf = lf.join(new_bronze.select("raw_id", "new_bronze"), "raw_id", "left").withColumn(
        "bronze_id", F.coalesce("ex_bronze", "new_bronze"))
    lf = tables.materialize(spark, lf, scratch, f"{entity}_load_first")
    bronze_out = lf.filter(F.col("new_bronze").isNotNull()).select(
        F.col("new_bronze").alias("id"), "raw_id", "stray", *layers.BRONZE_COLUMNS[entity](), ts.alias("created_at"))
    wh.append(lay.bronze, bronze_out)

    # Silver: unless the raw row, its bronze row or its raw key already has one, stored or from this batch.
    silver_tbl = wh.read(lay.silver, parts)
    cand = lf.select("raw_id", "bronze_id", "id_alliance", "country_name", link, *ORDER)
    for parent in ("raw_id", "bronze_id"):
        cand = cand.join(silver_tbl.select(parent).distinct(), parent, "left_anti")
    skeys = silver_tbl.select(F.col("id_alliance").alias("_sa"), F.col("country_name").alias("_sn"),
                              F.col(lay.link_col).alias("_sl")).distinct()
    cand = cand.join(skeys, cand["id_alliance"].eqNullSafe(F.col("_sa")) & cand["country_name"].eqNullSafe(
        F.col("_sn")) & cand[link].eqNullSafe(F.col("_sl")), "left_anti")
    cand = keys.first_seen(cand, ["id_alliance", "country_name", link], list(ORDER))
    cand = keys.assign_ids(cand.select("raw_id", *ORDER), list(ORDER), wh.reserve(lay.silver, size), out="silver_id")
    cand = tables.materialize(spark, cand, scratch, f"{entity}_silver_new")
    silver_out = lf.join(cand.select("raw_id", "silver_id"), "raw_id").select(
        F.col("silver_id").alias("id"), "bronze_id", "raw_id", "stray", *layers.SILVER_COLUMNS[entity](), ts.alias("created_at"))
    wh.append(lay.silver, silver_out)

    # Queue: upsert rate-limited envelopes, then dequeue raw rows whose last envelope loaded.
    queue = wh.read(lay.queue)
    if is_country:
        key = ["section", "link"]
        events = rows.select(
            "raw_id", text.strip(F.col("section")).alias("section"), "country_name", F.col("country_link").alias("link"),
            F.to_json("basic", {"ignoreNullFields": "false"}).alias("payload"), F.col("error").alias("last_error"), "route", *ORDER)
    else:
        key = retry.queue_key(preset)
        events = rows.select(
            "raw_id", "country_id", "id_alliance", F.col("item_link").alias(preset.link_col), "country_name",
            F.col("item_name").alias(preset.name_col),
            F.to_json(layers.entity_basic(preset), {"ignoreNullFields": "false"}).alias("payload"),
            F.col("error").alias("last_error"), "route", *ORDER)
    events = tables.materialize(spark, retry.queue_changes(queue, events, key), scratch, f"{entity}_queue_changes")
    n = events.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("inserted", "updated", "deleted")]).first()
    if any(n):
        loaded_raws = events.groupBy("raw_id").agg(F.max_by("route", F.struct(*ORDER)).alias("last_route"),
                                                   F.max("deleted").alias("_removed"))
        healed = loaded_raws.filter(F.col("last_route") == "load").select("raw_id")
        # A row that left and came back within the batch starts anew.
        reborn = loaded_raws.filter((F.col("last_route") == "queue") & (F.col("_removed") > 0)).select("raw_id")
        kept = queue.join(reborn, "raw_id", "left_anti").select(*queue.columns)
        _, full = retry.upsert(kept, events.filter(F.col("route") == "queue").drop("route", "inserted", "updated", "deleted"),
                               key, now, high_water=wh.reserve(lay.queue, size))
        wh.replace(lay.queue, tables.materialize(spark, full.join(healed, "raw_id", "left_anti").select(*queue.columns),
                                                 scratch, f"{entity}_queue_next"))

    # Per-envelope results.
    made = rows.join(cand.select("raw_id", F.struct(*ORDER).alias("_by")), "raw_id", "left").select(
        *ORDER, "raw_new", (F.struct(*ORDER) == F.col("_by")).alias("_silver"))
    res = env.join(made, list(ORDER), "left").select(
        "section", "item_pos", F.col(link).alias("item_link"), "route",
        F.coalesce("raw_new", F.lit(False)).alias("raw_new"), F.coalesce("_silver", F.lit(False)).alias("silver_new"))

    # The other change counts in one job over the materialised frames.
    added = {"alliances": new_alliances, "raw_countries": stubs, lay.raw: new_raw,
             lay.bronze: lf.filter(F.col("new_bronze").isNotNull()), lay.silver: cand}
    counts = [df.agg(F.count(F.lit(1)).alias("inserted")).select(
        F.lit(table).alias("table_name"), "inserted", F.lit(0).alias("updated"), F.lit(0).alias("deleted"))
        for table, df in added.items() if df is not None]
    counts.append(spark.createDataFrame([(lay.queue, *n)], "table_name string, inserted long, updated long, deleted long"))
    changes = functools.reduce(DataFrame.unionByName, counts)
    changes = changes.select("table_name", *[F.col(c).cast("long").alias(c) for c in ("inserted", "updated", "deleted")],
                             (F.col("inserted") + F.col("updated") + F.col("deleted")).cast("long").alias("affected"))
    loaded = lf.select("section", *ORDER, "raw_id", "bronze_id", "id_alliance", "country_id")
    return LoadResult(res, env.filter(F.col("route") == "rejected"), changes, loaded)


def _touched_parts(wh: Warehouse, rows: DataFrame, lay: Layout, link: str) -> set[int]:
    """The parts of the layers that hold the raw keys of ``rows`` and the raw rows they were queued under."""
    def of(df: DataFrame, link_col: str) -> DataFrame:
        return df.select(wh.part_of(F.col("id_alliance"), F.col("country_name"), F.col(link_col)).alias("part"))

    queued = rows.filter(F.col("queued_raw_id").isNotNull()).select(F.col("queued_raw_id").alias("id"))
    found = of(rows, link)
    if not queued.isEmpty():
        found = found.unionByName(of(wh.read(lay.raw).join(queued, "id", "left_semi"), lay.link_col))
    return {r["part"] for r in found.distinct().collect()}
