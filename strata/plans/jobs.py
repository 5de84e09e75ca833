"""End-to-end jobs: countries, persons, weapons, the full refresh, snapshot replay and queue drains.

A job opens a run (a 'start' event), works on a warehouse folder layered over
the source tables, and closes the run (a 'finish' event) last, so a crash
leaves a run that the next start marks aborted. Every step writes parents
before children; a rerun of the same inputs adds no layer rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import presets
from strata.functions import links
from strata.operators import envelopes as env_ops
from strata.operators import extract, html, keys, layers, repair, retry, runs
from strata.plans.crawl import Crawl
from strata.plans.load import Layout, LoadResult, load_layers, normalize_country_envelopes
from strata.plans.warehouse import Warehouse
from strata.sources import page_store, snapshots, tables

ENTITY_OF_JOB = {"countries": "country", "persons": "person", "weapons": "weapon"}

log = logging.getLogger("strata.jobs")


@contextmanager
def phase(name: str):
    """Log the wall time of one phase of a job."""
    t = time.time()
    yield
    log.info("%s took %.2fs", name, time.time() - t)


@dataclass
class JobContext:
    """Shared inputs of one or more job runs over a source folder."""
    spark: SparkSession
    source: str
    wh: Warehouse
    base: str = links.DEFAULT_BASE
    cutoff: dt.datetime = page_store.DEFAULT_CUTOFF
    now: dt.datetime = retry.DEFAULT_NOW
    force: bool = False
    stores: tuple = ("refreshed", "full")   # which page stores the runs of this context need
    kinds: tuple = ("index", "country", "person", "weapon")   # and which pages
    _crawls: dict = field(default_factory=dict)
    _parsed: DataFrame | None = None

    @property
    def scratch(self) -> str:
        return f"{self.wh.folder}/_scratch"

    def pages(self) -> DataFrame:
        return page_store.read_site_pages(self.spark, self.source)

    def attempts(self) -> DataFrame:
        return tables.read_table(self.spark, self.source, "fetch_attempts")

    def _stores(self) -> dict[str, DataFrame]:
        """Which fetch of each page is current in each store, found without reading any HTML."""
        if "stores" not in self._crawls:
            short = self.pages().withColumn("html", F.lit(None).cast("string"))
            found = {"refreshed": lambda: page_store.refresh_page_store(short, self.cutoff, self.force),
                     "full": lambda: page_store.page_store_scan(short)}
            self._crawls["stores"] = {
                which: tables.materialize(self.spark, found[which]().select("page_key", "fetch_id", "url", "fetched_at"),
                                          self.scratch, f"store_{which}")
                for which in self.stores
            }
        return self._crawls["stores"]

    def parsed_all(self) -> DataFrame:
        """Every page either store needs, tokenised once for all jobs, tagged with its stores."""
        if self._parsed is None:
            wanted = functools.reduce(DataFrame.unionByName, [
                store.select("fetch_id", F.lit(which).alias("_store")) for which, store in self._stores().items()])
            wanted = wanted.groupBy("fetch_id").agg(*[F.max(F.col("_store") == which).alias(f"in_{which}") for which in self.stores])
            pages = self.pages().filter(extract.page_kind(F.col("url")).isin(*self.kinds))
            pages = pages.select("fetch_id", "url", "page_key", F.coalesce("html", F.lit("")).alias("html"))
            pages = pages.join(wanted, "fetch_id").dropDuplicates(["fetch_id"])
            parsed = html.parse_pages(pages, keep=("url", "page_key", *[f"in_{which}" for which in self.stores]))
            self._parsed = tables.materialize(self.spark, parsed, self.scratch, "parsed_pages")
        return self._parsed

    def crawl(self, which: str) -> Crawl:
        if which not in self._crawls:
            store = self._stores()[which]
            c = Crawl(self.spark, store, self.attempts(), f"{self.scratch}/{which}", self.base)
            c.parsed = self.parsed_all().filter(F.col(f"in_{which}"))
            self._crawls[which] = c
        return self._crawls[which]


def context(spark: SparkSession, source: str, out: str, **kw) -> JobContext:
    """A job context over ``source`` writing to the warehouse folder ``out``."""
    return JobContext(spark, source, Warehouse(spark, out, base=source), **kw)


#: What a context for one job alone needs.
NEEDS_OF_JOB = {
    "countries": {"stores": ("refreshed",), "kinds": ("index", "country")},
    "persons": {"stores": ("full",), "kinds": ("index", "country", "person")},
    "weapons": {"stores": ("full",), "kinds": ("index", "country", "weapon")},
}


# ---------------------------------------------------------------- run log

def open_run(wh: Warehouse, pipeline_type: str, at) -> int:
    ev = wh.read("run_events")
    top = ev.agg(F.max("run_id").alias("r"), F.max("event_id").alias("e")).first()
    run_id, event_id = int(top["r"] or 0) + 1, int(top["e"] or 0) + 1
    row = wh.spark.createDataFrame([(event_id, run_id, "start", pipeline_type, None, at)],
                                   "event_id long, run_id long, event string, pipeline_type string, "
                                   "status string, at timestamp")
    wh.append("run_events", row)
    return run_id


def close_run(wh: Warehouse, run_id: int, pipeline_type: str, status: str, at) -> None:
    ev = wh.read("run_events")
    event_id = int(ev.agg(F.max("event_id")).first()[0] or 0) + 1
    row = wh.spark.createDataFrame([(event_id, run_id, "finish", pipeline_type, status, at)],
                                   "event_id long, run_id long, event string, pipeline_type string, "
                                   "status string, at timestamp")
    wh.append("run_events", row)


# ---------------------------------------------------------------- repair

def repair_warehouse(ctx: JobContext, label: str = "repair", of: repair.Family = repair.PERSONS) -> DataFrame:
    """Repair the tables of one entity; returns the per-table report.

    Tables that the repair changed are written as new versions, and so are those that this warehouse has not stored yet.
    """
    spark, wh = ctx.spark, ctx.wh
    # Table versions are immutable folders, so these reads stay valid while new versions are written.
    before = {name: wh.read(name) for name in of.tables}
    scratch = f"{ctx.scratch}/{label}"

    def keep(df, name):
        return tables.materialize(spark, df, scratch, name)

    after, reports = repair.repair(before, keep, ctx.now, of, wh.high_water("raw_countries"))
    wh.reserve("raw_countries", reports["stubs"].count())
    report = tables.materialize(spark, repair.repair_report(before, after), scratch, "report")
    same = {r["table_name"] for r in report.filter("rows_kept = rows_before and rows_kept = rows_after and rows_changed = 0").collect()}
    for name in of.tables:
        if name == "alliances" or (name in same and wh.version(name)):
            continue
        rows = after[name]
        if name in (of.bronze, of.silver):
            rows = wh.marked_strays(rows, after[of.raw], after[of.bronze] if name == of.silver else None)
        wh.replace(name, rows)
    return report.drop("rows_kept")


# ---------------------------------------------------------------- drains

def _settle(ctx: JobContext, table: str, outcomes: DataFrame, scratch: str) -> None:
    """Take successes off a queue and count the failures on their rows."""
    queue = ctx.wh.read(table)
    queue = queue.join(outcomes.filter(F.col("outcome") == "succeeded").select("id"), "id", "left_anti")
    _, queue = retry.retry_mark_failed(queue, outcomes.filter(F.col("outcome") == "failed").select("id", "error"), ctx.now)
    ctx.wh.replace(table, tables.materialize(ctx.spark, queue, scratch, "queue_next"))


def _queue(ctx: JobContext, table: str, only: DataFrame | None) -> DataFrame:
    """A queue, or its rows whose ids are in ``only``."""
    queue = ctx.wh.read(table)
    return queue if only is None else queue.join(only, "id", "left_semi")


def drain_countries(ctx: JobContext, crawl: Crawl, n: int | None = retry.DEFAULT_BATCH, only: DataFrame | None = None) -> DataFrame:
    """Try the ``n`` oldest queued countries (None: all; ``only``: of these ids) once, in id order, and load those that have a page.

    Returns id, outcome, error, retry_count (after a failure), silver_new, and full_name, total_deaths and all ``values``
    of a new silver row.
    """
    spark, wh, scratch = ctx.spark, ctx.wh, f"{ctx.scratch}/drain_country"
    held = wh.read("raw_countries").select(F.col("id").alias("raw_id"), F.col("id").alias("queued_raw_id"))
    batch = retry.oldest(_queue(ctx, "retry_countries", only), n).join(held, "raw_id", "left")
    batch = batch.withColumn("basic", F.from_json("payload", "struct<name:string,link:string>"))
    known = (F.coalesce("section", F.lit("")) != "") & (F.coalesce("basic.link", F.lit("")) != "")
    batch = tables.materialize(spark, batch.select("id", "batch_pos", "section", "basic", "queued_raw_id", "retry_count", known.alias("known")),
                               scratch, "batch")
    entries = batch.filter("known").select(F.lit(0).alias("fetch_id"), "section", F.lit(0).alias("section_pos"),
                                           F.col("batch_pos").alias("item_pos"), "basic.name", "basic.link")
    env = env_ops.country_envelopes(entries, crawl.store_keys, crawl.country_records, crawl.attempts, ctx.base).drop("index_fetch_id")
    env = normalize_country_envelopes(env).join(batch.select(F.col("batch_pos").alias("item_pos"), "queued_raw_id"), "item_pos")
    env = tables.materialize(spark, env, scratch, "envelopes")
    good = env.filter(F.col("details").isNotNull())
    new = good.select("item_pos", F.lit(False).alias("silver_new")).limit(0)
    if not good.isEmpty():
        new = load_layers(wh, good, "country", f"{scratch}/load", ctx.now).results.filter("silver_new").select("item_pos", "silver_new")
    clean = good.withColumn("id_alliance", F.lit(None).cast("long")).select("item_pos", *layers.silver_country_columns())
    clean = clean.select("item_pos", "full_name", "total_deaths", layers.page_values("country").alias("values")).join(new, "item_pos")
    tried = env.select("item_pos", F.col("details").isNotNull().alias("found"), "error")
    j = batch.withColumnRenamed("batch_pos", "item_pos").join(tried, "item_pos", "left").join(clean, "item_pos", "left")
    ok = F.coalesce("found", F.lit(False))
    outcomes = j.select(
        "id", F.when(ok, "succeeded").otherwise("failed").alias("outcome"),
        F.when(~F.col("known"), presets.COUNTRY_DRAIN_ERROR).when(~ok, F.col("error")).alias("error"),
        F.when(~ok, F.coalesce("retry_count", F.lit(0)) + 1).cast("long").alias("retry_count"),
        F.coalesce("silver_new", F.lit(False)).alias("silver_new"), "full_name", "total_deaths", "values")
    outcomes = tables.materialize(spark, outcomes, scratch, "outcomes")
    _settle(ctx, "retry_countries", outcomes, scratch)
    return outcomes


def drain_queue(ctx: JobContext, crawl: Crawl, entity: str, n: int | None = retry.DEFAULT_BATCH) -> DataFrame:
    """Re-extract the oldest queued items (``n`` None: all), load successes under their queued raw row, mark failures.

    Returns (id, outcome, error).
    """
    drained = drain_countries(ctx, crawl, n) if entity == "country" else drain_items(ctx, crawl, entity, n)
    return drained.select("id", "outcome", "error")


def drain_items(ctx: JobContext, crawl: Crawl, entity: str, n: int | None = retry.DEFAULT_BATCH, only: DataFrame | None = None) -> DataFrame:
    """:func:`drain_queue` for persons or weapons (``only``: of these queue ids), with the ``values`` of new silver rows."""
    spark, wh = ctx.spark, ctx.wh
    lay = Layout.of(entity)
    scratch = f"{ctx.scratch}/drain_{entity}"
    queue = _queue(ctx, lay.queue, only)
    preset = presets.PRESETS[entity]
    raw = wh.read(lay.raw)
    held = raw.select(F.col("id").alias("queued_raw_id"))
    head = retry.retry_batch(queue, raw, wh.read("alliances"), n).join(held, F.col("raw_id") == F.col("queued_raw_id"), "left")
    head = tables.materialize(spark, head, scratch, "batch")
    b = F.from_json("payload", retry._BASIC)
    link = F.coalesce(b[preset.link_col], b["link"])
    rows = head.select("id", "batch_pos", "queued_raw_id", "alliance_name", link.alias("link"),
                       F.coalesce(b["country_name"], F.col("country_name")).alias("country_name"),
                       b["country_link"].alias("country_link"),
                       F.coalesce(b[preset.name_col], F.col(preset.name_col)).alias("item_name"))
    rows = rows.withColumn("ok_keys", F.col("alliance_name").isNotNull() & F.col("link").isNotNull())
    rows = rows.withColumn("page_key", links.detail_url(F.col("link"), ctx.base))
    pages = crawl.store_keys.select("page_key", F.col("fetch_id").alias("page_fetch"))
    recs = env_ops.details_map(crawl.records_of(entity, rows), preset).withColumnRenamed("fetch_id", "page_fetch")
    err = env_ops.last_attempt_errors(crawl.attempts).withColumnRenamed("url", "page_key")
    j = rows.join(pages, "page_key", "left").join(recs, "page_fetch", "left").join(err, "page_key", "left")
    outcome_err = (F.when(~F.col("ok_keys"), F.lit(preset.drain_error))
                   .when(F.col("record").isNotNull(), F.lit(None))
                   .otherwise(F.when(F.col("has_attempt").isNotNull(), F.col("last_error"))
                              .otherwise(F.lit(presets.PAGE_NOT_AVAILABLE))))
    j = tables.materialize(spark, j.withColumn("_err", outcome_err).withColumn(
        "_ok", F.col("ok_keys") & F.col("record").isNotNull()), scratch, "resolved")
    good = j.filter("_ok")
    details = F.create_map(*[x for _, key in preset.envelope_keys
                             for x in (F.lit(key), F.col("link") if key == "link" else F.col("record")[key])])
    env = good.select(
        F.lit(entity).alias("entity"), F.col("alliance_name").alias("section"), F.lit(0).alias("section_pos"),
        F.col("batch_pos").cast("int").alias("item_pos"), "country_name", "country_link", "item_name",
        F.col("link").alias("item_link"), details.alias("details"), F.lit(None).cast("string").alias("error"), "queued_raw_id")
    new = env.select("item_pos").limit(0)
    if not good.isEmpty():
        new = load_layers(wh, env, entity, f"{scratch}/load", ctx.now).results.filter("silver_new").select("item_pos")
    unset = F.lit(None).cast("long")
    clean = env.withColumns({"country_id": unset, "id_alliance": unset}).select("item_pos", *layers.SILVER_COLUMNS[entity]())
    clean = clean.select(F.col("item_pos").alias("batch_pos"), layers.page_values(entity).alias("values"))
    j = j.join(clean.join(new.withColumnRenamed("item_pos", "batch_pos"), "batch_pos"), "batch_pos", "left")
    outcomes = j.select("id", F.when(F.col("_ok"), F.lit("succeeded")).otherwise(F.lit("failed")).alias("outcome"),
                        F.when(~F.col("_ok"), F.col("_err")).alias("error"), "values")
    outcomes = tables.materialize(spark, outcomes, scratch, "outcomes")
    _settle(ctx, lay.queue, outcomes, scratch)
    return outcomes


# ---------------------------------------------------------------- jobs

def _entity_envelopes_for(ctx: JobContext, crawl: Crawl, entity: str, limit, replay) -> DataFrame:
    if replay is not None:
        return replay_envelopes(ctx, entity, replay, limit)
    listings = crawl.listings.filter(F.col("entity") == entity)
    listings = keys.limit_entries(listings, limit, "extract")
    return crawl.entity_envelopes(entity, listings) if limit is not None else crawl.entity_envelopes(entity)


def replay_envelopes(ctx: JobContext, entity: str, snapshot_id=None, limit=None) -> DataFrame:
    """Envelopes of a saved snapshot in the loader's shape (latest snapshot of the entity by default)."""
    snaps = tables.read_table(ctx.spark, ctx.source, "detail_snapshots")
    plural = "countries" if entity == "country" else presets.PRESETS[entity].plural
    snaps = snaps.filter(F.col("entity") == plural)
    if snapshot_id is None or snapshot_id == "latest":
        latest = snaps.orderBy(F.desc("written_at"), F.desc("snapshot_id")).limit(1).select("snapshot_id")
        snaps = snaps.join(latest, "snapshot_id", "left_semi")
    else:
        snaps = snaps.filter(F.col("snapshot_id") == int(snapshot_id))
    rows = snapshots.read_sectioned_json(snaps, objects_only=limit is None)
    if limit is not None:  # every item counts towards the limit, also one that is no object
        rows = keys.limit_entries(rows, limit, "load").filter(F.coalesce("basic", "details", "error").isNotNull())
    if entity == "country":
        basic = F.from_json("basic", "struct<name:string,link:string>")
        details = F.from_json("details", "struct<full_name:string,alliance:string,millitary_deaths:bigint,"
                                         "civillian_deaths:bigint,civillian_holocaust_deaths:bigint,"
                                         "total_deaths:bigint,population:bigint,entry_date:string,flag:string>")
        env = rows.select("section", "section_pos", "item_pos", basic.alias("basic"), details.alias("details"),
                          snapshots.json_text_value(F.col("error")).alias("error"))
        return normalize_country_envelopes(env)
    preset = presets.PRESETS[entity]
    b = F.from_json("basic", retry._BASIC)
    return rows.select(
        F.lit(entity).alias("entity"), "section", "section_pos", "item_pos",
        b["country_name"].alias("country_name"), b["country_link"].alias("country_link"),
        b[preset.name_col].alias("item_name"), F.coalesce(b[preset.link_col], b["link"]).alias("item_link"),
        F.from_json("details", "map<string,string>").alias("details"),
        snapshots.json_text_value(F.col("error")).alias("error"),
    )


def _save_snapshot(ctx: JobContext, envelopes: DataFrame, entity: str, run_id: int) -> None:
    if entity == "country":
        rows = envelopes.select(F.lit("countries").alias("entity"), "section", "section_pos", "item_pos",
                                "basic", "details", "error")
    else:
        rows = envelopes.select(F.lit(presets.PRESETS[entity].plural).alias("entity"), "section", "section_pos",
                                "item_pos", layers.entity_basic(presets.PRESETS[entity]).alias("basic"),
                                "details", "error")
    snapshots.save_snapshots(snapshots.write_sectioned_json(rows), f"{ctx.wh.folder}/snapshots/run={run_id}")


@dataclass
class JobResult:
    run_id: int
    status: str
    output: DataFrame | None
    load: LoadResult | None
    drain: DataFrame | None


def run_job(ctx: JobContext, job: str, limit=None, replay=None, drain_batch: int | None = retry.DEFAULT_BATCH,
            repair_first: bool = True) -> JobResult:
    """Run one job; on any error the run is closed 'failed' and the error re-raised."""
    entity = ENTITY_OF_JOB[job]
    run_id = open_run(ctx.wh, job, ctx.now)
    try:
        if repair_first and entity != "weapon":
            with phase(f"{job}: repair"):
                repair_warehouse(ctx, f"repair_{job}_{run_id}")
        if entity == "country":
            crawl = ctx.crawl("refreshed")
            walk = page_store.refresh_walk(ctx.pages(), ctx.cutoff, ctx.force)
            log_id = keys.max_id(ctx.wh.read("cache_log")) + 1
            ctx.wh.append("cache_log", page_store.cache_log_row(page_store.cache_report(walk), log_id, ctx.now))
            if replay is not None:
                env = replay_envelopes(ctx, "country", replay)
            else:
                env = normalize_country_envelopes(crawl.country_envelopes)
        else:
            crawl = ctx.crawl("full")
            env = _entity_envelopes_for(ctx, crawl, entity, limit, replay)
        with phase(f"{job}: extract"):
            env = tables.materialize(ctx.spark, env, ctx.scratch, f"{job}_{run_id}_envelopes")
        with phase(f"{job}: snapshot"):
            _save_snapshot(ctx, env, entity, run_id)
        with phase(f"{job}: load"):
            load = load_layers(ctx.wh, env, entity, f"{ctx.scratch}/{job}_{run_id}_load", ctx.now)
        with phase(f"{job}: drain"):
            drained = drain_queue(ctx, crawl, entity, drain_batch)
        close_run(ctx.wh, run_id, job, "completed", ctx.now)
        return JobResult(run_id, "completed", None, load, drained)
    except Exception:
        close_run(ctx.wh, run_id, job, "failed", ctx.now)
        raise


def job_output(ctx: JobContext, entity: str, result: JobResult) -> DataFrame:
    """The silver rows of the job's loaded listings, in the job's output columns."""
    lay = Layout.of(entity)
    rows = result.load.loaded
    silver = ctx.wh.read(lay.silver)
    link = lay.link_col
    s = silver.select("*", F.coalesce(F.col(link), F.lit("")).alias("_l"))
    first = s.groupBy("id_alliance", "country_name", "_l").agg(F.min("id").alias("id"))
    kept = silver.join(first.select("id"), "id", "left_semi")
    raw_keys = rows.select("raw_id").distinct()
    raw = ctx.wh.read(lay.raw).join(raw_keys.withColumnRenamed("raw_id", "id"), "id", "left_semi")
    rk = raw.select(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                    F.coalesce(F.col(lay.link_col), F.lit("")).alias("_kl")).distinct()
    out = kept.join(rk, kept["id_alliance"].eqNullSafe(F.col("_a")) & kept["country_name"].eqNullSafe(F.col("_n"))
                    & (F.coalesce(kept[link], F.lit("")) == F.col("_kl")), "left_semi")
    return out


def full_refresh(ctx: JobContext, include=("countries", "persons", "weapons"), limit=None) -> DataFrame:
    """Run the included jobs in dependency order; a failure stops the later ones."""
    rows = []
    for job in ("countries", "persons", "weapons"):
        if job not in include:
            continue
        try:
            res = run_job(ctx, job, limit=limit)
            n = job_output(ctx, ENTITY_OF_JOB[job], res).count()
            rows.append((job, "completed", n))
        except Exception:
            log.exception("%s failed; later jobs are not run", job)
            rows.append((job, "failed", 0))
            break
    return ctx.spark.createDataFrame(rows, "pipeline_type string, status string, silver_rows long")


def replay_snapshot(ctx: JobContext, snapshot_ids: dict | None = None, limit=None) -> DataFrame:
    """Load saved snapshots (latest per entity by default) through the loader, no extraction."""
    outs = []
    for entity in ("country", "person", "weapon"):
        env = replay_envelopes(ctx, entity, (snapshot_ids or {}).get(entity), limit)
        env = tables.materialize(ctx.spark, env, ctx.scratch, f"replay_{entity}")
        if env.limit(1).count() == 0:
            continue
        res = load_layers(ctx.wh, env, entity, f"{ctx.scratch}/replay_{entity}_load", ctx.now)
        outs.append(res.results.select(F.lit(entity).alias("entity"), "section", "item_pos", "route", "raw_new",
                                       "silver_new"))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def run_log_of(ctx: JobContext) -> DataFrame:
    return runs.run_log(ctx.wh.read("run_events"))
