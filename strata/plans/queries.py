"""Named queries over a folder of warehouse tables.

Every function takes ``(spark, folder)``: the folder holding the crawl
archive (``site_pages``), the fetch log (``fetch_attempts``), run events,
snapshots and the stored warehouse tables, one Parquet table each. Each
returns a DataFrame; those whose job writes tables write them into a new run
folder below the session's checkpoint directory, never into ``folder``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import presets, schemas
from strata.functions import fetch, links, payloads, text
from strata.operators import catalogues, envelopes, extract, frontier, history, html, keys, layers, reports, retry, runs
from strata.plans.crawl import Crawl, spread
from strata.plans.load import normalize_country_envelopes
from strata.session import ensure_utc, run_folder
from strata.sources import page_store, snapshots, tables

BASE = links.DEFAULT_BASE
ENTITY_KINDS = ["country", "person", "weapon"]
CUTOFF = page_store.DEFAULT_CUTOFF
NOW = retry.DEFAULT_NOW


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return tables.read_table(spark, folder, name)


def _pages(spark, folder) -> DataFrame:
    return page_store.read_site_pages(spark, folder)


def _parsed_fetches(spark, folder, kinds=None) -> DataFrame:
    """Stored fetches parsed, only those of the given page kinds (copies are parsed alike, collapsed later)."""
    pages = _pages(spark, folder)
    if kinds:
        pages = pages.filter(extract.page_kind(F.col("url")).isin(*kinds))
    return html.parse_pages(spread(pages))


def _crawl(spark, folder, label) -> Crawl:
    return Crawl(spark, _pages(spark, folder), _read(spark, folder, "fetch_attempts"),
                 run_folder(spark, label), BASE)


# ---------------------------------------------------------------- extraction

def html_elements(spark, folder):
    return html.html_elements(_pages(spark, folder))


def index_sections(spark, folder):
    return extract.index_sections(_parsed_fetches(spark, folder, ["index"])).dropDuplicates(["fetch_id", "section", "item_pos"])


def section_links(spark, folder):
    return extract.section_links(_parsed_fetches(spark, folder, ["country"])).dropDuplicates(["fetch_id", "entity", "item_pos"])


def best_info_table(spark, folder):
    return extract.best_info_table(_parsed_fetches(spark, folder, ["person", "weapon"])).dropDuplicates(["fetch_id"])


def info_table_pairs(spark, folder):
    return extract.info_table_pairs(_parsed_fetches(spark, folder, ENTITY_KINDS)).dropDuplicates(["fetch_id", "row_pos"])


def page_heading(spark, folder):
    return extract.page_heading(_parsed_fetches(spark, folder, ENTITY_KINDS)).dropDuplicates(["fetch_id"])


def pick_image(spark, folder):
    return extract.pick_image(_parsed_fetches(spark, folder, ENTITY_KINDS), BASE).dropDuplicates(["fetch_id"])


def pivot_fields(spark, folder):
    return extract.pivot_fields(_parsed_fetches(spark, folder, ENTITY_KINDS)).dropDuplicates(["fetch_id"])


def country_details(spark, folder):
    return extract.country_details(_parsed_fetches(spark, folder, ["country"]), BASE).dropDuplicates(["fetch_id"])


def person_details(spark, folder):
    return extract.person_details(_parsed_fetches(spark, folder, ["person"]), BASE).dropDuplicates(["fetch_id"])


def weapon_details(spark, folder):
    return extract.weapon_details(_parsed_fetches(spark, folder, ["weapon"]), BASE).dropDuplicates(["fetch_id"])


def normalize_label(spark, folder):
    pairs = info_table_pairs(spark, folder)
    norm = F.when(F.col("entity") == "country", text.normalize_country_label(F.col("label"))).otherwise(
        text.normalize_label(F.col("label")))
    return pairs.select("fetch_id", "row_pos", "label", norm.alias("label_norm"))


def parse_digits(spark, folder):
    pairs = info_table_pairs(spark, folder).filter(F.col("entity") == "country")
    return pairs.select("fetch_id", "row_pos", "value", text.parse_digits(F.col("value")).alias("number"))


def clean_full_name(spark, folder):
    pairs = info_table_pairs(spark, folder).filter(F.col("entity") == "country")
    pairs = pairs.filter(text.normalize_country_label(F.col("label")).contains("full name"))
    return pairs.select("fetch_id", "row_pos", "value", text.clean_full_name(F.col("value")).alias("cleaned"))


def blank_to_null(spark, folder):
    pairs = info_table_pairs(spark, folder)
    return pairs.select("fetch_id", "row_pos", "value", text.blank_to_null(F.col("value")).alias("cleaned"))


def _anchors(spark, folder):
    return html_elements(spark, folder).filter(F.col("tag") == "a").select(
        "fetch_id", "pos", F.col("attrs")["href"].alias("href"))


def normalize_link(spark, folder):
    return _anchors(spark, folder).withColumn("path", links.normalize_link(F.col("href")))


def link_slug(spark, folder):
    return _anchors(spark, folder).withColumn("slug", links.link_slug(F.col("href")))


# ---------------------------------------------------------------- stored-table functions

def split_person_name(spark, folder):
    raw = _read(spark, folder, "raw_persons")
    given, surname = text.split_person_name(F.col("person_name"))
    return raw.select("id", "person_name", given.alias("given"), surname.alias("surname"))


def compose_full_name(spark, folder):
    b = _read(spark, folder, "bronze_persons")
    return b.select("id", text.compose_full_name(F.col("given_name"), F.col("surname"),
                                                 F.col("person_name")).alias("full_name"))


def normalize_gender(spark, folder):
    b = _read(spark, folder, "bronze_persons")
    return b.select("id", "gender", text.normalize_gender(F.col("gender")).alias("gender_norm"))


_ENVELOPE_DETAILS = "struct<total_deaths:bigint,millitary_deaths:bigint,civillian_deaths:bigint>"


def total_deaths(spark, folder):
    raw = _read(spark, folder, "raw_countries")
    env = F.from_json(F.coalesce(F.nullif(F.col("payload"), F.lit("")), F.lit("{}")),
                      f"struct<details:{_ENVELOPE_DETAILS}>")
    d = env["details"]
    return raw.select("id", text.total_deaths(d["total_deaths"], d["millitary_deaths"],
                                              d["civillian_deaths"]).alias("total"))


def payload_json(spark, folder):
    raw = _read(spark, folder, "raw_persons")
    obj = payloads.payload_object("payload")
    return raw.select(
        "id",
        payloads.payload_text(obj, "$.basic.person_name").alias("basic_person_name"),
        payloads.payload_text(obj, "$.basic.person_link").alias("basic_person_link"),
        payloads.has_details(obj).alias("has_details"),
        payloads.payload_text(obj, "$.details.name").alias("details_name"),
        payloads.payload_text(obj, "$.details.surname").alias("details_surname"),
        payloads.payload_text(obj, "$.error").alias("error"),
    )


def absolute_url(spark, folder):
    raw = _read(spark, folder, "raw_persons")
    return raw.select("id", links.detail_url(F.col("person_link"), BASE).alias("person_url"),
                      links.country_url(F.col("country_link"), BASE).alias("country_url"))


def is_rate_limited(spark, folder):
    a = runs.distinct_attempts(_read(spark, folder, "fetch_attempts"))
    return a.select("attempt_id", text.is_rate_limited(F.col("error")).alias("rate_limited"))


def retry_after_seconds(spark, folder):
    a = runs.distinct_attempts(_read(spark, folder, "fetch_attempts"))
    return a.select("attempt_id", fetch.retry_after_seconds(F.col("retry_after"), F.col("at")).alias("seconds"))


def local_time_string(spark, folder):
    ev = _read(spark, folder, "run_events")
    return ev.select("event_id", fetch.local_time_string(F.col("at")).alias("at_local"))


def fetch_outcomes(spark, folder):
    return runs.fetch_outcomes(_read(spark, folder, "fetch_attempts")).select(
        "attempt_id", "url", "attempt", "outcome", "delay_s", "is_final")


# ---------------------------------------------------------------- page store

def page_store_scan(spark, folder):
    return page_store.page_store_scan(_pages(spark, folder))


def page_store_upsert(spark, folder, force: bool = False, cutoff=CUTOFF):
    store, batch = page_store.split_at(_pages(spark, folder), cutoff)
    merged = page_store.page_store_upsert(store, batch, force).drop("source")
    out = run_folder(spark, "page_store")
    return tables.materialize(spark, merged, out, "page_store")


def refresh_page_store(spark, folder, force: bool = False, cutoff=CUTOFF):
    pages = _pages(spark, folder)
    fresh = page_store.refresh_page_store(pages, cutoff, force)
    out = run_folder(spark, "page_store")
    fresh = tables.materialize(spark, fresh, out, "page_store")
    report = page_store.cache_report(page_store.refresh_walk(pages, cutoff, force))
    page_store.cache_log_row(report, 1, NOW).write.mode("append").parquet(f"{out}/cache_log.parquet")
    return fresh.select("page_key", "fetch_id", "url", "html", "fetched_at", "source")


def fetch_plan(spark, folder, force: bool = False):
    pages = _pages(spark, folder)
    return page_store.fetch_plan(page_store.current_keys(pages), page_store.current_index_sections(pages), BASE, force)


def cache_report(spark, folder, force: bool = False, cutoff=CUTOFF):
    report = page_store.cache_report(page_store.refresh_walk(_pages(spark, folder), cutoff, force))
    out = run_folder(spark, "cache_log")
    report = tables.materialize(spark, report, out, "cache_report")
    page_store.cache_log_row(report, 1, NOW).write.mode("append").parquet(f"{out}/cache_log.parquet")
    return report


# ---------------------------------------------------------------- listings and envelopes

def dedup_first_seen(spark, folder):
    return keys.dedup_first_seen(page_store.current_index_sections(_pages(spark, folder)))


def entity_links(spark, folder):
    return _crawl(spark, folder, "entity_links").listings.drop("o_fetch", "o_section", "o_entry", "o_item")


def limit_entries(spark, folder, limit: int | None = 100):
    rows = _crawl(spark, folder, "limit_entries").listings.filter(F.col("entity") == "person")
    rows = tables.materialize(spark, rows, run_folder(spark, "limit_entries"), "listings")
    out = []
    for mode in ("extract", "load"):
        kept = keys.limit_entries(rows, limit, mode)
        out.append(kept.select(F.lit(mode).alias("mode"), "section", "item_pos", "item_link"))
    return out[0].unionByName(out[1])


def country_envelopes(spark, folder):
    return _crawl(spark, folder, "country_envelopes").country_envelopes


def entity_envelopes(spark, folder):
    c = _crawl(spark, folder, "entity_envelopes")
    return c.entity_envelopes("person").unionByName(c.entity_envelopes("weapon")).drop(
        "o_fetch", "o_section", "o_entry", "o_item")


def route_envelopes(spark, folder):
    c = _crawl(spark, folder, "route_envelopes")
    ents = c.entity_envelopes("person").unionByName(c.entity_envelopes("weapon"))
    return envelopes.route_envelopes(c.country_envelopes, ents)


def alliance_dimension(spark, folder):
    sections = page_store.current_index_sections(_pages(spark, folder)).select(
        "section", F.col("fetch_id").alias("o_fetch"), F.col("section_pos").alias("o_section"))
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"), sections)
    out = run_folder(spark, "alliances")
    dim = tables.materialize(spark, dim, out, "alliance_dimension")
    dim.select("id_alliance", "alliance_name", F.lit(NOW).cast("timestamp").alias("created_at")).write.parquet(
        f"{out}/alliances.parquet")
    return dim


def _entity_frames(spark, folder, label):
    """Listings of both entities with alliance ids, plus the alliance dimension."""
    c = _crawl(spark, folder, label)
    listings = c.listings
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"),
                                    listings.select("section", "o_fetch", "o_section"))
    dim = tables.materialize(spark, dim, c.scratch, "alliance_dimension")
    return c, layers.alliance_ids(listings, dim), dim


def resolve_country(spark, folder):
    c, rows, _ = _entity_frames(spark, folder, "resolve_country")
    resolved, stubs = layers.resolve_country(rows, _read(spark, folder, "raw_countries"))
    resolved = tables.materialize(spark, resolved, c.scratch, "resolved")
    stubs.withColumn("created_at", F.lit(NOW).cast("timestamp")).write.parquet(f"{c.scratch}/raw_countries_stubs")
    return resolved


def _raw_person_rows(spark, folder, label, routes=("load", "queue"), collapse=True):
    """Person and weapon raw rows of the routed envelopes (first per raw key unless told), with order."""
    c = _crawl(spark, folder, label)
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"),
                                    c.country_envelopes.select("section", F.col("index_fetch_id").alias("o_fetch"), F.col("section_pos").alias("o_section")))
    dim = tables.materialize(spark, dim, c.scratch, "alliance_dimension")
    parts = []
    for entity in ("person", "weapon"):
        e = c.entity_envelopes(entity).withColumn("route", envelopes.route(F.col("details"), F.col("error")))
        e = e.filter(F.col("route").isin(*routes))
        parts.append(e)
    ents = parts[0].unionByName(parts[1])
    ents = layers.alliance_ids(ents, dim)
    resolved, _ = layers.resolve_country(ents, _read(spark, folder, "raw_countries"))
    ents = layers.country_ids(ents, resolved)
    ents = ents.withColumn("payload", F.when(F.col("entity") == "person", layers.entity_payload(presets.PERSON))
                           .otherwise(layers.entity_payload(presets.WEAPON)))
    ents = ents.withColumn("_klink", F.coalesce("item_link", F.lit("")))
    if not collapse:
        return c, ents, dim
    first = keys.first_seen(ents, ["entity", "id_alliance", "country_name", "_klink"], ["section_pos", "item_pos"])
    return c, first, dim


def raw_rows(spark, folder):
    c, ents, dim = _raw_person_rows(spark, folder, "raw_rows")
    cenv = c.country_envelopes.withColumn("route", envelopes.route(F.col("details"), F.col("error")))
    cenv = cenv.filter(F.col("route").isin("load", "queue"))
    cenv = layers.alliance_ids(cenv, dim).withColumn("payload", layers.country_payload())
    cenv = cenv.select("id_alliance", F.col("basic.name").alias("country_name"),
                       F.col("basic.link").alias("country_link"), "payload", "section_pos", "item_pos",
                       F.coalesce("basic.link", F.lit("")).alias("_klink"))
    cfirst = keys.first_seen(cenv, ["id_alliance", "country_name", "_klink"], ["section_pos", "item_pos"])
    countries = cfirst.select(
        F.lit("country").alias("entity"), "id_alliance", F.lit(None).cast("long").alias("country_id"),
        "country_name", "country_link", F.lit(None).cast("string").alias("item_name"),
        F.lit(None).cast("string").alias("item_link"), "payload")
    persons = ents.select("entity", "id_alliance", "country_id", "country_name", "country_link", "item_name",
                          "item_link", "payload")
    return countries.unionByName(persons)


def assign_ids(spark, folder, high_water: int | None = None):
    c, ents, _ = _raw_person_rows(spark, folder, "assign_ids")
    raw = _read(spark, folder, "raw_persons")
    persons = ents.filter(F.col("entity") == "person")
    stored = raw.select(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                        F.col("person_link").alias("_l"))
    new = persons.join(stored, persons["id_alliance"].eqNullSafe(F.col("_a"))
                       & persons["country_name"].eqNullSafe(F.col("_n"))
                       & persons["item_link"].eqNullSafe(F.col("_l")), "left_anti")
    ided = keys.assign_ids(new, ["section_pos", "item_pos"], keys.max_id(raw) if high_water is None else high_water)
    return ided.select("id_alliance", "country_name", F.col("item_link").alias("person_link"), "id")


def append_new(spark, folder):
    c, ents, _ = _raw_person_rows(spark, folder, "append_new")
    raw = _read(spark, folder, "raw_persons")
    batch = ents.filter(F.col("entity") == "person")
    existing = raw.groupBy(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                           F.coalesce("person_link", F.lit("")).alias("_l")).agg(F.min("id").alias("ex_id"))
    j = batch.join(existing, batch["id_alliance"].eqNullSafe(F.col("_a"))
                   & batch["country_name"].eqNullSafe(F.col("_n")) & batch["_klink"].eqNullSafe(F.col("_l")), "left")
    new = keys.assign_ids(j.filter(F.col("ex_id").isNull()), ["section_pos", "item_pos"], keys.max_id(raw),
                          out="new_id")
    j = j.join(new.select("section_pos", "item_pos", "new_id"), ["section_pos", "item_pos"], "left")
    out = j.select("id_alliance", "country_name", F.col("item_link").alias("person_link"),
                   F.coalesce("ex_id", "new_id").alias("id"), F.col("ex_id").isNull().alias("is_new"))
    out = tables.materialize(spark, out, c.scratch, "append_new")
    rows = j.filter(F.col("ex_id").isNull()).select(
        F.col("new_id").alias("id"), "id_alliance", "country_id", "country_name", "country_link",
        F.col("item_name").alias("person_name"), F.col("item_link").alias("person_link"), "payload",
        F.lit(NOW).cast("timestamp").alias("created_at"))
    rows.write.mode("append").parquet(f"{c.scratch}/raw_persons_appended")
    return out


def _loaded(spark, folder, label):
    """Routed 'load' envelopes of all three entities with alliance and country ids."""
    c = _crawl(spark, folder, label)
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"),
                                    c.listings.select("section", "o_fetch", "o_section"))
    dim = tables.materialize(spark, dim, c.scratch, "alliance_dimension")
    return c, dim


def bronze_countries(spark, folder):
    c, _ = _loaded(spark, folder, "bronze_countries")
    cenv = c.country_envelopes.filter(F.col("details").isNotNull())
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"),
                                    cenv.select("section", F.col("index_fetch_id").alias("o_fetch"),
                                                F.col("section_pos").alias("o_section")))
    cenv = layers.alliance_ids(cenv, dim).withColumn("_klink", F.coalesce("basic.link", F.lit("")))
    cenv = cenv.withColumn("country_name", F.col("basic.name"))
    first = keys.first_seen(cenv, ["id_alliance", "country_name", "_klink"], ["index_fetch_id", "section_pos", "item_pos"])
    out = keys.assign_ids(first, ["index_fetch_id", "section_pos", "item_pos"], keys.max_id(_read(spark, folder, "raw_countries")),
                          out="raw_id")
    return out.select("raw_id", *layers.bronze_country_columns())


def silver_countries(spark, folder):
    c, _ = _loaded(spark, folder, "silver_countries")
    cenv = c.country_envelopes.filter(F.col("details").isNotNull())
    dim = layers.alliance_dimension(_read(spark, folder, "alliances"),
                                    cenv.select("section", F.col("index_fetch_id").alias("o_fetch"),
                                                F.col("section_pos").alias("o_section")))
    cenv = layers.alliance_ids(cenv, dim).withColumn("_klink", F.coalesce("basic.link", F.lit("")))
    cenv = cenv.withColumn("country_name", F.col("basic.name"))
    first = keys.first_seen(cenv, ["id_alliance", "country_name", "_klink"], ["index_fetch_id", "section_pos", "item_pos"])
    out = keys.assign_ids(first, ["index_fetch_id", "section_pos", "item_pos"], keys.max_id(_read(spark, folder, "raw_countries")),
                          out="raw_id")
    return out.select(F.col("raw_id").alias("bronze_id"), "raw_id", *layers.silver_country_columns())


def _entity_layer(spark, folder, entity, label):
    """First 'load' envelope per raw key of one entity, with a raw id (values open)."""
    c, ents, _ = _raw_person_rows(spark, folder, label, routes=("load",))
    rows = ents.filter(F.col("entity") == entity)
    return keys.assign_ids(rows, ["section_pos", "item_pos"], 0, out="raw_id")


def bronze_persons(spark, folder):
    rows = _entity_layer(spark, folder, "person", "bronze_persons")
    return rows.select("raw_id", *layers.bronze_person_columns())


def silver_persons(spark, folder):
    rows = _entity_layer(spark, folder, "person", "silver_persons")
    return rows.select(F.col("raw_id").alias("bronze_id"), "raw_id", *layers.silver_person_columns())


def bronze_weapons(spark, folder):
    rows = _entity_layer(spark, folder, "weapon", "bronze_weapons")
    return rows.select("raw_id", *layers.bronze_weapon_columns())


def silver_weapons(spark, folder):
    rows = _entity_layer(spark, folder, "weapon", "silver_weapons")
    return rows.select(F.col("raw_id").alias("bronze_id"), "raw_id", *layers.silver_weapon_columns())


# ---------------------------------------------------------------- runs

def run_log(spark, folder):
    return runs.run_log(_read(spark, folder, "run_events"))


def latest_logs(spark, folder, n: int = 20):
    return runs.latest_logs(runs.run_log(_read(spark, folder, "run_events")), n)


def crawl_run_report(spark, folder):
    log = runs.run_log(_read(spark, folder, "run_events"))
    return runs.crawl_run_report(log, runs.fetch_outcomes(_read(spark, folder, "fetch_attempts")))


# ---------------------------------------------------------------- serving

def list_alliances(spark, folder):
    a = _read(spark, folder, "alliances")
    ranked = keys.sequence(a, [], ["alliance_name"], ["id_alliance"], out="pos", start=1)
    return ranked.select("id_alliance", "alliance_name", F.col("pos").cast("int").alias("pos"))


def _ranked_in_alliance(spark, folder, table: str, alliance_name: str, order: str) -> DataFrame:
    """Rows of a stored layer that belong to one alliance, with their rank by name, nulls first."""
    rows = _read(spark, folder, table)
    a = _read(spark, folder, "alliances").filter(F.col("alliance_name") == alliance_name).select(
        F.col("id_alliance").alias("_aid"), "alliance_name")
    rows = rows.join(a, rows["id_alliance"] == F.col("_aid")).drop("_aid")
    ranked = keys.ranked(rows, [order, "id"], run_folder(spark, f"{table}_by_name"))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def silver_by_alliance(spark, folder, alliance_name: str = "Iron Compact"):
    return _ranked_in_alliance(spark, folder, "silver_persons", alliance_name, "full_name").select(
        "id", "bronze_id", "raw_id", "country_id", "id_alliance", "alliance_name", "full_name", "country_name",
        "country_link", "person_link", "born", "died", "category", "gender", "img", "rank")


def countries_by_alliance(spark, folder, alliance_name: str = "Iron Compact"):
    return _ranked_in_alliance(spark, folder, "silver_countries", alliance_name, "country_name").select(
        "id", "bronze_id", "raw_id", "id_alliance", "alliance_name", "country_name", "link", "full_name",
        "military_deaths", "civilian_deaths", "civilian_holocaust_deaths", "total_deaths", "population", "entry_date",
        "flag", "rank")


def alliance_overview(spark, folder):
    """Totals of the clean layers per alliance."""
    return reports.alliance_overview(*[_read(spark, folder, t) for t in (
        "alliances", "silver_countries", "silver_persons", "silver_weapons")])


def warehouse_coverage(spark, folder):
    """What the site lists against what the warehouse holds, per country."""
    c = _crawl(spark, folder, "coverage")
    stored = {"person": {"silver": "silver_persons", "queue": "retry_persons", "raw": "raw_persons"},
              "weapon": {"silver": "silver_weapons", "raw": "raw_weapons"}}
    stored = {e: {state: _read(spark, folder, t) for state, t in of.items()} for e, of in stored.items()}
    return reports.warehouse_coverage(c.listings, c.store_keys, _read(spark, folder, "alliances"), stored, BASE)


# ---------------------------------------------------------------- queue

def retry_batch(spark, folder, n: int | None = retry.DEFAULT_BATCH):
    return retry.retry_batch(_read(spark, folder, "retry_persons"), _read(spark, folder, "raw_persons"),
                             _read(spark, folder, "alliances"), n).select(
        "id", "raw_id", "country_id", "id_alliance", "country_name", "person_name", "person_link", "payload",
        "last_error", "retry_count", "alliance_name", "batch_pos")


def queue_backlog_age(spark, folder):
    return retry.queue_backlog_age(_read(spark, folder, "retry_persons"), _read(spark, folder, "raw_persons"),
                                   _read(spark, folder, "alliances"))


# ---------------------------------------------------------------- snapshots

def read_sectioned_json(spark, folder):
    return snapshots.read_sectioned_json(_read(spark, folder, "detail_snapshots"))


def write_sectioned_json(spark, folder):
    c = _crawl(spark, folder, "snapshots")
    ctry = normalize_country_envelopes(c.country_envelopes).select(
        "entity", "section", "section_pos", "item_pos", "basic", "details", "error")
    rows = [snapshots.write_sectioned_json(ctry)]
    for entity in ("person", "weapon"):
        e = c.entity_envelopes(entity)
        rows.append(snapshots.write_sectioned_json(e.select(
            "entity", "section", "section_pos", "item_pos",
            layers.entity_basic(presets.PRESETS[entity]).alias("basic"), "details", "error")))
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    out = tables.materialize(spark, out, c.scratch, "envelope_rows")
    snapshots.save_snapshots(out, c.scratch)
    return out


# ---------------------------------------------------------------- repair

def _stored(spark, folder) -> dict:
    from strata.operators import repair
    return {name: _read(spark, folder, name) for name in repair.PERSONS.tables}


def dedup_keep_min_id(spark, folder):
    from strata.operators import repair
    out = run_folder(spark, "dedup")
    t, rep = repair.dedup_keep_min_id(_stored(spark, folder))
    rep = tables.materialize(spark, rep, out, "removed")
    for name in ("raw_countries", "raw_persons", "bronze_persons", "silver_persons", "retry_persons"):
        tables.write_table(t[name], out, name)
    return rep


def constraint_violations(spark, folder):
    from strata.operators import repair
    return repair.constraint_violations(_stored(spark, folder))


def infer_missing_countries(spark, folder):
    from strata.operators import repair
    out = run_folder(spark, "infer_countries")
    stubs = repair.infer_missing_countries(_read(spark, folder, "raw_persons"), _read(spark, folder, "raw_countries"))
    stubs = tables.materialize(spark, stubs, out, "stubs")
    stubs.withColumn("created_at", F.lit(NOW).cast("timestamp")).write.parquet(f"{out}/raw_countries_appended")
    return stubs


def backfill_country_id(spark, folder):
    from strata.operators import repair
    r = repair.backfill_country_id(_read(spark, folder, "raw_persons"), _read(spark, folder, "raw_countries"))
    return r.select("id", "country_id", "filled")


def backfill_lineage(spark, folder):
    from strata.operators import repair
    t = repair.backfill_lineage(_stored(spark, folder))
    parts = [t[name].select(F.lit(name).alias("table_name"), "id", "raw_id", "country_id", "id_alliance")
             for name in ("bronze_persons", "silver_persons", "retry_persons")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_retry_raw_id(spark, folder):
    from strata.operators import repair
    q = repair.backfill_retry_raw_id(_read(spark, folder, "retry_persons"), _read(spark, folder, "raw_persons"))
    return q.select("id", "raw_id")


def purge_orphans(spark, folder):
    from strata.operators import repair
    out = run_folder(spark, "purge")
    t, rep = repair.purge_orphans(_stored(spark, folder))
    rep = tables.materialize(spark, rep, out, "purged")
    tables.write_table(t["bronze_persons"], out, "bronze_persons")
    tables.write_table(t["silver_persons"], out, "silver_persons")
    return rep


def cascade_delete(spark, folder):
    from strata.operators import repair
    out = run_folder(spark, "cascade")
    t = _stored(spark, folder)
    _, rep = repair.dedup_keep_min_id(t, repair.PERSONS.unique[:2])
    rep = tables.materialize(spark, rep, out, "dedup")
    t2, casc = repair.cascade_delete(t, rep.filter(F.col("table_name") == "raw_countries").select("id"),
                                     rep.filter(F.col("table_name") == "raw_persons").select("id"))
    casc = tables.materialize(spark, casc, out, "cascade")
    for name in ("raw_countries", "raw_persons", "bronze_persons", "silver_persons", "retry_persons"):
        tables.write_table(t2[name], out, name)
    return casc


def migrate_legacy(spark, folder):
    from strata.operators import repair
    out = run_folder(spark, "migrate")
    q = repair.migrate_legacy(_read(spark, folder, "retry_persons"), _read(spark, folder, "alliances"))
    q = tables.materialize(spark, q.drop("alliance"), out, "retry_persons")
    return q


def repair_warehouse(spark, folder):
    from strata.plans import jobs
    return jobs.repair_warehouse(jobs.context(spark, folder, run_folder(spark, "warehouse")))


def repair_countries(spark, folder):
    """The country layers and their queue, repaired into a new warehouse folder."""
    from strata.operators import repair
    from strata.plans import jobs
    return jobs.repair_warehouse(jobs.context(spark, folder, run_folder(spark, "warehouse")), of=repair.COUNTRIES)


# ---------------------------------------------------------------- loading and the queue

def _person_load(spark, folder, label):
    from strata.plans import jobs
    from strata.plans.load import load_layers
    ctx = jobs.context(spark, folder, run_folder(spark, label), **jobs.NEEDS_OF_JOB["persons"])
    crawl = ctx.crawl("full")
    env = crawl.entity_envelopes("person")
    return ctx, crawl, load_layers(ctx.wh, env, "person", f"{ctx.scratch}/load", ctx.now)


def load_layers(spark, folder):
    _, _, res = _person_load(spark, folder, "load_layers")
    return res.results


def change_counts(spark, folder):
    _, _, res = _person_load(spark, folder, "change_counts")
    return res.changes


def _queued_batch(spark, folder):
    """Person envelopes routed 'queue' with their raw ids (existing, or new above the stored ones)."""
    c, ents, dim = _raw_person_rows(spark, folder, "retry_enqueue", routes=("queue",), collapse=False)
    rows = ents.filter(F.col("entity") == "person")
    raw = _read(spark, folder, "raw_persons")
    existing = raw.groupBy(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                           F.coalesce("person_link", F.lit("")).alias("_l")).agg(F.min("id").alias("ex_id"))
    j = rows.join(existing, rows["id_alliance"].eqNullSafe(F.col("_a")) & rows["country_name"].eqNullSafe(
        F.col("_n")) & rows["_klink"].eqNullSafe(F.col("_l")), "left")
    firsts = keys.first_seen(j.filter(F.col("ex_id").isNull()).select(
        "id_alliance", "country_name", "_klink", "section_pos", "item_pos"),
        ["id_alliance", "country_name", "_klink"], ["section_pos", "item_pos"])
    new = keys.assign_ids(firsts, ["section_pos", "item_pos"], keys.max_id(raw), out="new_id").select(
        F.col("id_alliance").alias("_na"), F.col("country_name").alias("_nn"), F.col("_klink").alias("_nl"),
        "new_id")
    j = j.join(new, j["id_alliance"].eqNullSafe(F.col("_na")) & j["country_name"].eqNullSafe(F.col("_nn"))
               & j["_klink"].eqNullSafe(F.col("_nl")), "left")
    return c, j.select(
        "id_alliance", F.col("item_link").alias("person_link"), "country_name",
        F.col("item_name").alias("person_name"),
        F.to_json(layers.entity_basic(presets.PERSON), {"ignoreNullFields": "false"}).alias("payload"),
        F.col("error").alias("last_error"), F.coalesce("ex_id", "new_id").alias("raw_id"), "country_id",
        "section_pos", "item_pos")


def retry_enqueue(spark, folder):
    c, batch = _queued_batch(spark, folder)
    ups, full = retry.retry_enqueue(_read(spark, folder, "retry_persons"), batch, presets.PERSON, NOW)
    ups = tables.materialize(spark, ups, c.scratch, "upserted")
    tables.write_table(full, c.scratch, "retry_persons")
    return ups.select("id", "raw_id", "country_id", "id_alliance", "country_name", "person_name", "person_link",
                      "payload", "last_error", "retry_count", "created_at", "updated_at", "is_new")


def _drain(spark, folder, label, n):
    from strata.plans import jobs
    ctx = jobs.context(spark, folder, run_folder(spark, label))
    before = ctx.wh.read("retry_persons")
    before = tables.materialize(spark, before, ctx.scratch, "queue_before")
    crawl = Crawl(spark, ctx.pages(), ctx.attempts(), f"{ctx.scratch}/crawl", ctx.base)
    outcomes = jobs.drain_queue(ctx, crawl, "person", n)
    return ctx, before, outcomes


def retry_drain(spark, folder, n: int | None = retry.DEFAULT_BATCH):
    _, _, outcomes = _drain(spark, folder, "retry_drain", n)
    return outcomes


def country_retry_drain(spark, folder, n: int | None = None):
    """The queued countries (``n`` None: all) tried once against the stored pages."""
    from strata.plans import jobs
    ctx = jobs.context(spark, folder, run_folder(spark, "country_drain"))
    crawl = Crawl(spark, ctx.pages(), ctx.attempts(), f"{ctx.scratch}/crawl", ctx.base)
    return jobs.drain_countries(ctx, crawl, n).drop("values")


def apply_recrawl(spark, folder, base: str = BASE):
    """Clean rows brought up to date with the later crawl batch, and queued items added whose page has arrived."""
    from strata.plans import jobs, recrawl
    ctx = jobs.context(spark, folder, run_folder(spark, "recrawl"), base=base)
    return recrawl.apply_recrawl(ctx, tables.read_table(spark, folder, "site_refetches", schemas.SITE_PAGES))


def retry_mark_failed(spark, folder, n: int | None = retry.DEFAULT_BATCH):
    ctx, before, outcomes = _drain(spark, folder, "retry_mark_failed", n)
    after = ctx.wh.read("retry_persons")
    failed = outcomes.filter(F.col("outcome") == "failed").select("id")
    return after.join(failed, "id", "left_semi").select("id", "retry_count", "last_error", "updated_at")


def retry_summary(spark, folder, n: int | None = retry.DEFAULT_BATCH):
    ctx, _, outcomes = _drain(spark, folder, "retry_summary", n)
    return retry.retry_summary(outcomes, ctx.wh.read("retry_persons"))


def retry_remove(spark, folder, mode: str = "key", removal=None):
    """Dequeue by ``mode``; ``removal`` holds the keys (``id`` or ``raw_id``), by default of the persons loaded."""
    c = _crawl(spark, folder, "retry_remove")
    queue, alliances = _read(spark, folder, "retry_persons"), _read(spark, folder, "alliances")
    if removal is None:
        env = c.entity_envelopes("person").filter(F.col("details").isNotNull())
        removal = env.select("section", "item_link")
        if mode != "key":
            loaded, _ = retry.retry_remove(queue, removal, "key", alliances)
            removal = queue.join(loaded.select("id"), "id", "left_semi").select("id", "raw_id")
    removed, rest = retry.retry_remove(queue, removal, mode, alliances)
    removed = tables.materialize(spark, removed, c.scratch, "removed")
    tables.write_table(rest, c.scratch, "retry_persons")
    return removed


# ---------------------------------------------------------------- jobs

def _job(spark, folder, job, base=BASE, force=False, **kw):
    """One job on a new warehouse; ``replay`` (a snapshot id or 'latest') loads a saved snapshot instead of pages."""
    from strata.plans import jobs
    ctx = jobs.context(spark, folder, run_folder(spark, job), base=base, force=force, **jobs.NEEDS_OF_JOB[job])
    res = jobs.run_job(ctx, job, **kw)
    return ctx, res, jobs.job_output(ctx, jobs.ENTITY_OF_JOB[job], res)


def countries_job(spark, folder, base: str = BASE, force: bool = False, replay=None):
    _, _, out = _job(spark, folder, "countries", base, force, replay=replay)
    return out.select("id_alliance", "country_name", "link", "full_name", "military_deaths", "civilian_deaths",
                      "civilian_holocaust_deaths", "total_deaths", "population", "entry_date", "flag")


def persons_job(spark, folder, limit: int | None = None, base: str = BASE, replay=None):
    _, _, out = _job(spark, folder, "persons", base, limit=limit, replay=replay)
    return out.select("id_alliance", "country_id", "full_name", "country_name", "country_link", "person_link",
                      "born", "died", "category", "gender", "img")


def weapons_job(spark, folder, limit: int | None = None, base: str = BASE, replay=None):
    _, _, out = _job(spark, folder, "weapons", base, limit=limit, replay=replay)
    return out.select("id_alliance", "country_id", "full_name", "country_name", "country_link", "weapon_link",
                      "origin_country", "weapon_type", "caliber", "capacity", "length", "barrel_length", "weight",
                      "range_value", "muzzle_velocity", "img")


def full_refresh(spark, folder, limit: int | None = None, include_countries: bool = True, include_persons: bool = True,
                 include_weapons: bool = True):
    from strata.plans import jobs
    wanted = {"countries": include_countries, "persons": include_persons, "weapons": include_weapons}
    ctx = jobs.context(spark, folder, run_folder(spark, "full_refresh"))
    return jobs.full_refresh(ctx, [job for job, run in wanted.items() if run], limit)


def replay_snapshot(spark, folder, limit: int | None = None, snapshot_ids: dict | None = None):
    """``snapshot_ids`` by entity (country, person, weapon); the latest one where none is given."""
    from strata.plans import jobs
    ctx = jobs.context(spark, folder, run_folder(spark, "replay"))
    return jobs.replay_snapshot(ctx, snapshot_ids, limit)


def stale_silver_persons(spark, folder):
    """Stored silver persons whose current page now gives different field values."""
    c = _crawl(spark, folder, "stale_silver")
    silver = _read(spark, folder, "silver_persons")
    raw = _read(spark, folder, "raw_persons").select(F.col("id").alias("_rid"), F.col("person_name").alias("_lname"))
    s = silver.join(raw, silver["raw_id"] == F.col("_rid"), "left")
    s = s.withColumn("page_key", F.concat(F.lit(BASE), text.strip(F.col("person_link"))))
    recs = c.records_of("person", s)
    pages = c.store_keys.select("page_key", F.col("fetch_id").alias("_fid"))
    j = s.join(pages, "page_key").join(recs.withColumnRenamed("fetch_id", "_fid"), "_fid")
    fresh = {
        "full_name": text.compose_full_name(F.col("name"), F.col("surname"), F.col("_lname")),
        "born": F.col("born_new"), "died": F.col("died_new"), "category": F.col("category_new"),
        "gender": text.normalize_gender(F.col("gender_new")), "img": F.col("img_new"),
    }
    j = j.select(*[silver[c_] for c_ in silver.columns], "_lname", "name", "surname",
                 *[recs[f].alias(f"{f}_new") for f in ("born", "died", "category", "gender", "img")])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f).eqNullSafe(expr), F.lit(f)) for f, expr in fresh.items()
    ]))
    return j.select("id", "person_link", changed.alias("changed")).filter(F.size("changed") > 0)


def weapon_stale_silver(spark, folder, base: str = BASE):
    """Stored silver weapons whose current page now gives different field values."""
    c = Crawl(spark, _pages(spark, folder), _read(spark, folder, "fetch_attempts"), run_folder(spark, "stale_weapons"), base)
    preset = presets.PRESETS["weapon"]
    names = _read(spark, folder, "raw_weapons").select(F.col("id").alias("raw_id"), F.col("weapon_name").alias("item_name"))
    stored = _read(spark, folder, "silver_weapons").withColumn(
        "page_key", F.concat(F.lit(base), text.strip(F.col("weapon_link"))))
    fields = ["full_name", *[column for _, column in presets.WEAPON_BRONZE_COLUMNS]]
    details = envelopes.details_map(c.records_of("weapon", stored), preset).withColumnRenamed("record", "details")
    old = stored.select("id", "raw_id", "page_key", "country_id", "id_alliance", "country_name", "country_link",
                        F.col("weapon_link").alias("item_link"), F.struct(*fields).alias("old"))
    rows = old.join(c.store_keys.select("page_key", "fetch_id"), "page_key").join(details, "fetch_id").join(names, "raw_id", "left")
    rows = rows.select("id", "old", F.struct(*layers.silver_weapon_columns()).alias("new"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in fields]))
    return rows.select("id", "new.weapon_link", changed.alias("changed")).filter(F.size("changed") > 0)


def rebuild_silver_persons(spark, folder):
    """The clean person layer rebuilt from stored payloads; the new version is written to the run folder."""
    rows = reports.rebuild_silver_persons(_read(spark, folder, "raw_persons"), _read(spark, folder, "silver_persons"))
    return tables.materialize(spark, rows, run_folder(spark, "rebuild_persons"), "silver_persons")


# ---------------------------------------------------------------- history

def _all_fetches(spark, folder) -> DataFrame:
    """The archive and the crawl batch that followed it."""
    later = tables.read_table(spark, folder, "site_refetches", schemas.SITE_PAGES)
    return _pages(spark, folder).unionByName(later)


def _record_fetches(spark, folder) -> DataFrame:
    return _all_fetches(spark, folder).filter(extract.page_kind(F.col("url")).isin(*ENTITY_KINDS))


def _record_values(spark, fetches: DataFrame, work: str) -> DataFrame:
    parsed = tables.materialize(spark, html.parse_pages(spread(fetches)), work, "parsed_pages")
    records = {"country": extract.country_details, "person": extract.person_details, "weapon": extract.weapon_details}
    values = [history.record_values(details(parsed, BASE), entity) for entity, details in records.items()]
    return values[0].unionByName(values[1]).unionByName(values[2])


def page_store_history(spark, folder):
    """Fetches and text changes of every page."""
    return history.page_store_history(_all_fetches(spark, folder))


def record_history(spark, folder):
    """Versions of every country, person and weapon record; also written as a table to the run folder."""
    work = run_folder(spark, "record_history")
    fetches = _record_fetches(spark, folder).filter(F.col("html").rlike(r"(?U)\S"))
    values = _record_values(spark, fetches, work)
    return tables.materialize(spark, history.record_history(values, fetches), work, "record_history")


def extraction_health(spark, folder):
    """Share of each month's pages that fill each field, to notice a change of the site's layout."""
    ensure_utc(spark)
    fetches = _record_fetches(spark, folder)
    return history.extraction_health(_record_values(spark, fetches, run_folder(spark, "extraction_health")), fetches)


# ---------------------------------------------------------------- catalogues

def person_catalogue(spark, folder):
    """One record per person across all countries and alliances."""
    return catalogues.person_catalogue(_read(spark, folder, "silver_persons"))


def weapon_catalogue(spark, folder):
    """One record per weapon across all countries, with its measures as numbers."""
    return catalogues.weapon_catalogue(_read(spark, folder, "silver_weapons"))


def country_dossiers(spark, folder):
    """One document per country with its persons and weapons; also written as JSON to the run folder.

    Beside the documents lie the persons and weapons whose country is not known.
    """
    work = run_folder(spark, "country_dossiers")
    alliances, raw, countries, persons, weapons = (_read(spark, folder, t) for t in (
        "alliances", "raw_countries", "silver_countries", "silver_persons", "silver_weapons"))
    documents = tables.materialize(spark, catalogues.country_dossiers(alliances, raw, countries, persons, weapons), work, "country_dossiers")
    documents.write.option("ignoreNullFields", False).json(f"{work}/documents")
    for name, silver in (("persons_without_country", persons), ("weapons_without_country", weapons)):
        tables.write_table(catalogues.without_country(silver, raw), work, name)
    return documents


# ---------------------------------------------------------------- crawl planning

def crawl_frontier(spark, folder, base: str = BASE):
    """Pages that stored pages link to but the store lacks."""
    work = run_folder(spark, "crawl_frontier")
    pages = _pages(spark, folder)
    filled = page_store.current_pages(pages, page_store.current_keys(pages)).filter("html <> ''")
    parsed = html.parse_pages(spread(filled), ("a",))
    edges = tables.materialize(spark, frontier.page_links(parsed, base), work, "page_links")
    stored = tables.materialize(spark, filled.select(links.address(F.col("url")).alias("address")).distinct(), work, "stored_addresses")
    return frontier.crawl_frontier(edges, stored, runs.distinct_attempts(_read(spark, folder, "fetch_attempts")), work, base)


def rate_limit_curve(spark, folder, seconds: int = 60):
    """How often the site refuses a request, by the number of requests in the minute before."""
    return runs.rate_limit_curve(_read(spark, folder, "fetch_attempts"), seconds)


# ---------------------------------------------------------------- streams

def stream_page_ingest(spark, folder):
    from strata.streaming import ingest
    work = run_folder(spark, "stream_pages")
    ingest.stream_page_ingest(spark, folder, work)
    return ingest.page_store_from_changes(spark, work)


def stream_fetch_outcomes(spark, folder):
    from strata.streaming import ingest
    work = run_folder(spark, "stream_outcomes")
    ingest.stream_fetch_outcomes(spark, folder, work)
    return ingest.fetch_outcomes_from_changes(spark, work)


def stream_run_log(spark, folder):
    from strata.streaming import ingest
    work = run_folder(spark, "stream_run_log")
    ingest.stream_run_log(spark, folder, work)
    return ingest.run_log_from_stream(spark, work)


def stream_person_ingest(spark, folder):
    from strata.streaming import ingest
    work = run_folder(spark, "stream_persons")
    _, ctx = ingest.stream_person_ingest(spark, folder, work)
    return ctx.wh.read("silver_persons")
