"""Listings and envelopes: fan countries out to their persons or weapons, attach details or errors.

An envelope is ``{basic, details, error}``: ``details`` present (even empty)
means the record was extracted; null details carry the fetch error. Each
distinct detail page is parsed once; listings join back to its record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import presets
from strata.functions import links, text
from strata.operators import keys


def _non_blank(col) -> Column:
    return F.coalesce(F.length(text.strip(col)), F.lit(0)) > 0


def entity_links(sections: DataFrame, store: DataFrame, store_links: DataFrame) -> DataFrame:
    """Listings of persons and weapons per linked country of the index.

    sections: index_sections of the current index pages; store: the page
    store; store_links: section_links of the store's country pages.
    Output: entity, section, section_pos, item_pos, country_name, country_link,
    item_name, item_link (plus ``o_fetch, o_section, o_entry, o_item`` order columns).
    """
    entries = sections.filter(_non_blank(F.col("link"))).select(
        F.col("fetch_id").alias("o_fetch"), "section", F.col("section_pos").alias("o_section"),
        F.col("item_pos").alias("o_entry"), F.col("name").alias("country_name"),
        F.col("link").alias("country_link"), links.link_slug(F.col("link")).alias("slug"),
    )
    pages = store.select(F.col("page_key").alias("slug"), F.col("fetch_id").alias("page_fetch"))
    listed = store_links.select(
        F.col("fetch_id").alias("page_fetch"), "entity", F.col("item_pos").alias("o_item"),
        F.col("name").alias("item_name"), F.col("link").alias("item_link"),
    )
    fan = entries.join(pages, "slug").join(listed, "page_fetch")
    fan = fan.select("entity", "section", "country_name", "country_link", "item_name", "item_link",
                     "o_fetch", "o_section", "o_entry", "o_item")
    kept = keys.first_seen(fan, ["entity", "section", "country_name", "item_link"],
                           ["o_fetch", "o_section", "o_entry", "o_item"])
    # Section rank: a small table (one row per section), joined back.
    firsts = kept.groupBy("entity", "section").agg(F.min(F.struct("o_fetch", "o_section", "o_entry")).alias("f"))
    ranked = keys.sequence(firsts.select("entity", "section", "f.o_fetch", "f.o_section", "f.o_entry"),
                           ["entity"], ["o_fetch", "o_section", "o_entry"], [], out="section_pos")
    kept = kept.join(ranked.select("entity", "section", F.col("section_pos").cast("int")), ["entity", "section"])
    kept = keys.sequence(kept, ["entity", "section"], ["o_fetch", "o_section", "o_entry"], ["o_item"],
                         out="item_pos")
    return kept.select(
        "entity", "section", "section_pos", F.col("item_pos").cast("int").alias("item_pos"), "country_name",
        "country_link", "item_name", "item_link", "o_fetch", "o_section", "o_entry", "o_item",
    )


def last_attempt_errors(attempts: DataFrame) -> DataFrame:
    """(url, error, has_attempt) of each URL's last attempt: latest at, then attempt_id."""
    return attempts.groupBy("url").agg(
        F.max_by("error", F.struct("at", "attempt_id")).alias("last_error")
    ).withColumn("has_attempt", F.lit(True))


def _fetch_error(has_attempt: Column, last_error: Column) -> Column:
    return F.when(has_attempt, last_error).otherwise(F.lit(presets.PAGE_NOT_AVAILABLE))


def country_page_details(records: DataFrame) -> DataFrame:
    """(fetch_id, details) of country records, with the field names of stored envelopes."""
    return records.select("fetch_id", F.struct(
        "full_name", "alliance",
        F.col("military_deaths").alias("millitary_deaths"),
        F.col("civilian_deaths").alias("civillian_deaths"),
        F.col("civilian_holocaust_deaths").alias("civillian_holocaust_deaths"),
        "total_deaths", "population", "entry_date", "flag",
    ).alias("details"))


def country_envelopes(sections: DataFrame, store: DataFrame, details: DataFrame, attempts: DataFrame,
                      base: str = links.DEFAULT_BASE) -> DataFrame:
    """One envelope per index entry.

    details: country_details of the store's country pages (by fetch_id).
    Output: index_fetch_id, section, section_pos, item_pos, basic, details, error.
    """
    linked = _non_blank(F.col("link"))
    e = sections.select(
        F.col("fetch_id").alias("index_fetch_id"), "section", "section_pos", "item_pos", "name", "link",
        F.when(linked, links.link_slug(F.col("link"))).alias("slug"),
        F.when(linked, links.country_url(F.col("link"), base)).alias("fetch_url"),
    )
    pages = store.select(F.col("page_key").alias("slug"), F.col("fetch_id").alias("page_fetch"))
    d = country_page_details(details).withColumnRenamed("fetch_id", "page_fetch").withColumnRenamed("details", "page_details")
    err = last_attempt_errors(attempts).withColumnRenamed("url", "fetch_url")
    j = e.join(pages, "slug", "left").join(d, "page_fetch", "left").join(err, "fetch_url", "left")
    null_details = F.struct(
        F.lit(None).cast("string").alias("full_name"), F.col("section").alias("alliance"),
        *[F.lit(None).cast("long").alias(c) for c in (
            "millitary_deaths", "civillian_deaths", "civillian_holocaust_deaths", "total_deaths", "population")],
        F.lit(None).cast("string").alias("entry_date"), F.lit(None).cast("string").alias("flag"),
    )
    has_page = F.col("page_details").isNotNull()
    return j.select(
        "index_fetch_id", "section", "section_pos", "item_pos",
        F.struct(F.col("name").alias("name"), F.col("link").alias("link")).alias("basic"),
        F.when(~linked, null_details).when(has_page, F.col("page_details")).alias("details"),
        F.when(~linked | has_page, F.lit(None).cast("string"))
        .otherwise(_fetch_error(F.col("has_attempt").isNotNull(), F.col("last_error"))).alias("error"),
    )


def details_map(record: DataFrame, preset: presets.EntityPreset) -> DataFrame:
    """(fetch_id, details map) with the stored envelope keys of the entity's record."""
    kv = []
    for field, key in preset.envelope_keys:
        kv += [F.lit(key), F.col(field).cast("string")]
    return record.select("fetch_id", F.create_map(*kv).alias("record"))


def entity_envelopes(listings: DataFrame, store: DataFrame, records: DataFrame, attempts: DataFrame,
                     preset: presets.EntityPreset, base: str = links.DEFAULT_BASE) -> DataFrame:
    """One envelope per listing of ``preset``'s entity.

    records: person_details or weapon_details of the store's pages (by fetch_id).
    Output: entity, section, section_pos, item_pos, country_name, country_link,
    item_name, item_link, details map<string,string>, error.
    """
    rows = listings.filter(F.col("entity") == preset.name)
    has_link = _non_blank(F.col("item_link"))
    rows = rows.withColumn("page_key", F.when(has_link, links.detail_url(F.col("item_link"), base)))
    pages = store.select("page_key", F.col("fetch_id").alias("page_fetch"))
    recs = details_map(records, preset).withColumnRenamed("fetch_id", "page_fetch")
    err = last_attempt_errors(attempts).withColumnRenamed("url", "page_key")
    j = rows.join(pages, "page_key", "left").join(recs, "page_fetch", "left").join(err, "page_key", "left")
    # The listing's own link replaces the page's, in the record's key order.
    ordered = F.create_map(*[
        x for field, key in preset.envelope_keys
        for x in (F.lit(key), F.col("item_link") if key == "link" else F.col("record")[key])
    ])
    details = F.when(F.col("record").isNotNull(), ordered)
    error = (
        F.when(~has_link, F.lit(preset.missing_link_error))
        .when(F.col("record").isNotNull(), F.lit(None))
        .otherwise(_fetch_error(F.col("has_attempt").isNotNull(), F.col("last_error")))
    )
    extra = [c for c in ("o_fetch", "o_section", "o_entry", "o_item") if c in listings.columns]
    return j.select(
        F.lit(preset.name).alias("entity"), "section", "section_pos", "item_pos", "country_name", "country_link",
        "item_name", "item_link", details.alias("details"), error.alias("error"), *extra,
    )


def route(details: Column, error: Column) -> Column:
    """'load' when details are present, 'queue' when rate limited, else 'rejected'."""
    return (
        F.when(details.isNotNull(), F.lit("load"))
        .when(text.is_rate_limited(error), F.lit("queue"))
        .otherwise(F.lit("rejected"))
    )


def route_envelopes(country: DataFrame | None, entities: DataFrame | None) -> DataFrame:
    """entity, section, item_pos, route, error for every envelope (each takes exactly one route)."""
    parts = []
    if country is not None:
        parts.append(country.select(F.lit("country").alias("entity"), "section", "item_pos",
                                    route(F.col("details"), F.col("error")).alias("route"), "error"))
    if entities is not None:
        parts.append(entities.select("entity", "section", "item_pos",
                                     route(F.col("details"), F.col("error")).alias("route"), "error"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
