"""Reports over the stored warehouse: totals per alliance, coverage of what the site lists, and rebuilt layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import links, payloads, text

PERSON_FIELDS = ("full_name", "gender", "born", "died", "category", "img")


def alliance_overview(alliances: DataFrame, countries: DataFrame, persons: DataFrame, weapons: DataFrame) -> DataFrame:
    """Countries, population, deaths, persons and weapons per alliance, alliances without any included.

    A country stored twice counts once, by its lowest id; an item listed under two countries counts once.
    """
    figures = ("population", "military_deaths", "civilian_deaths", "total_deaths")
    once = countries.groupBy("id_alliance", "country_name", "link").agg(F.min_by(F.struct(*figures), "id").alias("c"))
    once = once.select("id_alliance", "c.*")
    both = F.col("total_deaths").isNotNull() & (F.col("population") > 0)
    totals = once.groupBy("id_alliance").agg(
        F.count("*").alias("countries"), *[F.sum(c).alias(c) for c in figures],
        (F.sum(F.when(both, F.col("total_deaths"))) / F.sum(F.when(both, F.col("population")))).alias("death_rate"))

    def items(rows: DataFrame, link: str, name: str) -> DataFrame:
        return rows.groupBy("id_alliance").agg(F.count_distinct(text.blank_to_null(F.col(link))).alias(name))

    out = alliances.select("id_alliance", "alliance_name").join(totals, "id_alliance", "left")
    out = out.join(items(persons, "person_link", "persons"), "id_alliance", "left")
    out = out.join(items(weapons, "weapon_link", "weapons"), "id_alliance", "left")
    return out.fillna(0, ["countries", "persons", "weapons"]).select(
        "id_alliance", "alliance_name", "countries", *figures, "death_rate", "persons", "weapons")


def warehouse_coverage(listings: DataFrame, store: DataFrame, alliances: DataFrame, stored: dict[str, dict[str, DataFrame]],
                       base: str = links.DEFAULT_BASE) -> DataFrame:
    """How many of each country's listed persons and weapons are loaded, queued, raw only or missing.

    stored: by entity, its ``silver`` and ``raw`` tables and, where there is one, its ``queue``. ``loadable`` counts
    listings that are not loaded although their page is in ``store``.
    """
    named = alliances.select("id_alliance", F.col("alliance_name").alias("_section"))
    pages = store.select(F.col("page_key").alias("_page"), F.lit(True).alias("has_page")).distinct()
    parts = []
    for entity, tables in stored.items():
        rows = listings.filter(F.col("entity") == entity).select(
            "entity", "section", "country_name", text.strip(F.col("section")).alias("_section"),
            text.strip(F.col("item_link")).alias("_link"), links.detail_url(F.col("item_link"), base).alias("_page"))
        rows = rows.join(named, "_section", "left").join(pages, "_page", "left")
        for state in ("silver", "queue", "raw"):
            if state not in tables:
                rows = rows.withColumn(f"in_{state}", F.lit(None).cast("boolean"))
                continue
            key = ["id_alliance", "_link"] if state == "queue" else ["id_alliance", "country_name", "_link"]
            known = tables[state].withColumn("_link", text.strip(F.col(f"{entity}_link"))).select(*key).distinct()
            rows = rows.join(known.withColumn(f"in_{state}", F.lit(True)), key, "left")
        parts.append(rows.select("entity", "section", "country_name", "has_page", "in_silver", "in_queue", "in_raw"))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    state = F.when(F.col("in_silver"), "silver").when(F.col("in_queue"), "queued").when(F.col("in_raw"), "raw_only").otherwise("missing")
    return rows.withColumn("state", state).groupBy("entity", "section", "country_name").agg(
        F.count("*").alias("listed"), *[F.count_if(F.col("state") == s).alias(s) for s in ("silver", "queued", "raw_only", "missing")],
        F.count_if((F.col("state") != "silver") & F.col("has_page")).alias("loadable"))


def rebuild_silver_persons(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """The clean person layer as today's rules make it from the stored payloads, and how it differs from the stored one.

    One row per raw key, for its lowest id. Payloads without details leave the stored values as they are.
    """
    obj = F.col("_payload")
    link = F.coalesce("person_link", F.lit(""))
    lowest = raw.groupBy("id_alliance", "country_name", link.alias("_link")).agg(F.min("id").alias("id")).select("id")
    stored = silver.groupBy("raw_id").agg(F.min_by(F.struct(*PERSON_FIELDS), "id").alias("old"))
    rows = raw.join(lowest, "id", "left_semi").withColumn("_payload", payloads.payload_object("payload"))
    get = lambda field: payloads.payload_text(obj, f"$.details.{field}")
    new = F.struct(
        text.compose_full_name(get("name"), get("surname"), F.col("person_name")).alias("full_name"),
        text.normalize_gender(get("gender")).alias("gender"), *[get(c).alias(c) for c in PERSON_FIELDS[2:]])
    rows = rows.select(F.col("id").alias("raw_id"), "id_alliance", "country_id", "country_name", "country_link",
                       "person_link", F.when(payloads.has_details(obj), new).alias("new")).join(stored, "raw_id", "left")
    status = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "new").when(
        F.col("new").eqNullSafe(F.col("old")), "same").otherwise("changed")
    return rows.filter("new is not null or old is not null").withColumn("row", F.coalesce("new", "old")).select(
        "raw_id", "id_alliance", "country_id", "row.full_name", "country_name", "country_link", "person_link",
        "row.born", "row.died", "row.category", "row.gender", "row.img", status.alias("status"))
