"""Layer rows: alliance and country dimensions, raw / bronze / silver projections.

raw keeps the listing keys as found plus the whole envelope as JSON; bronze
flattens the envelope with the warehouse's column names; silver cleans it.
Silver always derives from envelopes, never from stored raw payloads, because
the first write of a raw key wins and later successes never rewrite it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import presets
from strata.functions import text
from strata.operators import keys
from strata.session import run_folder
from strata.sources import tables
from strata.sources.snapshots import envelope_json


# ---------------------------------------------------------------- alliances

def alliance_dimension(alliances: DataFrame, names: DataFrame, order=("o_fetch", "o_section"),
                       high_water: int | None = None) -> DataFrame:
    """Get or create alliance ids for section names (stripped, exact, '' allowed).

    names: rows with a ``section`` column and order columns. Output: every
    existing alliance (is_new false) plus one row per new name with an id above
    every existing id, rising by first appearance (is_new true).
    """
    existing = alliances.select("id_alliance", "alliance_name", F.lit(False).alias("is_new"))
    cand = names.select(text.strip(F.col("section")).alias("alliance_name"), *order).filter(
        F.col("alliance_name").isNotNull()
    )
    firsts = cand.groupBy("alliance_name").agg(F.min(F.struct(*order)).alias("_o")).select(
        "alliance_name", *[F.col(f"_o.{c}").alias(c) for c in order]
    )
    new = firsts.join(alliances.select("alliance_name"), "alliance_name", "left_anti")
    hw = keys.max_id(alliances, "id_alliance") if high_water is None else high_water
    new = keys.assign_ids(new, list(order) + ["alliance_name"], hw, ranged=order[-1], out="id_alliance")
    return existing.unionByName(new.select("id_alliance", "alliance_name", F.lit(True).alias("is_new")))


def alliance_ids(df: DataFrame, dimension: DataFrame, section_col: str = "section") -> DataFrame:
    """Adds id_alliance by the stripped section name (null when unknown)."""
    dim = dimension.select(F.col("alliance_name").alias("_an"), F.col("id_alliance"))
    return df.join(dim, text.strip(F.col(section_col)) == F.col("_an"), "left").drop("_an")


# ---------------------------------------------------------------- countries

def _creators(open_refs: DataFrame) -> DataFrame:
    """Of references without a stored country, those that the sequential rule makes a stub for.

    In listing order, a reference makes one unless an earlier maker in its alliance has its link or its name. Each round
    finds every reference that comes first among the open ones of its link and of its name; these are makers, and the
    others of their links and names are settled with them. Rounds repeat until none is open; the first in order is
    always settled, and long chains of shared names and links are rare, so rounds are few.
    """
    spark = open_refs.sparkSession
    keys_of = {"s_link": "_link_first", "s_name": "_name_first"}
    scratch = run_folder(spark, "country-stubs")
    left = tables.materialize(spark, open_refs, scratch, "open-0")
    made = left.limit(0)
    for i in itertools.count(1):
        if left.isEmpty():
            return made
        marked = left
        for key, first in keys_of.items():
            firsts = left.filter(F.col(key).isNotNull()).groupBy("id_alliance", key).agg(F.min("o").alias(first))
            marked = marked.join(firsts, ["id_alliance", key], "left")
        is_maker = F.lit(True)
        for first in keys_of.values():
            is_maker &= F.coalesce(F.col("o") == F.col(first), F.lit(True))
        marked = tables.materialize(spark, marked.withColumn("_maker", is_maker), scratch, f"marked-{i}")
        makers = marked.filter("_maker").select(*left.columns)
        rest = marked.filter("not _maker").select(*left.columns)
        for key in keys_of:
            rest = rest.join(makers.select("id_alliance", key).distinct(), ["id_alliance", key], "left_anti")
        made = made.unionByName(makers)
        left = tables.materialize(spark, rest, scratch, f"open-{i}")


def resolve_country(refs: DataFrame, raw_countries: DataFrame, order=("o_fetch", "o_section", "o_entry"),
                    high_water: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve listing countries to raw_countries ids, creating stubs for unknown ones.

    refs: rows with id_alliance, country_name, country_link and order columns.
    Per distinct reference, in listing order: the lowest id in the alliance with
    the stripped link, else with the stripped name, else a new stub that later
    references see. Returns (resolved, stubs): resolved has id_alliance,
    country_name, country_link, country_id, created; stubs are new
    raw_countries rows.
    """
    place = F.struct(*[F.col(c).cast("long").alias(f"o{i}") for i, c in enumerate(order, 1)])
    distinct = refs.groupBy("id_alliance", "country_name", "country_link").agg(F.min(place).alias("o"))
    d = distinct.withColumn("s_name", text.blank_to_null("country_name")).withColumn(
        "s_link", text.blank_to_null("country_link"))
    # References that differ only in blanks can share a place; the texts settle their order.
    d = d.withColumn("o", F.struct("o.*", F.coalesce("country_name", F.lit("")).alias("o4"), F.coalesce("country_link", F.lit("")).alias("o5")))
    valid = F.col("id_alliance").isNotNull() & (F.col("s_name").isNotNull() | F.col("s_link").isNotNull())
    stored = {
        "s_link": raw_countries.groupBy("id_alliance", F.col("link").alias("s_link")).agg(F.min("id").alias("by_link")),
        "s_name": raw_countries.groupBy("id_alliance", F.col("country_name").alias("s_name")).agg(F.min("id").alias("by_name")),
    }
    cand = d.filter(valid)
    for key, lowest in stored.items():
        cand = cand.join(lowest, ["id_alliance", key], "left")
    makers = _creators(cand.filter("by_link is null and by_name is null").select("id_alliance", "s_link", "s_name", "o"))
    hw = keys.max_id(raw_countries) if high_water is None else high_water
    flat = makers.select("id_alliance", "s_link", "s_name", "o", "o.*")
    stubs = keys.assign_ids(flat, ["o1", "o2", "o3", "id_alliance", "o4", "o5"], hw, ranged="o3", out="stub_id")
    # A stub serves the references after the one that made it, and that one.
    seen = cand
    for key, name in (("s_link", "link"), ("s_name", "name")):
        own = stubs.filter(F.col(key).isNotNull()).select("id_alliance", key, F.col("stub_id").alias(f"stub_by_{name}"), F.col("o").alias(f"_{name}_o"))
        seen = seen.join(own, ["id_alliance", key], "left")
    early = {name: F.when(F.col(f"_{name}_o") <= F.col("o"), F.col(f"stub_by_{name}")) for name in ("link", "name")}
    created = F.coalesce(F.col("_link_o") == F.col("o"), F.lit(False)) | F.coalesce(F.col("_name_o") == F.col("o"), F.lit(False))
    resolved = seen.select("id_alliance", "country_name", "country_link",
                           F.coalesce("by_link", early["link"], "by_name", early["name"]).alias("country_id"), created.alias("created"))
    invalid = d.filter(~valid).select("id_alliance", "country_name", "country_link",
                                      F.lit(None).cast("long").alias("country_id"), F.lit(False).alias("created"))
    stub_rows = stubs.select(
        F.col("stub_id").alias("id"), "id_alliance", F.col("s_name").alias("country_name"), F.col("s_link").alias("link"),
        F.to_json(F.struct(F.struct(F.col("s_name").alias("name"), F.col("s_link").alias("link")).alias("basic"),
                           F.lit(None).cast("string").alias("details")), {"ignoreNullFields": "false"}).alias("payload"),
    )
    return resolved.unionByName(invalid), stub_rows


def country_ids(df: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds country_id to rows with (id_alliance, country_name, country_link), null-safe."""
    r = resolved.select(F.col("id_alliance").alias("_a"), F.col("country_name").alias("_n"),
                        F.col("country_link").alias("_l"), "country_id")
    cond = (df["id_alliance"].eqNullSafe(r["_a"]) & df["country_name"].eqNullSafe(r["_n"])
            & df["country_link"].eqNullSafe(r["_l"]))
    return df.join(r, cond, "left").drop("_a", "_n", "_l")


# ---------------------------------------------------------------- raw rows

def entity_basic(preset: presets.EntityPreset) -> Column:
    """The listing's ``basic`` object of a person or weapon envelope."""
    return F.struct(
        F.col("country_name").alias("country_name"), F.col("country_link").alias("country_link"),
        F.col("section").alias("alliance"), F.col("item_name").alias(preset.name_col),
        F.col("item_link").alias(preset.link_col),
    )


def entity_payload(preset: presets.EntityPreset) -> Column:
    return envelope_json(entity_basic(preset), F.col("details"), F.col("error"))


def country_payload() -> Column:
    return envelope_json(F.col("basic"), F.col("details"), F.col("error"))


def raw_key(link_col: str) -> list[Column]:
    """Raw-layer key columns: (id_alliance, country_name, coalesce(link, ''))."""
    return [F.col("id_alliance"), F.col("country_name"), F.coalesce(F.col(link_col), F.lit("")).alias("_klink")]


# ---------------------------------------------------------------- bronze and silver

def bronze_country_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("id_alliance"), F.col("basic.name").alias("country_name"), F.col("basic.link").alias("link"),
        d["full_name"].alias("full_name"), d["millitary_deaths"].alias("military_deaths"),
        d["civillian_deaths"].alias("civilian_deaths"),
        d["civillian_holocaust_deaths"].alias("civilian_holocaust_deaths"),
        d["total_deaths"].alias("total_deaths"), d["population"].alias("population"),
        d["entry_date"].alias("entry_date"), d["flag"].alias("flag"),
    ]


def silver_country_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("id_alliance"), F.col("basic.name").alias("country_name"), F.col("basic.link").alias("link"),
        F.coalesce(text.empty_to_null(d["full_name"]), F.col("basic.name")).alias("full_name"),
        d["millitary_deaths"].alias("military_deaths"), d["civillian_deaths"].alias("civilian_deaths"),
        d["civillian_holocaust_deaths"].alias("civilian_holocaust_deaths"),
        text.total_deaths(d["total_deaths"], d["millitary_deaths"], d["civillian_deaths"]).alias("total_deaths"),
        d["population"].alias("population"), d["entry_date"].alias("entry_date"), d["flag"].alias("flag"),
    ]


def bronze_person_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("country_id"), F.col("id_alliance"), F.col("country_name"), F.col("country_link"),
        F.col("item_name").alias("person_name"), F.col("item_link").alias("person_link"),
        d["name"].alias("given_name"), d["surname"].alias("surname"), d["born"].alias("born"),
        d["died"].alias("died"), d["category"].alias("category"), d["gender"].alias("gender"),
        d["img"].alias("img"),
    ]


def silver_person_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("country_id"), F.col("id_alliance"),
        text.compose_full_name(d["name"], d["surname"], F.col("item_name")).alias("full_name"),
        F.col("country_name"), F.col("country_link"), F.col("item_link").alias("person_link"),
        d["born"].alias("born"), d["died"].alias("died"), d["category"].alias("category"),
        text.normalize_gender(d["gender"]).alias("gender"), d["img"].alias("img"),
    ]


def bronze_weapon_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("country_id"), F.col("id_alliance"), F.col("country_name"), F.col("country_link"),
        F.col("item_name").alias("weapon_name"), F.col("item_link").alias("weapon_link"),
        *[d[key].alias(col) for key, col in presets.WEAPON_BRONZE_COLUMNS],
    ]


def silver_weapon_columns() -> list[Column]:
    d = F.col("details")
    return [
        F.col("country_id"), F.col("id_alliance"),
        F.coalesce(text.blank_to_null(d["name"]), text.blank_to_null(F.col("item_name"))).alias("full_name"),
        F.col("country_name"), F.col("country_link"), F.col("item_link").alias("weapon_link"),
        *[text.blank_to_null(d[key]).alias(col) for key, col in presets.WEAPON_BRONZE_COLUMNS],
    ]


BRONZE_COLUMNS = {"country": bronze_country_columns, "person": bronze_person_columns,
                  "weapon": bronze_weapon_columns}
SILVER_COLUMNS = {"country": silver_country_columns, "person": silver_person_columns,
                  "weapon": silver_weapon_columns}

#: Columns of the clean layers whose values come from an item's own page.
PAGE_FIELDS = {
    "country": ("full_name", "military_deaths", "civilian_deaths", "civilian_holocaust_deaths", "total_deaths", "population", "entry_date", "flag"),
    "person": ("full_name", "born", "died", "category", "gender", "img"),
    "weapon": ("full_name", *[column for _, column in presets.WEAPON_BRONZE_COLUMNS]),
}


def page_values(entity: str, of: str | None = None) -> Column:
    """The page fields of a clean row (or of its struct ``of``) as a map to their text; fields without a value are left out."""
    prefix = f"{of}." if of else ""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(prefix + c).cast("string").alias("value")) for c in PAGE_FIELDS[entity]])
    return F.map_from_entries(F.filter(pairs, lambda p: p["value"].isNotNull()))
