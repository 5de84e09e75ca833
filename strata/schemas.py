"""Explicit schemas of every input and stored table.

Nothing is inferred: stored tables have fixed column lists, and JSON payloads
are read with fixed struct types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SITE_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("retry_after", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("at", T.TimestampType()),
])

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("pipeline_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("at", T.TimestampType()),
])

DETAIL_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

ALLIANCES = T.StructType([
    T.StructField("id_alliance", T.LongType()),
    T.StructField("alliance_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RAW_COUNTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_alliance", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

BRONZE_COUNTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("raw_id", T.LongType()),
    T.StructField("id_alliance", T.LongType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("military_deaths", T.LongType()),
    T.StructField("civilian_deaths", T.LongType()),
    T.StructField("civilian_holocaust_deaths", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("entry_date", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SILVER_COUNTRIES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("bronze_id", T.LongType())]
    + [f for f in BRONZE_COUNTRIES.fields if f.name != "id"]
)


def _entity_raw(e: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("id_alliance", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_link", T.StringType()),
        T.StructField(f"{e}_name", T.StringType()),
        T.StructField(f"{e}_link", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ])


RAW_PERSONS = _entity_raw("person")
RAW_WEAPONS = _entity_raw("weapon")

_S = T.StringType()

BRONZE_PERSONS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("id", "raw_id", "country_id", "id_alliance")]
    + [T.StructField(n, _S) for n in (
        "country_name", "country_link", "person_name", "person_link", "given_name", "surname",
        "born", "died", "category", "gender", "img")]
    + [T.StructField("created_at", T.TimestampType())]
)

SILVER_PERSONS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("id", "bronze_id", "raw_id", "country_id", "id_alliance")]
    + [T.StructField(n, _S) for n in (
        "full_name", "country_name", "country_link", "person_link", "born", "died", "category",
        "gender", "img")]
    + [T.StructField("created_at", T.TimestampType())]
)

WEAPON_ATTRIBUTES = (
    "origin_country", "weapon_type", "caliber", "capacity", "length", "barrel_length", "weight",
    "range_value", "muzzle_velocity", "img",
)

BRONZE_WEAPONS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("id", "raw_id", "country_id", "id_alliance")]
    + [T.StructField(n, _S) for n in ("country_name", "country_link", "weapon_name", "weapon_link")]
    + [T.StructField(n, _S) for n in WEAPON_ATTRIBUTES]
    + [T.StructField("created_at", T.TimestampType())]
)

SILVER_WEAPONS = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("id", "bronze_id", "raw_id", "country_id", "id_alliance")]
    + [T.StructField(n, _S) for n in ("full_name", "country_name", "country_link", "weapon_link")]
    + [T.StructField(n, _S) for n in WEAPON_ATTRIBUTES]
    + [T.StructField("created_at", T.TimestampType())]
)


def _entity_retry(e: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("raw_id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("id_alliance", T.LongType()),
        T.StructField("alliance", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField(f"{e}_name", T.StringType()),
        T.StructField(f"{e}_link", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("last_error", T.StringType()),
        T.StructField("retry_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ])


RETRY_PERSONS = _entity_retry("person")
RETRY_WEAPONS = _entity_retry("weapon")

RETRY_COUNTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("raw_id", T.LongType()),
    T.StructField("section", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("last_error", T.StringType()),
    T.StructField("retry_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("pipeline_type", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

CACHE_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.TimestampType()),
    T.StructField("total", T.LongType()),
    T.StructField("cached", T.LongType()),
    T.StructField("fetched", T.LongType()),
    T.StructField("errors", T.LongType()),
])

# Envelope parts as JSON structs (the misspelt keys are the stored form).
COUNTRY_BASIC = T.StructType([T.StructField("name", _S), T.StructField("link", _S)])

COUNTRY_DETAILS = T.StructType([
    T.StructField("full_name", _S),
    T.StructField("alliance", _S),
    T.StructField("millitary_deaths", T.LongType()),
    T.StructField("civillian_deaths", T.LongType()),
    T.StructField("civillian_holocaust_deaths", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("entry_date", _S),
    T.StructField("flag", _S),
])

PERSON_DETAIL_KEYS = ("name", "surname", "link", "country", "born", "died", "category", "gender", "img")
WEAPON_DETAIL_KEYS = (
    "name", "link", "country", "type", "caliber", "capacity", "lenght", "barrel_lenght", "weight",
    "range", "muzzle_velocity", "img",
)

STORED = {
    "site_pages": SITE_PAGES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "run_events": RUN_EVENTS,
    "detail_snapshots": DETAIL_SNAPSHOTS,
    "alliances": ALLIANCES,
    "raw_countries": RAW_COUNTRIES,
    "bronze_countries": BRONZE_COUNTRIES,
    "silver_countries": SILVER_COUNTRIES,
    "raw_persons": RAW_PERSONS,
    "bronze_persons": BRONZE_PERSONS,
    "silver_persons": SILVER_PERSONS,
    "retry_persons": RETRY_PERSONS,
    "raw_weapons": RAW_WEAPONS,
    "bronze_weapons": BRONZE_WEAPONS,
    "silver_weapons": SILVER_WEAPONS,
    "retry_weapons": RETRY_WEAPONS,
    "retry_countries": RETRY_COUNTRIES,
    "run_log": RUN_LOG,
    "cache_log": CACHE_LOG,
}
