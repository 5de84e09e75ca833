"""What the clean layers know, one record per thing: persons and weapons across all countries, and country documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import text

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
_SPACE = rf"(?U:{text.WS})"
#: Units as factor and divisor to metres, kilograms and metres a second.
LENGTHS = {"mm": (1, 1000), "cm": (1, 100), "m": (1, 1), "km": (1000, 1)}
MILLIMETRES = {"mm": (1, 1), "cm": (10, 1), "m": (1000, 1), "km": (1_000_000, 1)}
WEIGHTS = {"g": (1, 1000), "kg": (1, 1), "t": (1000, 1)}
SPEEDS = {"m/s": (1, 1), "km/h": (10, 36)}
#: Measure of the weapon catalogue: stored text column and its units.
MEASURES = {
    "caliber_mm": ("caliber", MILLIMETRES), "length_m": ("length", LENGTHS), "barrel_length_m": ("barrel_length", LENGTHS),
    "weight_kg": ("weight", WEIGHTS), "range_m": ("range_value", LENGTHS), "muzzle_velocity_ms": ("muzzle_velocity", SPEEDS),
}


def date_of(col: Column) -> Column:
    """A text such as '4 December 1878' as a date; null for any other text and for impossible days."""
    form = rf"(?i)^([0-9]{{1,2}}){_SPACE}+([a-z]+){_SPACE}+((?!0000)[0-9]{{4}})$"
    part = lambda i: F.regexp_extract(text.strip(col), form, i)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(part(2)))
    return F.concat_ws("-", part(3), F.lpad(month.cast("string"), 2, "0"), F.lpad(part(1), 2, "0")).try_cast("date")


def year_of(col: Column) -> Column:
    """The first run of exactly four digits."""
    return F.nullif(F.regexp_extract(col, r"(?<![0-9])([0-9]{4})(?![0-9])", 1), F.lit("")).cast("int")


def measure_of(col: Column, units: dict[str, tuple[int, int]]) -> Column:
    """A text that is just a number and one of ``units``, such as '1,200 m', in the common unit; else null."""
    form = rf"(?i)^([0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})+)(\.[0-9]+)?{_SPACE}*({'|'.join(units)})$"
    part = lambda i: F.regexp_extract(text.strip(col), form, i)
    number = F.concat(F.regexp_replace(part(1), ",", ""), part(2)).try_cast("double")
    value = F.lit(None).cast("double")
    for unit, (factor, divisor) in units.items():
        value = F.when(F.lower(part(3)) == unit, number * factor / divisor).otherwise(value)
    return value


def lowest(value: Column, known: Column) -> Column:
    """Aggregate: ``value`` of the row with the lowest id among those where ``known`` holds."""
    return F.min(F.when(known, F.struct(F.col("id"), value.alias("value"))))["value"]


def _by_link(rows: DataFrame, link: str, texts: tuple[str, ...], more: dict[str, Column]) -> DataFrame:
    """One row per stripped, non-blank link; each text from the lowest id that has it, with the countries that list it."""
    known = [lowest(F.col(c), text.blank_to_null(c).isNotNull()).alias(c) for c in texts]
    read = [lowest(value, value.isNotNull()).alias(name) for name, value in more.items()]
    named = rows.withColumn(link, text.blank_to_null(link)).filter(F.col(link).isNotNull())
    return named.groupBy(link).agg(*known, *read, F.array_sort(F.collect_set("country_name")).alias("countries"))


def person_catalogue(silver: DataFrame) -> DataFrame:
    """One record per person, however many countries and alliances list them, with dates and the age at death."""
    rows = _by_link(silver, "person_link", ("full_name", "born", "died", "category", "gender"), {})
    for event, column in (("birth", "born"), ("death", "died")):
        rows = rows.withColumn(f"{event}_date", date_of(F.col(column))).withColumn(f"{event}_year", year_of(F.col(column)))
    day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year("death_date") - F.year("birth_date") - (day("death_date") < day("birth_date")).cast("int")
    return rows.withColumn("age", F.when(F.col("death_date") >= F.col("birth_date"), age)).select(
        "person_link", "full_name", "born", "died", "category", "gender", "birth_date", "birth_year", "death_date",
        "death_year", "age", "countries")


def weapon_catalogue(silver: DataFrame) -> DataFrame:
    """One record per weapon across all countries, its measures as numbers; each from the lowest id where it can be read."""
    measures = {name: measure_of(F.col(column), units) for name, (column, units) in MEASURES.items()}
    return _by_link(silver, "weapon_link", ("full_name", "weapon_type", "origin_country"), measures)


COUNTRY_KEY = ("id_alliance", "country_name", "link")
COUNTRY_FIELDS = ("full_name", "population", "total_deaths", "entry_date", "flag")
LISTED = {"person": ("born", "died", "category", "gender"), "weapon": ("weapon_type", "caliber")}


def _same_country(left: DataFrame, right: DataFrame) -> Column:
    same = [left[c].eqNullSafe(right[f"_{c}"]) for c in COUNTRY_KEY]
    return same[0] & same[1] & same[2]


def _country_ids(raw: DataFrame) -> DataFrame:
    """(country_id, country): every stored id and the lowest id of the same country."""
    first = raw.groupBy(*[F.col(c).alias(f"_{c}") for c in COUNTRY_KEY]).agg(F.min("id").alias("country"))
    return raw.join(first, _same_country(raw, first)).groupBy(F.col("id").alias("country_id")).agg(F.min("country").alias("country"))


def _listed(silver: DataFrame, entity: str, ids: DataFrame) -> DataFrame:
    """(country, items): the persons or weapons of each country, equal links once, by name."""
    link = text.blank_to_null(f"{entity}_link")
    item = F.struct("full_name", "id", link.alias("link"), *LISTED[entity])
    rows = silver.join(ids, "country_id").select("country", link.alias("_link"), F.when(link.isNull(), F.col("id")).alias("_alone"), "id", item.alias("item"))
    once = rows.groupBy("country", "_link", "_alone").agg(F.min_by("item", "id").alias("item"))
    items = F.transform(F.array_sort(F.collect_list("item")), lambda x: F.struct(
        x["id"].alias("id"), x["full_name"].alias("full_name"), x["link"].alias("link"), *[x[c].alias(c) for c in LISTED[entity]]))
    return once.groupBy("country").agg(items.alias(f"{entity}s"))


def country_dossiers(alliances: DataFrame, raw: DataFrame, countries: DataFrame, persons: DataFrame, weapons: DataFrame) -> DataFrame:
    """One document per stored country with its persons and weapons nested in it.

    A country is a distinct (id_alliance, country_name, link) of ``raw``; its figures come from its lowest clean row. A
    document holds all items of its country, so a row is as large as the country's lists.
    """
    ids = _country_ids(raw)
    figures = countries.groupBy(*[F.col(c).alias(f"_{c}") for c in COUNTRY_KEY]).agg(F.min_by(F.struct(*COUNTRY_FIELDS), "id").alias("figures"))
    base = raw.groupBy(*COUNTRY_KEY).agg(F.min("id").alias("country"))
    out = base.join(figures, _same_country(base, figures), "left").join(alliances.select("id_alliance", "alliance_name"), "id_alliance", "left")
    for entity, silver in (("person", persons), ("weapon", weapons)):
        lists = _listed(silver, entity, ids)
        out = out.join(lists, "country", "left").withColumn(f"{entity}s", F.coalesce(f"{entity}s", F.array().cast(lists.schema[f"{entity}s"].dataType)))
    return out.select(*COUNTRY_KEY, "alliance_name", "figures.*", "persons", "weapons")


def without_country(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean rows whose country_id is null or names no stored country."""
    return silver.join(raw.select(F.col("id").alias("country_id")), "country_id", "left_anti").select(*silver.columns)
