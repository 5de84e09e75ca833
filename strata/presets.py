"""Entity presets: the per-entity rules the generic operators take as parameters.

The label texts, synonyms and misspelt envelope keys below are the site's own
vocabulary and the warehouse's stored form; they must stay exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

# Image source attributes, in the order they are tried.
IMAGE_SOURCE_ATTRS = ("src", "data-src", "data-original", "data-lazy-src")

# Country information-table rules, matched by substring in this order: (field, label texts).
COUNTRY_RULES = (
    ("full_name", ("full name",)),
    ("alliance", ("alliance",)),
    ("military_deaths", ("military deaths",)),
    ("civilian_holocaust_deaths", ("civilian deaths from holocaust", "civ deaths from holocaust")),
    ("civilian_deaths", ("civilian deaths",)),
    ("total_deaths", ("total deaths",)),
    ("population", ("population",)),
    ("entry_date", ("entry into ww2",)),
)

# Weapon fields with special conflict rules.
WEAPON_RANGE_LABELS = ("range", "ceiling")
WEAPON_CAPACITY_LABEL = "capacity"
WEAPON_CAPACITY_FALLBACK = "ammunition weight"

# Stored (misspelt) envelope keys of country details and their bronze column names.
COUNTRY_DETAIL_RENAMES = (
    ("millitary_deaths", "military_deaths"),
    ("civillian_deaths", "civilian_deaths"),
    ("civillian_holocaust_deaths", "civilian_holocaust_deaths"),
)

# Weapon record fields to stored envelope keys (misspellings kept).
WEAPON_ENVELOPE_KEYS = (
    ("name", "name"), ("link", "link"), ("country", "country"), ("type", "type"), ("caliber", "caliber"),
    ("capacity", "capacity"), ("length", "lenght"), ("barrel_length", "barrel_lenght"), ("weight", "weight"),
    ("range", "range"), ("muzzle_velocity", "muzzle_velocity"), ("img", "img"),
)
PERSON_ENVELOPE_KEYS = tuple((k, k) for k in (
    "name", "surname", "link", "country", "born", "died", "category", "gender", "img"))

# Weapon envelope keys to bronze columns.
WEAPON_BRONZE_COLUMNS = (
    ("country", "origin_country"), ("type", "weapon_type"), ("caliber", "caliber"), ("capacity", "capacity"),
    ("lenght", "length"), ("barrel_lenght", "barrel_length"), ("weight", "weight"), ("range", "range_value"),
    ("muzzle_velocity", "muzzle_velocity"), ("img", "img"),
)


@dataclass(frozen=True)
class EntityPreset:
    name: str                      # 'person' or 'weapon'
    list_title: str                # title of the country-page table listing the entity
    labels: tuple[str, ...]        # normalised labels that make a row count for the info table
    fields: tuple[tuple[str, tuple[str, ...]], ...]  # last-row-wins fields: (field, labels)
    envelope_keys: tuple[tuple[str, str], ...]       # record field -> stored envelope key
    missing_link_error: str
    drain_error: str

    @property
    def link_col(self) -> str:
        return f"{self.name}_link"

    @property
    def name_col(self) -> str:
        return f"{self.name}_name"

    @property
    def plural(self) -> str:
        return f"{self.name}s"


PERSON = EntityPreset(
    name="person",
    list_title="people",
    labels=("surname", "given name", "given names", "born", "died", "country", "category", "gender"),
    fields=(
        ("surname", ("surname",)),
        ("name", ("given name", "given names")),
        ("born", ("born",)),
        ("died", ("died",)),
        ("country", ("country",)),
        ("category", ("category",)),
        ("gender", ("gender",)),
    ),
    envelope_keys=PERSON_ENVELOPE_KEYS,
    missing_link_error="missing person_link",
    drain_error="missing alliance or person_link in retry payload",
)

WEAPON = EntityPreset(
    name="weapon",
    list_title="weapons",
    labels=("country of origin", "type", "caliber", "capacity", "ammunition weight", "length", "barrel length",
            "weight", "range", "ceiling", "muzzle velocity"),
    fields=(
        ("country", ("country of origin",)),
        ("type", ("type",)),
        ("caliber", ("caliber",)),
        ("length", ("length",)),
        ("barrel_length", ("barrel length",)),
        ("weight", ("weight",)),
        ("muzzle_velocity", ("muzzle velocity",)),
    ),
    envelope_keys=WEAPON_ENVELOPE_KEYS,
    missing_link_error="missing weapon_link",
    drain_error="missing alliance or weapon_link in retry payload",
)

COUNTRY_DRAIN_ERROR = "missing section or link in retry payload"
PAGE_NOT_AVAILABLE = "page not available"

PRESETS = {"person": PERSON, "weapon": WEAPON}
