"""Single warehouse steps on rows written by hand."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import links
from strata.operators import layers, repair, retry
from strata.plans.load import load_layers, normalize_country_envelopes
from strata.plans.warehouse import Warehouse

P1, P2 = ({"id_alliance": 1, "country_name": "Norland", "person_link": f"/p{i}"} for i in (1, 2))


def rows(spark, name, *values):
    schema = schemas.STORED[name]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


@pytest.fixture(scope="module")
def persons(spark):
    """Stored person layers with one fault of each kind."""
    return {
        "alliances": rows(spark, "alliances", {"id_alliance": 1, "alliance_name": "North"}),
        "raw_countries": rows(spark, "raw_countries", {"id": 5, "id_alliance": 1, "country_name": "Norland", "payload": "{}"}),
        "raw_persons": rows(spark, "raw_persons", {"id": 1, "country_id": 5, "payload": "{}", **P1}, {"id": 2, "country_id": 6, "payload": "{}", **P1},
                            {"id": 3, "payload": "{}", **P2, "country_name": "Isle", "country_link": "/country/isle"}, {"id": 4, "payload": "{}", "country_name": "Nowhere"}),
        "bronze_persons": rows(spark, "bronze_persons", {"id": 11, "raw_id": 1}, {"id": 12, "raw_id": 99}, {"id": 13}),
        "silver_persons": rows(spark, "silver_persons", {"id": 21, "bronze_id": 11}, {"id": 22, "bronze_id": 12, "raw_id": 1}, {"id": 23, "raw_id": 1}, {"id": 24, "bronze_id": 11, "raw_id": 98}),
        "retry_persons": rows(spark, "retry_persons", {"id": 31, "alliance": " North ", "person_link": "/p2", "payload": "{}"}, {"id": 32, "id_alliance": 1, "person_link": "/p2", "payload": "{}"},
                              {"id": 33, "alliance": "Unknown", "person_link": "/p2", "payload": "{}"}, {"id": 34, "raw_id": 1, "payload": "{}"}),
    }


def test_audit_names_every_broken_rule(persons):
    found = {(r["table_name"], r["constraint_name"], r["id"]) for r in repair.constraint_violations(persons).collect()}
    assert found == {
        ("raw_persons", "unique(id_alliance, country_name, coalesce(person_link,''))", 2), ("silver_persons", "unique(bronze_id)", 24), ("silver_persons", "unique(raw_id)", 23),
        ("raw_persons", "fk(country_id)", 2), ("bronze_persons", "fk(raw_id)", 12), ("silver_persons", "fk(raw_id)", 24)}


def test_rows_without_parents_are_purged_top_down(persons):
    after, report = repair.purge_orphans(persons)
    assert {(r["table_name"], r["id"], r["reason"]) for r in report.collect()} == {
        ("bronze_persons", 12, "dangling_raw_id"), ("bronze_persons", 13, "null_raw_id"), ("silver_persons", 21, "null_raw_id"),
        ("silver_persons", 22, "dangling_bronze_id"), ("silver_persons", 23, "null_bronze_id"), ("silver_persons", 24, "dangling_raw_id")}
    assert [r["id"] for r in after["bronze_persons"].collect()] == [11] and after["silver_persons"].isEmpty()


def test_lineage_is_filled_from_parents(persons):
    after = repair.backfill_lineage(persons)
    assert {r["id"]: r["country_id"] for r in after["bronze_persons"].collect()} == {11: 5, 12: None, 13: None}
    assert {r["id"]: (r["raw_id"], r["country_id"]) for r in after["silver_persons"].collect()} == {21: (1, 5), 22: (1, None), 23: (1, None), 24: (98, 5)}
    assert {r["id"]: (r["raw_id"], r["id_alliance"]) for r in after["retry_persons"].collect()} == {31: (None, None), 32: (3, 1), 33: (None, None), 34: (1, 1)}


def test_countries_that_only_persons_name_become_stubs(persons):
    stubs = repair.infer_missing_countries(persons["raw_persons"], persons["raw_countries"], high_water=40).collect()
    assert [(r["id"] > 40, r["id_alliance"], r["country_name"], r["link"]) for r in stubs] == [(True, 1, "Isle", "/country/isle")]


def test_legacy_queue_rows_get_their_alliance(persons):
    after = repair.migrate_legacy(persons["retry_persons"], persons["alliances"]).collect()
    assert {r["id"]: r["id_alliance"] for r in after} == {31: 1, 33: None, 34: None}


@pytest.mark.parametrize("mode, removal, gone", [("key", [(" North ", "/p2")], {32}), ("key", [("", "/p2"), ("North", None)], set()), ("id", [(33,)], {33}), ("raw_id", [(1,), (None,)], {34})])
def test_queue_rows_leave_by_each_key(spark, persons, mode, removal, gone):
    schema = "section string, item_link string" if mode == "key" else f"{mode} long"
    removed, rest = retry.retry_remove(persons["retry_persons"], spark.createDataFrame(removal, schema), mode, persons["alliances"])
    assert {r["id"] for r in removed.collect()} == gone and {r["id"] for r in rest.collect()} == {31, 32, 33, 34} - gone


def test_summary_counts_what_a_drain_did(spark, persons):
    outcomes = spark.createDataFrame([(1, "succeeded"), (2, "failed"), (3, "failed")], "id long, outcome string")
    assert tuple(retry.retry_summary(outcomes, persons["retry_persons"]).first()) == (3, 1, 2, 4)


def test_new_alliances_follow_the_stored_ones_in_order(spark, persons):
    names = spark.createDataFrame([("South", 0, 2), (" North ", 0, 0), ("East", 0, 1), ("South ", 0, 3), (None, 0, 4)], "section string, o_fetch int, o_section int")
    found = {r["alliance_name"]: (r["id_alliance"], r["is_new"]) for r in layers.alliance_dimension(persons["alliances"], names).collect()}
    assert found.keys() == {"North", "East", "South"} and found["North"] == (1, False)
    assert 1 < found["East"][0] < found["South"][0] and found["East"][1] and found["South"][1]


def test_addresses_for_fetching(spark):
    df = spark.createDataFrame([("/person.php?q=1",), ("https://x.example/a",), (None,)], "link string")
    assert [r[0] for r in df.select(links.detail_url("link", "https://h.example")).collect()] == ["https://h.example/person.php?q=1", "https://x.example/a", None]


@pytest.fixture()
def empty_warehouse(spark, scratch):
    return Warehouse(spark, scratch, parts=2)


def test_countries_of_two_index_pages_load_one_result_each(spark, empty_warehouse, scratch):
    """Both pages have an entry at the same place of the same section."""
    details = {f.name: None for f in schemas.COUNTRY_DETAILS.fields} | {"millitary_deaths": 3, "civillian_deaths": 4}
    entries = [(page, "North", 0, 0, {"name": name, "link": f"/country/{name}"}, details, None) for page, name in ((1, "a"), (2, "b"))]
    df = spark.createDataFrame(entries, f"index_fetch_id long, section string, section_pos int, item_pos int, basic {schemas.COUNTRY_BASIC.simpleString()}, "
                                        f"details {schemas.COUNTRY_DETAILS.simpleString()}, error string")
    loaded = load_layers(empty_warehouse, normalize_country_envelopes(df), "country", f"{scratch}/load")
    assert sorted((r["section"], r["item_pos"], r["item_link"], r["silver_new"]) for r in loaded.results.collect()) == [("North", 0, "/country/a", True), ("North", 1, "/country/b", True)]
    bronze, silver = (empty_warehouse.read(f"{layer}_countries").orderBy("country_name").collect() for layer in ("bronze", "silver"))
    assert [(r["full_name"], r["military_deaths"], r["total_deaths"]) for r in bronze] == [(None, 3, None)] * 2
    assert [(r["full_name"], r["total_deaths"]) for r in silver] == [("a", 7), ("b", 7)]


def test_weapon_fields_are_renamed_and_cleaned(spark, empty_warehouse, scratch):
    found = {"name": " ", "country": "Norland ", "type": "Mortar", "lenght": " 1 m", "barrel_lenght": "", "range": "5 km"}
    df = spark.createDataFrame([("weapon", "North", 0, 0, "Norland", None, " Mortar K ", "/w1", found, None)],
                               "entity string, section string, section_pos int, item_pos int, country_name string, country_link string, item_name string, item_link string, "
                               "details map<string,string>, error string")
    load_layers(empty_warehouse, df, "weapon", f"{scratch}/load", dt.datetime(2026, 1, 1))
    bronze, silver = (empty_warehouse.read(f"{layer}_weapons").first() for layer in ("bronze", "silver"))
    named = ("origin_country", "weapon_type", "length", "barrel_length", "range_value")
    assert [bronze[c] for c in ("weapon_name", *named)] == [" Mortar K ", "Norland ", "Mortar", " 1 m", "", "5 km"]
    assert [silver[c] for c in ("full_name", *named)] == ["Mortar K", "Norland", "Mortar", "1 m", None, "5 km"]
