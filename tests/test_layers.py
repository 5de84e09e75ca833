"""Repair, drain and load of stored layers, with every row written by hand."""
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import repair, retry
from strata.plans import jobs
from strata.plans.crawl import Crawl
from strata.plans.load import load_layers
from strata.plans.warehouse import STRAYS, Warehouse

NORD = {"id_alliance": 1, "country_name": "Norland"}


def rows(spark, name, *values):
    schema = schemas.STORED[name]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def stored(spark, folder, **tables):
    wh = Warehouse(spark, folder, parts=4)
    for name, values in tables.items():
        wh.replace(name, rows(spark, name, *values))
    return wh


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_country_layers_are_repaired_once(spark, scratch):
    link = {**NORD, "link": "/country/norland"}
    wh = stored(
        spark, scratch, alliances=[{"id_alliance": 1, "alliance_name": "North"}],
        raw_countries=[{"id": 1, "payload": "{}", **link}, {"id": 2, "payload": "later", **link}, {"id": 3, "payload": "{}", "id_alliance": 1, "country_name": "Fjordia"}],
        # The copy of row 1 takes its bronze, silver and queue rows along; the others lack a parent or repeat a key.
        bronze_countries=[{"id": 11, "raw_id": 2, **link}, {"id": 12, "raw_id": 1, **link}, {"id": 13, "raw_id": 1, **link}, {"id": 14, **link}, {"id": 15, "raw_id": 99, **link}],
        silver_countries=[{"id": 21, "bronze_id": 11, "raw_id": 2, **link}, {"id": 22, "bronze_id": 12, **link}, {"id": 23, "bronze_id": 12, "raw_id": 1, **link}, {"id": 24, "bronze_id": 77, **NORD}],
        retry_countries=[{"id": 31, "section": "North", "link": "/country/norland", "payload": "{}"}, {"id": 32, "section": "North", "link": "/country/norland", "payload": "{}"},
                         {"id": 33, "section": "Unknown", "link": "/country/norland", "payload": "{}"}, {"id": 34, "raw_id": 2, "section": "North", "payload": "{}"}],
        raw_weapons=[{"id": 41, "country_id": 2, "country_link": "/country/norland", "payload": "{}", **NORD}, {"id": 42, "id_alliance": 1, "country_name": "Isle", "payload": "{}"}])
    ctx = jobs.JobContext(spark, "", wh)
    report = {r["table_name"]: (r["rows_before"], r["rows_after"], r["rows_changed"]) for r in jobs.repair_warehouse(ctx, of=repair.COUNTRIES).collect()}
    assert report == {"alliances": (1, 1, 0), "raw_countries": (3, 3, 0), "bronze_countries": (5, 1, 0), "silver_countries": (4, 1, 1),
                      "retry_countries": (4, 2, 1), "raw_weapons": (2, 2, 2)}
    assert ids(wh.read("bronze_countries")) == [12] and ids(wh.read("silver_countries")) == [22]
    assert {r["id"]: r["raw_id"] for r in wh.read("retry_countries").collect()} == {31: 1, 33: None}
    isle = wh.read("raw_countries").filter("country_name = 'Isle'").first()["id"]
    assert {r["id"]: r["country_id"] for r in wh.read("raw_weapons").collect()} == {41: 1, 42: isle} and isle > 3
    again = jobs.repair_warehouse(ctx, "again", repair.COUNTRIES)
    assert again.filter("rows_before <> rows_after or rows_changed > 0").isEmpty()


def test_weapon_layers_are_repaired_like_those_of_persons(spark, scratch):
    key = {**NORD, "weapon_link": "/weapon.php?q=1"}
    wh = stored(
        spark, scratch, alliances=[{"id_alliance": 1, "alliance_name": "North"}], raw_countries=[{"id": 9, "payload": "{}", **NORD}],
        raw_weapons=[{"id": 1, "payload": "{}", **key}, {"id": 2, "payload": "{}", **key}],
        bronze_weapons=[{"id": 11, "raw_id": 2, **key}, {"id": 12, "raw_id": 1, **key}],
        silver_weapons=[{"id": 21, "bronze_id": 11, "raw_id": 2, **key}, {"id": 22, "bronze_id": 12, **key}],
        retry_weapons=[{"id": 31, "alliance": " North ", "weapon_link": "/weapon.php?q=1"}, {"id": 32, "weapon_link": "/weapon.php?q=1", "id_alliance": 1}])
    jobs.repair_warehouse(jobs.JobContext(spark, "", wh), of=repair.WEAPONS)
    silver, queue = wh.read("silver_weapons").collect(), wh.read("retry_weapons").collect()
    assert [(r["id"], r["raw_id"], r["country_id"]) for r in silver] == [(22, 1, 9)]
    assert [(r["id"], r["raw_id"], r["country_id"]) for r in queue] == [(31, 1, 9)]


def test_queued_countries_are_tried_once(spark, scratch):
    pages = [(1, "https://h.example/country/norland", "norland", "<h2 itemprop=\"name\">Kingdom of Norland</h2>", dt.datetime(2026, 1, 1))]
    basic = '{"name": "Norland", "link": "/country/norland"}'
    wh = stored(
        spark, scratch, alliances=[{"id_alliance": 1, "alliance_name": "North"}], raw_countries=[{"id": 5, "payload": "{}", **NORD}], bronze_countries=[], silver_countries=[],
        retry_countries=[{"id": 1, "raw_id": 5, "section": "North", "payload": basic}, {"id": 2, "section": "North", "payload": basic}, {"id": 3, "section": "", "payload": basic, "retry_count": 2},
                         {"id": 4, "section": "North", "link": "/country/norland", "payload": '{"name": "No link"}'}, {"id": 5, "section": "North", "payload": '{"link": "/country/gone"}'}])
    ctx = jobs.JobContext(spark, "", wh, base="https://h.example")
    crawl = Crawl(spark, spark.createDataFrame(pages, "fetch_id long, url string, page_key string, html string, fetched_at timestamp"),
                  spark.createDataFrame([], schemas.FETCH_ATTEMPTS), f"{scratch}/crawl", ctx.base)
    got = {r["id"]: r for r in jobs.drain_countries(ctx, crawl, None).collect()}
    assert [got[i]["outcome"] for i in range(1, 6)] == ["succeeded", "succeeded", "failed", "failed", "failed"]
    # The first row loads under its queued raw row; the second has the same key, so it adds no silver row.
    assert [(got[i]["silver_new"], got[i]["full_name"]) for i in (1, 2)] == [(True, "Kingdom of Norland"), (False, None)]
    assert [(r["raw_id"], r["full_name"]) for r in wh.read("silver_countries").collect()] == [(5, "Kingdom of Norland")]
    assert (got[3]["retry_count"], got[4]["error"]) == (3, "missing section or link in retry payload") and got[5]["error"] != got[4]["error"]
    assert {r["id"]: r["retry_count"] for r in wh.read("retry_countries").collect()} == {3: 3, 4: 1, 5: 1}


def person(spark, *items):
    """Envelopes of one section; items are country, link, details or error."""
    return spark.createDataFrame([("person", "North", 0, i, c, f"/country/{c}", "Berg", link, details, error) for i, (c, link, details, error) in enumerate(items)],
                                 "entity string, section string, section_pos int, item_pos int, country_name string, country_link string, item_name string, item_link string, "
                                 "details map<string,string>, error string")


def test_small_load_reads_only_the_parts_of_its_keys(spark, scratch):
    """Files of all other parts are overwritten with junk, so reading any would fail."""
    names = ("raw_persons", "bronze_persons", "silver_persons")
    people = [{"id": i, "raw_id": i, "bronze_id": i, "id_alliance": 1, "country_name": f"C{i}", "person_link": f"/p{i}", "payload": "{}"} for i in range(1, 40)]
    wh = stored(spark, scratch, alliances=[{"id_alliance": 1, "alliance_name": "North"}], raw_countries=[], retry_persons=[], **{name: people for name in names})
    part = spark.range(1).select(wh.part_of(F.lit(1).cast("long"), F.lit("C7"), F.lit("/p7"))).first()[0]
    spoiled = [f for name in names for f in glob.glob(f"{scratch}/{name}/v*/part=*/*.parquet") if f"/part={part}/" not in f and f"/part={STRAYS}/" not in f]
    for f in spoiled:
        with open(f, "wb") as out:
            out.write(b"junk")
    assert len({f.split("/part=")[1][0] for f in spoiled}) == 3
    result = load_layers(Warehouse(spark, scratch), person(spark, ("C7", "/p7", {"name": "Ada"}, None)), "person", f"{scratch}/load").results.first()
    assert (result["route"], result["raw_new"], result["silver_new"]) == ("load", False, False)


def test_ids_of_removed_rows_stay_taken(spark, scratch):
    wh = stored(spark, scratch, alliances=[], raw_persons=[{"id": 7, "payload": "{}"}, {"id": 9, "payload": "{}"}])
    wh.replace("raw_persons", wh.read("raw_persons").filter("id < 9"))
    assert wh.reserve("raw_persons", 3) == 9 and Warehouse(spark, scratch).reserve("raw_persons", 1) == 12


def test_each_change_of_a_queue_key_counts_in_order(spark):
    queue = rows(spark, "retry_persons", {"id": 1, "raw_id": 50, "id_alliance": 1, "person_link": "/b"}, {"id": 2, "raw_id": 60, "id_alliance": 1, "person_link": "/c"})
    routes = [("/a", 40, "queue"), ("/a", 40, "queue"), ("/a", 40, "load"), ("/a", 40, "queue"), ("/b", 50, "load"), ("/b", 50, "load"), ("/b", 50, "queue"), ("/c", 60, "queue"), ("/d", 70, "load")]
    events = spark.createDataFrame([(1, link, raw, route, 0, i) for i, (link, raw, route) in enumerate(routes)],
                                   "id_alliance long, person_link string, raw_id long, route string, section_pos int, item_pos int")
    got = retry.queue_changes(queue, events, ["id_alliance", "person_link"]).orderBy("item_pos").collect()
    assert [(r["inserted"], r["updated"], r["deleted"]) for r in got] == [
        (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 0, 0), (0, 0, 1), (0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 0)]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """One batch loaded twice: a person with a page, one rate limited, one without a page, and a repeat of the first."""
    folder = str(tmp_path_factory.mktemp("loaded"))
    wh = stored(spark, folder, alliances=[], raw_countries=[], raw_persons=[], bronze_persons=[], silver_persons=[], retry_persons=[])
    batch = person(spark, ("Norland", "/p1", {"name": "Ada", "surname": "Berg", "gender": "female"}, None), ("Norland", "/p2", None, "429 Too Many Requests"),
                   ("Norland", "/p3", None, "404"), ("Norland", "/p1", {"name": "Other"}, None))
    return wh, [load_layers(wh, batch, "person", f"{folder}/load{i}") for i in range(2)]


def test_load_counts_its_changes(loaded):
    _, (first, second) = loaded
    counts = lambda load: {r["table_name"]: (r["inserted"], r["updated"], r["deleted"], r["affected"]) for r in load.changes.collect()}
    one, none = (1, 0, 0, 1), (0, 0, 0, 0)
    assert counts(first) == {"alliances": one, "raw_countries": one, "raw_persons": (2, 0, 0, 2), "bronze_persons": one, "silver_persons": one, "retry_persons": one}
    assert counts(second) == {**{name: none for name in counts(first)}, "retry_persons": (0, 1, 0, 1)}


def test_loaded_rows(loaded):
    wh, (first, _) = loaded
    assert [(r["route"], r["raw_new"], r["silver_new"]) for r in first.results.orderBy("item_pos").collect()] == [
        ("load", True, True), ("queue", True, False), ("rejected", False, False), ("load", False, False)]
    country = wh.read("raw_countries").first()
    bronze, silver, queued = (wh.read(f"{t}_persons").first() for t in ("bronze", "silver", "retry"))
    assert (country["country_name"], country["link"]) == ("Norland", "/country/Norland")
    assert (bronze["given_name"], bronze["surname"], bronze["gender"], bronze["country_id"]) == ("Ada", "Berg", "female", country["id"])
    assert (silver["full_name"], silver["gender"], silver["bronze_id"], silver["raw_id"]) == ("Ada Berg", "Female", bronze["id"], bronze["raw_id"])
    assert (queued["person_link"], queued["last_error"], queued["retry_count"]) == ("/p2", "429 Too Many Requests", 0)
