"""Named queries and jobs over a small crawl made up for the test, with rows known in advance."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import keys
from strata.plans import queries
from strata.streaming import ingest

BASE = queries.BASE
INDEX = """<b>Northern Pact</b><table><tr><td><a href="/country/norland">Norland</a></td><td><a href="/country/fjordia">Fjordia</a></td></tr></table>"""
NORLAND = """<table class="table_noborder"><tr><td><b>People</b></td></tr><tr><td><a href="/person.php?q=1">Berg, Ada</a>
<a href="/person.php?q=2">Lund</a> <a href="/person.php?q=3">Moe</a></td></tr></table>
<table class="table_noborder"><tr><td><b>Weapons</b></td></tr><tr><td><a href="/weapon.php?q=5">Mortar K</a></td></tr></table>"""


def when(day):
    return dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A store with an outdated and a current page of one country, a queue and stored persons."""
    path = str(tmp_path_factory.mktemp("crawl"))
    pages = [
        (1, f"{BASE}/country/", f"{BASE}/country/", when(1), "<p>outdated</p>"),
        (2, f"{BASE}/country/norland", "norland", when(1), "<p>old</p>"),
        (3, f"{BASE}/country/norland", "norland", when(2), NORLAND),
        (3, f"{BASE}/country/norland", "norland", when(2), NORLAND),
        (6, f"{BASE}/weapon.php?q=5", f"{BASE}/weapon.php?q=5", when(2), None),
        (4, f"{BASE}/person.php?q=1", f"{BASE}/person.php?q=1", when(2), "<table><tr><td>Given Names</td><td>Ada</td></tr><tr><td>Gender</td><td>female</td></tr></table>"),
        (5, f"{BASE}/country/", f"{BASE}/country/", when(3), INDEX),
    ]
    named = ("fetch_id", "url", "page_key", "fetched_at", "html")
    rows = {
        "site_pages": [dict(zip(named, p)) for p in pages],
        "alliances": [{"id_alliance": 1, "alliance_name": "Northern Pact"}, {"id_alliance": 2, "alliance_name": "Other"}],
        "raw_persons": [{"id": 7, "id_alliance": 1, "country_name": "Norland", "person_name": "Berg", "person_link": "/other.php?q=1", "payload": "{}"}],
        "silver_persons": [{"id": i, "id_alliance": a, "full_name": name} for i, a, name in (
            (1, 1, "Zoe"), (2, 1, "Anna B"), (3, 1, None), (4, 2, "Bo"), (5, 1, "Anna A"), (6, 1, "Ann"))],
        "retry_persons": [
            {"id": 1, "raw_id": 7, "id_alliance": 1, "country_name": "Norland", "person_name": "Berg", "person_link": "/person.php?q=1", "retry_count": 0,
             "payload": '{"name": "Berg", "person_link": "/person.php?q=1", "country_name": "Norland"}'},
            {"id": 2, "id_alliance": 1, "country_name": "Norland", "person_name": "None", "person_link": "/person.php?q=2", "retry_count": 1,
             "payload": '{"name": "None", "person_link": "/person.php?q=2", "country_name": "Norland"}'},
            {"id": 3, "id_alliance": 1, "country_name": "Norland", "payload": "{}", "retry_count": 0},
        ],
        "raw_countries": [], "bronze_persons": [],
        "fetch_attempts": [{"attempt_id": 1, "run_id": 1, "url": f"{BASE}/person.php?q=2", "attempt": 1, "at": when(2), "status": 429, "error": "429 Too Many Requests"}],
         "run_events": [], "detail_snapshots": [],
    }
    known = {**schemas.STORED, "site_pages": schemas.SITE_PAGES}
    for name, values in rows.items():
        schema = known.get(name) or getattr(schemas, name.upper())
        spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_store_holds_the_latest_fetch_of_each_page_once(spark, folder):
    store = {r["page_key"]: (r["fetch_id"], r["html"]) for r in queries.page_store_scan(spark, folder).collect()}
    assert store["norland"] == (3, NORLAND) and store[f"{BASE}/country/"][0] == 5 and store[f"{BASE}/weapon.php?q=5"] == (6, "") and len(store) == 4


def test_plan_fetches_the_index_and_countries_without_a_page(spark, folder):
    plan = queries.fetch_plan(spark, folder)
    assert sorted((r["page_key"], r["reason"]) for r in plan.collect()) == [("fjordia", "missing"), (f"{BASE}/country/", "index")]
    forced = queries.fetch_plan(spark, folder, force=True)
    assert {r["page_key"] for r in forced.collect() if r["reason"] == "forced"} == {"norland", "fjordia"}


def test_store_wins_over_a_batch_unless_forced(spark, folder):
    merged = lambda force: {r["page_key"]: r["fetch_id"] for r in queries.page_store_upsert(spark, folder, force, when(2)).collect()}
    assert merged(False)["norland"] == 2 and merged(True)["norland"] == 3
    fresh = {r["page_key"]: (r["fetch_id"], r["source"]) for r in queries.refresh_page_store(spark, folder, cutoff=when(2)).collect()}
    assert fresh["norland"] == (2, "cached") and fresh[f"{BASE}/country/"] == (5, "fetched")


def test_report_of_a_refresh_counts_linked_countries(spark, folder):
    report = queries.cache_report(spark, folder, cutoff=when(4)).first()
    assert (report["total"], report["cached"], report["fetched"], report["errors"], report["fetched_keys"]) == (2, 1, 0, 1, [])


def test_countries_are_listed_once_with_their_first_place(spark, folder):
    rows = queries.dedup_first_seen(spark, folder).orderBy("item_pos").collect()
    assert [(r["name"], r["index_fetch_id"], r["occurrences"]) for r in rows] == [("Norland", 5, 1), ("Fjordia", 5, 1)]


def test_every_link_of_a_stored_country_is_a_listing(spark, folder):
    rows = queries.entity_links(spark, folder).orderBy("entity", "item_pos").collect()
    assert [(r["entity"], r["section"], r["item_pos"], r["country_name"], r["item_name"]) for r in rows] == [
        ("person", "Northern Pact", 0, "Norland", "Berg, Ada"), ("person", "Northern Pact", 1, "Norland", "Lund"),
        ("person", "Northern Pact", 2, "Norland", "Moe"), ("weapon", "Northern Pact", 0, "Norland", "Mortar K")]


def test_listings_load_with_a_page_queue_when_rate_limited_and_else_are_rejected(spark, folder):
    rows = {(r["entity"], r["item_pos"]): r["route"] for r in queries.route_envelopes(spark, folder).collect()}
    assert rows == {("country", 0): "load", ("country", 1): "rejected", ("person", 0): "load", ("person", 1): "queue",
                    ("person", 2): "rejected", ("weapon", 0): "load"}


def test_unknown_country_of_listings_becomes_one_stub(spark, folder):
    rows = queries.resolve_country(spark, folder).collect()
    assert [(r["id_alliance"], r["country_name"], r["created"]) for r in rows] == [(1, "Norland", True)] and rows[0]["country_id"] > 0


def test_persons_job_loads_listings(spark, folder):
    rows = queries.persons_job(spark, folder).collect()
    assert [(r["id_alliance"], r["full_name"], r["person_link"], r["gender"]) for r in rows] == [(1, "Ada Berg", "/person.php?q=1", "Female")]


def test_alliance_is_served_by_name_with_missing_names_first(spark, folder):
    rows = queries.silver_by_alliance(spark, folder, "Northern Pact").orderBy("rank").collect()
    assert [(r["rank"], r["full_name"]) for r in rows] == [(1, None), (2, "Ann"), (3, "Anna A"), (4, "Anna B"), (5, "Zoe")]


def test_ids_rise_in_order_across_ranges(spark):
    rows = spark.range(3 * keys.RANGE).select((F.col("id") % 2).alias("section_pos"), F.col("id").alias("item_pos")).repartition(5)
    ids = [r["id"] for r in keys.assign_ids(rows, ["section_pos", "item_pos"], 10).orderBy("section_pos", "item_pos").collect()]
    assert ids == list(range(11, 11 + 3 * keys.RANGE))


def test_drain_loads_under_the_queued_raw_row_and_says_why_others_fail(spark, folder):
    _, _, outcomes = queries._drain(spark, folder, "drain_test", None)
    found = {r["id"]: (r["outcome"], r["error"]) for r in outcomes.collect()}
    assert found[1] == ("succeeded", None)
    assert found[2][0] == "failed" and found[3] == ("failed", "missing alliance or person_link in retry payload")


def test_drained_person_hangs_on_the_queued_raw_row(spark, folder):
    ctx, _, _ = queries._drain(spark, folder, "drain_test", 1)
    assert [r["raw_id"] for r in ctx.wh.read("bronze_persons").collect()] == [7]
    assert [r["id"] for r in ctx.wh.read("raw_persons").collect()] == [7]
    assert sorted(r["id"] for r in ctx.wh.read("retry_persons").collect()) == [2, 3]


def test_stream_loads_a_listing_when_its_page_arrives(spark, folder, tmp_path):
    """The country pages come first; after a restart comes a person page, and only that is parsed."""
    for name in os.listdir(folder):
        if name != "site_pages.parquet":
            os.symlink(f"{folder}/{name}", tmp_path / name)
    pages, person = spark.read.parquet(f"{folder}/site_pages.parquet"), F.col("fetch_id") == 4
    loaded = []
    for part in (pages.filter(~person), pages.filter(person)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/site_pages.parquet")
        _, ctx = ingest.stream_person_ingest(spark, str(tmp_path), f"{tmp_path}/work")
        loaded.append({r["full_name"] for r in ctx.wh.read("silver_persons").filter("raw_id is not null").collect()})
    assert loaded == [set(), {"Ada Berg"}]
    parsed = spark.read.parquet(f"{tmp_path}/work/scratch/batch_id=1/parsed.parquet")
    assert [r["fetch_id"] for r in parsed.select("fetch_id").collect()] == [4]
