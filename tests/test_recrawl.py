"""A later crawl applied to stored layers; pages and rows are made up for the test."""

import datetime as dt

from strata import schemas
from strata.plans import jobs, recrawl
from strata.plans.crawl import Crawl
from strata.plans.warehouse import Warehouse
from strata.sources import tables

BASE = "https://h.example"
NORD = {"id_alliance": 1, "country_name": "Norland"}
COUNTRY = """<h2 itemprop="name">Unknown</h2><table class="table_noborder"><tr><td>Population</td><td></td><td>900</td></tr></table>"""


def page(fetch_id, path, key, html, day):
    return fetch_id, f"{BASE}{path}", key or f"{BASE}{path}", html, dt.datetime(2026, 1, day)


def person(**labels):
    return "<table>" + "".join(f"<tr><td>{k}</td><td>{v}</td></tr>" for k, v in labels.items()) + "</table>"


def test_newer_pages_update_rows_and_bring_queued_items(spark, scratch):
    frame = lambda rows: spark.createDataFrame(rows, "fetch_id long, url string, page_key string, html string, fetched_at timestamp")
    source = f"{scratch}/source"
    tables.write_table(frame([page(1, "/person.php?q=1", None, "old", 1), page(2, "/person.php?q=9", None, "kept", 1)]), source, "site_pages")
    tables.write_table(spark.createDataFrame([], schemas.FETCH_ATTEMPTS), source, "fetch_attempts")
    batch = frame([
        page(3, "/person.php?q=1", None, person(Surname="Berg", Born="4 May 1900", Gender="female"), 2), page(4, "/person.php?q=1", None, "", 3),
        page(5, "/person.php?q=2", None, person(Surname="Lund", Born="1901"), 2), page(6, "/country/norland", "norland", COUNTRY, 2)])
    wh = Warehouse(spark, f"{scratch}/out", parts=4)
    key = {**NORD, "person_link": " /person.php?q=1"}
    stored = {
        "alliances": [{"id_alliance": 1, "alliance_name": "North"}],
        "raw_countries": [{"id": 5, "link": "/country/norland", "payload": "{}", **NORD}],
        "silver_countries": [{"id": 6, "raw_id": 5, "link": "/country/norland", "full_name": "Kingdom", "population": 800, "entry_date": "1940", **NORD}],
        "raw_persons": [{"id": 1, "person_name": "Berg, Ada", "payload": "{}", "country_id": 5, **key}],
        "silver_persons": [{"id": 11, "raw_id": 1, "full_name": "Ada Berg", "born": "1900", "died": "1950", "gender": "Female", **key},
                           {"id": 12, "full_name": "No page", "person_link": "/person.php?q=9", **NORD}],
        "retry_persons": [{"id": 21, "payload": '{"person_link": "/person.php?q=2", "person_name": "Lund, Bo", "country_name": "Norland"}', "person_link": "/person.php?q=2", **NORD},
                          {"id": 22, "payload": '{"person_link": "/person.php?q=3"}', "retry_count": 4, **NORD}],
    }
    for name, values in stored.items():
        schema = schemas.STORED[name]
        wh.replace(name, spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema))
    ctx = jobs.JobContext(spark, source, wh, base=BASE)
    got = {(r["entity"], r["action"], r["id"]): (r["old_values"], r["new_values"]) for r in recrawl.apply_recrawl(ctx, batch).collect()}
    assert got == {
        ("country", "updated", 6): ({"population": "800"}, {"population": "900"}),
        ("person", "updated", 11): ({"born": "1900"}, {"born": "4 May 1900"}),
        ("person", "added", 21): ({"full_name": None, "born": None}, {"full_name": "Bo Lund", "born": "1901"}),
    }
    people = {r["full_name"]: (r["born"], r["died"]) for r in wh.read("silver_persons").collect()}
    assert people == {"Ada Berg": ("4 May 1900", "1950"), "No page": (None, None), "Bo Lund": ("1901", None)}
    # The item without a page stays queued and was not tried.
    assert [(r["id"], r["retry_count"]) for r in wh.read("retry_persons").collect()] == [(22, 4)]
    store = {r["page_key"]: r["fetch_id"] for r in spark.read.parquet(f"{wh.folder}/page_store.parquet").collect()}
    assert store == {f"{BASE}/person.php?q=1": 3, f"{BASE}/person.php?q=9": 2, f"{BASE}/person.php?q=2": 5, "norland": 6}
    again = Crawl(spark, batch.filter("html <> ''"), ctx.attempts(), f"{scratch}/again", BASE)
    assert all(recrawl.changed_rows(ctx, again, entity).isEmpty() for entity in ("country", "person", "weapon"))
