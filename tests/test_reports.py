"""Reports over small stored tables whose results are known; all rows are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from strata.operators import history, reports, runs


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_newest_log_rows(spark):
    log = spark.createDataFrame([(i, f"run {i}") for i in (3, 9000, 1, 5)], "id long, note string")
    assert rows(runs.latest_logs(log, 2, "id"), "pos", "id") == [(1, 9000), (2, 5)]
    assert rows(runs.latest_logs(log, None, "id"), "pos", "id") == [(1, 9000), (2, 5), (3, 3), (4, 1)]


def test_record_versions_start_when_values_change(spark):
    day = lambda d: datetime(2026, 1, d)
    records = spark.createDataFrame(
        [(1, "/a", "Ann", None), (2, "/a", "Ann", None), (2, "/a", "Ann", None), (3, "/b", "Ann", "1900"), (4, "/a", "Ann", None), (5, "/c", "Bo", None)],
        "fetch_id long, link string, name string, born string")
    fetches = spark.createDataFrame([(1, "a", day(1)), (2, "a", day(2)), (2, "a", day(2)), (3, "a", day(3)), (4, "a", day(4)), (5, "c", day(1))],
                                    "fetch_id long, page_key string, fetched_at timestamp")
    got = history.record_history(history.record_values(records, "person"), fetches)
    assert rows(got, "page_key", "version", "fetch_id", "changed") == [("a", 1, 1, []), ("a", 2, 3, ["born"]), ("a", 3, 4, ["born"]), ("c", 1, 5, [])]
    assert rows(got.filter("version = 2"), "valid_from", "valid_to", "fields") == [(day(3), day(4), {"name": "Ann", "born": "1900"})]


def test_coverage_takes_the_first_state_that_fits(spark):
    listings = spark.createDataFrame(
        [("person", " East ", "X", link) for link in ("/p1", "/p2 ", "/p3", "/p4")] + [("person", "Nowhere", None, "/p1"), ("weapon", " East ", "X", "/w1")],
        "entity string, section string, country_name string, item_link string")
    alliances = spark.createDataFrame([(1, "East")], "id_alliance long, alliance_name string")
    store = spark.createDataFrame([("http://s/p1",), ("http://s/p4",), ("http://s/w1",)], "page_key string")
    table = lambda entity, *links: spark.createDataFrame([(1, "X", x) for x in links], f"id_alliance long, country_name string, {entity}_link string")
    stored = {"person": {"silver": table("person", "/p1", " /p1"), "queue": table("person", "/p1", "/p2"), "raw": table("person", "/p1", "/p2", "/p3")},
              "weapon": {"silver": table("weapon", "/w2"), "raw": table("weapon", "/w2")}}
    got = reports.warehouse_coverage(listings, store, alliances, stored, "http://s")
    got = got.withColumn("country_name", F.coalesce("country_name", F.lit("")))
    assert rows(got, *got.columns) == [("person", " East ", "X", 4, 1, 1, 1, 1, 1), ("person", "Nowhere", "", 1, 0, 0, 0, 1, 1), ("weapon", " East ", "X", 1, 0, 0, 0, 1, 1)]


def test_rebuilt_persons_say_what_changed_and_settle(spark):
    payload = '{"basic": {}, "details": {"name": "Ann", "surname": "Lee", "gender": "FEMALE"}}'
    raw = spark.createDataFrame(
        [(1, "/1", payload), (2, "/1", payload), (3, "/3", payload), (4, "/4", '{"details": null}'), (5, "/5", "broken"), (6, None, '{"details": {}}')],
        "id long, person_link string, payload string").selectExpr(
        "id", "1L as id_alliance", "7L as country_id", "'X' as country_name", "'/x' as country_link", "'Lee, Ann' as person_name", "person_link", "payload")
    silver = spark.createDataFrame([(1, 1, "Old Name", "Female"), (2, 4, "Kept Name", None)], "id long, raw_id long, full_name string, gender string")
    silver = silver.selectExpr("*", *[f"cast(null as string) as {c}" for c in ("born", "died", "category", "img")])
    got = reports.rebuild_silver_persons(raw, silver)
    assert rows(got, "raw_id", "full_name", "status") == [(1, "Ann Lee", "changed"), (3, "Ann Lee", "new"), (4, "Kept Name", "kept"), (6, "Ann Lee", "new")]
    again = reports.rebuild_silver_persons(raw, got.withColumn("id", F.col("raw_id")))
    assert {r.status for r in again.collect()} == {"same", "kept"}
