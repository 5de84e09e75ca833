"""Ordering, id, run-log and queue rules on small made-up frames."""
import datetime as dt

from pyspark.sql import functions as F

from strata import presets
from strata.operators import keys, retry, runs


def test_first_seen_survivor_is_first(spark):
    df = spark.createDataFrame([("a", None, 3), ("a", None, 1), ("b", "x", 2), ("a", "y", 0)],
                               "name string, link string, pos int")
    got = {(r.name, r.link): r.pos for r in keys.first_seen(df, ["name", "link"], ["pos"], "n").collect()}
    assert got == {("a", None): 1, ("b", "x"): 2, ("a", "y"): 0}


def test_min_id_removals_nulls(spark):
    df = spark.createDataFrame([(1, None, "l"), (2, None, "l"), (3, 5, None), (4, 5, None), (5, 5, "l")],
                               "id long, a long, l string")
    grouped = {(r.id, r.kept_id) for r in keys.min_id_removals(df, ["a", "l"], True).collect()}
    assert grouped == {(2, 1), (4, 3)}
    exempt = {(r.id, r.kept_id) for r in keys.min_id_removals(df, ["a", "l"], False).collect()}
    assert exempt == set()


def test_sequence_and_assign_ids(spark):
    rows = [(b, i) for b in range(5) for i in range(7)]
    df = spark.createDataFrame(rows, "b int, i int").repartition(3)
    out = keys.assign_ids(df, ["b", "i"], 100).orderBy("b", "i").collect()
    ids = [r.id for r in out]
    assert ids == list(range(101, 101 + len(rows)))


def test_missing_and_equal_names_are_ranked_by_many_tasks(spark, scratch):
    """Two thirds of the names are null and the others equal, but for one."""
    df = spark.range(6000).select("id", F.expr("if(id % 3 = 0, if(id = 3, 'A', 'B'), null)").alias("name")).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would fit into one task
    try:
        rows = keys.ranked(df, ["name", "id"], scratch).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = sorted(rows, key=lambda r: (r["name"] or "", r["id"]))
    assert [r["rank"] for r in want] == list(range(1, 6001))
    tasks = spark.read.parquet(f"{scratch}/ranked.parquet").groupBy(F.shiftright("_place", 33)).count().collect()
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) < 3000


def test_limit_entries_modes(spark):
    df = spark.createDataFrame([(0, 0, None), (0, 1, "/p?q=1"), (0, 2, "/p?q=2")],
                               "section_pos int, item_pos int, item_link string")
    ext = [r.item_pos for r in keys.limit_entries(df, 1, "extract").orderBy("item_pos").collect()]
    load = [r.item_pos for r in keys.limit_entries(df, 1, "load").orderBy("item_pos").collect()]
    assert ext == [0, 1] and load == [0]
    assert keys.limit_entries(df, 0, "load").count() == 0
    assert keys.limit_entries(df, None, "load").count() == 3


def test_run_log_abort_and_bogus_status(spark):
    t = dt.datetime(2026, 2, 1)
    ev = spark.createDataFrame([
        (1, 10, "start", " persons ", None, t),
        (2, 11, "start", "", None, t + dt.timedelta(minutes=1)),
        (3, 11, "finish", None, "bogus", t + dt.timedelta(minutes=2)),
        (4, 12, "finish", None, "failed", t + dt.timedelta(minutes=3)),
        (5, 13, "start", "weapons", None, t + dt.timedelta(minutes=4)),
        (6, 10, "finish", None, " FAILED ", t + dt.timedelta(minutes=5)),
    ], "event_id long, run_id long, event string, pipeline_type string, status string, at timestamp")
    got = {r.run_id: (r.pipeline_type, r.status, r.finished_at) for r in runs.run_log(ev).collect()}
    assert got[10] == ("persons", "failed", t + dt.timedelta(minutes=5))
    assert got[11] == ("unknown", "completed", t + dt.timedelta(minutes=2))
    assert got[13] == ("weapons", "running", None)
    assert 12 not in got


def test_retry_enqueue_keeps_id_count_and_raw(spark):
    now = dt.datetime(2026, 12, 31)
    q = spark.createDataFrame([(7, 70, 3, 1, None, "C", "Doe, Jo", "/p?q=1", "{}", "old", 2, now, now)],
                              retry.empty_queue(spark).schema)
    batch = spark.createDataFrame([(1, "/p?q=1", "C", "Doe, Jo", '{"x":1}', "429 again", None, None, 0, 5),
                                   (1, "/p?q=2", "C", "Roe, Al", '{"x":2}', "429", 80, 4, 0, 6)],
                                  "id_alliance long, person_link string, country_name string, person_name string, "
                                  "payload string, last_error string, raw_id long, country_id long, "
                                  "section_pos int, item_pos int")
    ups, full = retry.retry_enqueue(q, batch, presets.PERSON, now)
    got = {r.person_link: r for r in ups.collect()}
    hit = got["/p?q=1"]
    assert (hit.id, hit.retry_count, hit.raw_id, hit.last_error, hit.is_new) == (7, 2, 70, "429 again", False)
    new = got["/p?q=2"]
    assert new.is_new and new.retry_count == 0 and new.id > 7
    assert full.count() == 2


def test_retry_mark_failed_counts_null_as_zero(spark):
    now = dt.datetime(2026, 12, 31)
    q = spark.createDataFrame([(1, None, None, 1, None, "C", "N", "/p", "{}", "e", None, now, now),
                               (2, None, None, 1, None, "C", "N", "/q", "{}", "e", 4, now, now)],
                              retry.empty_queue(spark).schema)
    fails = spark.createDataFrame([(1, "boom"), (2, "bang")], "id long, error string")
    changed, _ = retry.retry_mark_failed(q, fails, now)
    assert {(r.id, r.retry_count, r.last_error) for r in changed.collect()} == {(1, 1, "boom"), (2, 5, "bang")}
