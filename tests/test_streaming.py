"""Streams equal their batch counterparts, and a restart on the same checkpoint changes nothing."""
import os

from strata.plans import queries as q
from strata.sources import page_store
from strata.streaming import ingest


def rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_page_ingest_equals_scan_and_survives_restart(spark, small, scratch):
    ingest.stream_page_ingest(spark, small, scratch)
    first = rows(ingest.page_store_from_changes(spark, scratch), ["page_key"])
    ingest.stream_page_ingest(spark, small, scratch)  # restart: nothing new to read
    again = rows(ingest.page_store_from_changes(spark, scratch), ["page_key"])
    batch = rows(q.page_store_scan(spark, small), ["page_key"])
    assert first == again == batch


def test_run_log_stream_equals_batch(spark, small, scratch):
    ingest.stream_run_log(spark, small, scratch)
    assert rows(ingest.run_log_from_stream(spark, scratch), ["run_id"]) == rows(q.run_log(spark, small), ["run_id"])


def test_fetch_outcome_stream_counts_each_attempt_once(spark, small, scratch):
    ingest.stream_fetch_outcomes(spark, small, scratch)
    out = ingest.fetch_outcomes_from_changes(spark, scratch)
    a = spark.read.parquet(os.path.join(small, "fetch_attempts.parquet")).dropDuplicates(["attempt_id"])
    assert out.agg({"attempts": "sum"}).first()[0] == a.count()
    assert out.count() == a.select("url").distinct().count()


def test_html_directory_source(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    # Two made-up country pages.
    for slug, body in (("ostmark", "<h2 itemprop='name'>Ostmark</h2>"), ("west_land", "<p>x</p>")):
        with open(os.path.join(folder, f"{slug}.html"), "w", encoding="utf-8") as f:
            f.write(body)
    df = page_store.read_html_directory(spark, folder)
    got = {r.page_key: r.html for r in df.collect()}
    assert got == {"ostmark": "<h2 itemprop='name'>Ostmark</h2>", "west_land": "<p>x</p>"}
