"""Queries over the stored tables, checked against plain SQL and against their laws."""
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import queries as q
from strata.plans import reference_sql as sql

from compare import duck, same_rows


CASES = [
    ("page_store_scan", sql.LATEST_PAGE_PER_KEY, ["page_key"]),
    ("is_rate_limited", sql.RATE_LIMITED_ATTEMPTS, ["attempt_id"]),
    ("fetch_outcomes", sql.ATTEMPT_OUTCOMES, ["attempt_id"]),
    ("list_alliances", sql.ALLIANCES_BY_NAME, ["id_alliance"]),
    ("backfill_retry_raw_id", sql.QUEUE_RAW_ID_BACKFILL, ["id"]),
    ("backfill_country_id", sql.PERSON_COUNTRY_BACKFILL, ["id"]),
    ("retry_batch", sql.OLDEST_QUEUE_BATCH, ["id"]),
    ("total_deaths", sql.COUNTRY_TOTAL_DEATHS, ["id"]),
    ("run_log", sql.RUN_LOG_FROM_EVENTS, ["run_id"]),
    ("alliance_overview", sql.ALLIANCE_TOTALS, ["id_alliance"]),
    ("page_store_history", sql.PAGE_TEXT_CHANGES, ["page_key"]),
    ("countries_by_alliance", sql.COUNTRIES_OF_IRON_COMPACT, ["id"]),
    ("rate_limit_curve", sql.REFUSALS_BY_LOAD, ["load"]),
]


@pytest.mark.parametrize("name,statement,key", CASES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, name, statement, key, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such data folder")
    same_rows(getattr(q, name)(spark, folder), duck(folder, statement), key)


def test_load_twice_adds_nothing(spark, small, scratch):
    from strata.plans import jobs
    from strata.plans.load import load_layers

    ctx = jobs.context(spark, small, scratch)
    env = ctx.crawl("full").entity_envelopes("person")
    first = load_layers(ctx.wh, env, "person", f"{scratch}/l1")
    sizes = {t: ctx.wh.read(t).count() for t in ("raw_persons", "bronze_persons", "silver_persons")}
    second = load_layers(ctx.wh, env, "person", f"{scratch}/l2")
    assert {t: ctx.wh.read(t).count() for t in sizes} == sizes
    assert second.results.filter("raw_new or silver_new").count() == 0
    assert first.results.count() == env.count()
    routes = {r.route for r in first.results.select("route").distinct().collect()}
    assert routes <= {"load", "queue", "rejected"}


def test_repair_leaves_unique_audit_empty_and_is_idempotent(spark, data_root, scratch):
    from strata.operators import repair
    from strata.plans import jobs

    folder = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else \
        os.path.join(data_root, "sf0.001")
    ctx = jobs.context(spark, folder, scratch)
    jobs.repair_warehouse(ctx, "r1")
    t = {n: ctx.wh.read(n) for n in repair.PERSONS.tables}
    assert repair.unique_violations(t).count() == 0
    again = jobs.repair_warehouse(ctx, "r2").collect()
    assert all(r.rows_before == r.rows_after and r.rows_changed == 0 for r in again)


def test_snapshot_round_trip(spark, small):
    from strata.sources import snapshots

    rows = spark.createDataFrame([
        ("persons", "Nörd", 0, 0, '{"basic":{"person_link":"/p?q=1"},"details":{},"error":null}'),
        ("persons", "Nörd", 0, 1, '{"basic":{"person_link":"/p?q=2"},"details":null,"error":"429 x"}'),
        ("persons", "Ëast", 1, 0, '{"basic":{"person_link":"/p?q=3"},"details":{"name":"Å"}}'),
    ], "entity string, section string, section_pos int, item_pos int, envelope string")
    doc = snapshots.snapshot_documents(rows).select(F.lit(1).cast("long").alias("snapshot_id"), "entity",
                                                    F.current_timestamp().alias("written_at"), "doc")
    back = snapshots.read_sectioned_json(doc).orderBy("section_pos", "item_pos").collect()
    assert [(r.section, r.section_pos, r.item_pos, r.details, r.error) for r in back] == [
        ("Nörd", 0, 0, "{}", None), ("Nörd", 0, 1, None, '"429 x"'), ("Ëast", 1, 0, '{"name":"Å"}', None)]
