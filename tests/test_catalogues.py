"""Catalogues, country documents, the crawl frontier and field health over small made-up tables with known results."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strata.functions import links
from strata.operators import catalogues, frontier, history, html, runs
from strata.plans import queries, reference_sql

from compare import duck, same_rows


def values(spark, texts, make):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in df.orderBy("i").select(make(F.col("t"))).collect()]


def test_only_whole_dates_are_dates(spark):
    texts = [" 4 december 1878 ", "31 February 1900", "29 February 1904", "c. 1903", "December 1878", "4 Dec 1878", "4 May 0000", "", None]
    assert values(spark, texts, catalogues.date_of) == [date(1878, 12, 4), None, date(1904, 2, 29), None, None, None, None, None, None]
    assert values(spark, ["c. 1903", "12345 or 1901/1902", "19", None], catalogues.year_of) == [1903, 1901, None, None]


def test_measures_need_a_number_and_a_unit(spark):
    texts = ["1,200 M", "2.5km", " 120 cm ", "1,20 m", "about 3 m", "7", "3 kg", None]
    assert values(spark, texts, lambda c: catalogues.measure_of(c, catalogues.LENGTHS)) == [1200.0, 2500.0, 1.2, None, None, None, None, None]
    assert values(spark, ["7.62 mm", "1 T", "36 km/h"], lambda c: catalogues.measure_of(c, catalogues.MILLIMETRES)) == [7.62, None, None]
    assert values(spark, ["2 T", "500 g"], lambda c: catalogues.measure_of(c, catalogues.WEIGHTS)) == [2000.0, 0.5]
    assert values(spark, ["36 km/h", "840 m/s"], lambda c: catalogues.measure_of(c, catalogues.SPEEDS)) == [10.0, 840.0]


def test_person_takes_each_text_from_the_lowest_id_that_has_it(spark):
    silver = spark.createDataFrame(
        [(3, "/p1", "Ann B", "4 May 1900", "3 May 1950", "X"), (1, " /p1 ", " ", None, None, "Y"), (2, "/p1", "Ann", "5 May 1900", None, "X"),
         (4, None, "Nobody", None, None, "X"), (5, " ", "Nobody", None, None, "X"), (6, "/p2", "Bo", "1 May 1900", "1 May 1899", None)],
        "id long, person_link string, full_name string, born string, died string, country_name string")
    got = catalogues.person_catalogue(silver.withColumn("category", F.lit(None).cast("string")).withColumn("gender", F.lit("")))
    rows = got.orderBy("person_link").select("person_link", "full_name", "born", "age", "gender", "countries").collect()
    assert [tuple(r) for r in rows] == [("/p1", "Ann", "5 May 1900", 49, None, ["X", "Y"]), ("/p2", "Bo", "1 May 1900", None, None, [])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_person_catalogue_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip("no such data folder")
    columns = ["person_link", "full_name", "born", "died", "category", "gender", "age"]
    same_rows(queries.person_catalogue(spark, folder).select(*columns), duck(folder, reference_sql.PERSONS_BY_LINK), ["person_link"])


def test_documents_nest_each_item_once(spark):
    raw = spark.createDataFrame([(1, 7, "X", None), (2, 7, "X", None), (3, None, "Y", "/y"), (4, 7, "X", "/x")],
                                "id long, id_alliance long, country_name string, link string")
    clean = spark.createDataFrame([(9, 7, "X", None, "Late X"), (8, 7, "X", None, "First X")],
                                  "id long, id_alliance long, country_name string, link string, full_name string")
    clean = clean.selectExpr("*", "1L as population", "2L as total_deaths", "'1940' as entry_date", "'f' as flag")
    items = spark.createDataFrame(
        [(1, 1, "Cy", "/a"), (2, 2, "Al", "/a "), (3, 2, None, " "), (4, 1, None, None), (5, 1, "Bo", "/b"), (6, 99, "Lost", "/c"), (7, None, "Lost", "/a"), (8, 3, "Di", "/a")],
        "id long, country_id long, full_name string, link string")
    persons = items.withColumnRenamed("link", "person_link").selectExpr("*", *[f"cast(null as string) {c}" for c in catalogues.LISTED["person"]])
    weapons = items.limit(0).withColumnRenamed("link", "weapon_link").selectExpr("*", *[f"cast(null as string) {c}" for c in catalogues.LISTED["weapon"]])
    alliances = spark.createDataFrame([(7, "East")], "id_alliance long, alliance_name string")
    got = {(r.country_name, r.link): r for r in catalogues.country_dossiers(alliances, raw, clean, persons, weapons).collect()}
    assert {k: [p.id for p in r.persons] for k, r in got.items()} == {("X", None): [3, 4, 5, 1], ("Y", "/y"): [8], ("X", "/x"): []}
    assert (got["X", None].full_name, got["X", None].alliance_name, got["X", None].weapons) == ("First X", "East", [])
    assert (got["Y", "/y"].full_name, got["Y", "/y"].alliance_name) == (None, None)
    assert sorted(r.id for r in catalogues.without_country(persons, raw).collect()) == [6, 7]


def test_references_resolve_as_in_rfc_3986(spark):
    page = F.lit("http://a/b/c/d;p?q")
    known = {"g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y",
             "g?y#s": "http://a/b/c/g?y", "": "http://a/b/c/d;p?q", "#s": "http://a/b/c/d;p?q", "..": "http://a/b/", "../../g": "http://a/g",
             "../../../g": "http://a/g", "/./g": "http://a/g", "g;x=1/../y": "http://a/b/c/y", "mailto:x@y": "mailto:x@y", "g?y/../x": "http://a/b/c/g?y/../x"}
    assert dict(zip(known, values(spark, list(known), lambda c: links.resolve_reference(c, page)))) == known
    assert values(spark, ["http://a/b//?c=/#x/", "http://a/", "http://a/B"], links.address) == ["http://a/b?c=/", "http://a", "http://a/B"]


def test_frontier_counts_links_from_the_index(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "http://s/country/", "<a href='/country/x/'>x</a><a href='/country/x'>x</a><a href='http://else/y'>y</a><a>none</a>"),
         (2, "http://s/country/x", "<a href='../p?q=1'>p</a><a href='/country/'>back</a><a href='/gone#top'>g</a>"),
         (3, "http://s/island", "<a href='/far'>far</a><a href='/gone'>g</a>")], "fetch_id long, url string, html string")
    edges = frontier.page_links(html.parse_pages(pages, ("a",)), "http://s")
    attempts = spark.createDataFrame(
        [(1, "http://s/gone/", datetime(2026, 1, 2), 0, 500, "late"), (2, "http://s/gone", datetime(2026, 1, 1), 0, 429, "early")],
        "attempt_id long, url string, at timestamp, attempt int, status int, error string")
    got = frontier.crawl_frontier(edges, pages.select(links.address(F.col("url")).alias("address")), attempts, scratch, "http://s")
    assert sorted(map(tuple, got.collect())) == [
        ("http://s/far", None, 1, 0, None, None), ("http://s/gone", 2, 2, 2, 500, "late"), ("http://s/p?q=1", 2, 1, 0, None, None)]


def test_field_health_compares_with_the_month_before(spark):
    records = spark.createDataFrame([(1, "/a", "Unknown", "1940"), (2, "/b", "X", " "), (2, "/b", "X", " "), (3, "/a", "X", None)],
                                    "fetch_id long, link string, name string, entry_date string")
    fetches = spark.createDataFrame([(1, datetime(2026, 1, 31)), (2, datetime(2026, 1, 1)), (3, datetime(2026, 3, 1))], "fetch_id long, fetched_at timestamp")
    got = history.extraction_health(history.record_values(records, "country"), fetches).drop("entity")
    jan, mar = date(2026, 1, 1), date(2026, 3, 1)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (jan, "entry_date", 2, 1, 0.5, None), (jan, "name", 2, 1, 0.5, None), (mar, "entry_date", 1, 0, 0.0, 0.5), (mar, "name", 1, 1, 1.0, 0.5)]


def test_load_counts_the_minute_before_across_stretches(spark):
    at = lambda s: datetime(2026, 1, 1, 0, s // 60, s % 60)
    rows = [(1, at(0), 0, 200), (2, at(59), 1, 429), (3, at(60), 0, 429), (3, at(60), 0, 429), (4, at(60), 0, None), (5, at(121), 0, 429)]
    attempts = spark.createDataFrame(rows, "attempt_id long, at timestamp, attempt int, status int")
    got = runs.rate_limit_curve(attempts)
    assert sorted(map(tuple, got.collect())) == [(0, 2, 1, 0.5), (2, 2, 1, 0.5)]
