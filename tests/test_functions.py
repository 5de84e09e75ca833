"""Scalar Column functions on small made-up values, including odd ones."""
import datetime as dt

from pyspark.sql import functions as F

from strata.functions import fetch, links, text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_label(spark):
    assert one(spark, text.normalize_label, " Given  Name:: ") == "given name"
    assert one(spark, text.normalize_label, None) == ""
    assert one(spark, text.normalize_label, "\tBorn :\n") == "born"
    assert one(spark, text.normalize_country_label, " Full NAME: ") == "full name:"


def test_parse_digits(spark):
    cases = {"5,533,000": 5533000, "1.5 million": 15, "1,000-2,000": 10002000, "n/a": None, "": None,
             "99999999999999999999": None}
    for v, want in cases.items():
        assert one(spark, text.parse_digits, v) == want, v


def test_clean_full_name(spark):
    assert one(spark, text.clean_full_name, "12 Kingdom of A") == "Kingdom of A"
    assert one(spark, text.clean_full_name, "123") is None
    assert one(spark, text.clean_full_name, "") is None


def test_blank_to_null(spark):
    assert one(spark, text.blank_to_null, "  x y  ") == "x y"
    assert one(spark, text.blank_to_null, " \t ") is None


def test_split_person_name(spark):
    def split(v):
        df = spark.createDataFrame([(v,)], "v string")
        g, s = text.split_person_name(F.col("v"))
        r = df.select(g.alias("g"), s.alias("s")).first()
        return r["g"], r["s"]

    assert split("Doe, Jo, Jr") == ("Jo, Jr", "Doe")
    assert split("Jo Doe") == ("Jo Doe", None)
    assert split("Doe,") == (None, "Doe")
    assert split("  ") == (None, None)


def test_compose_full_name(spark):
    df = spark.createDataFrame([(None, None, "Doe, Jo"), (None, "Doe", "Jo Doe"), ("Ann", "Lee", "x")],
                               "g string, s string, l string")
    got = [r[0] for r in df.select(text.compose_full_name(F.col("g"), F.col("s"), F.col("l"))).collect()]
    assert got == ["Jo Doe", "Jo Doe Doe", "Ann Lee"]


def test_normalize_gender(spark):
    assert one(spark, text.normalize_gender, " MALE ") == "Male"
    assert one(spark, text.normalize_gender, "female") == "Female"
    assert one(spark, text.normalize_gender, "other") == "other"
    assert one(spark, text.normalize_gender, " ") is None


def test_total_deaths(spark):
    df = spark.createDataFrame([(None, 3, 4), (None, 3, None), (0, 3, 4), (None, 2**62, 2**62)],
                               "t long, m long, c long")
    got = [r[0] for r in df.select(text.total_deaths("t", "m", "c")).collect()]
    assert got == [7, None, 0, None]


def test_normalize_link(spark):
    cases = {"https://h.example/country/a/?x=1#y": "/country/a", "country/a#y": "/country/a", "///": "/",
             "": "", "http://h.example/a;p/b;q": "/a;p/b", "http://h.example": "/"}
    for v, want in cases.items():
        assert one(spark, links.normalize_link, v) == want, v


def test_link_slug(spark):
    cases = {"/country/New Land/": "new_land", "/a/b.php?q=1": "a_b_php", "/country/": "country", "/": "unknown",
             "/country/tügilev": "t_gilev"}
    for v, want in cases.items():
        assert one(spark, links.link_slug, v) == want, v


def test_resolve_url(spark):
    base = "https://b.example"
    cases = {"/i/a.jpg": f"{base}/i/a.jpg", "i/a.jpg": f"{base}/i/a.jpg",
             "//cdn.example/a.jpg": "https://cdn.example/a.jpg", "http://x/y.png": "http://x/y.png",
             "/a/../b.png": f"{base}/b.png"}
    for v, want in cases.items():
        assert one(spark, lambda c: links.resolve_url(c, base), v) == want, v


def test_is_rate_limited(spark):
    assert one(spark, text.is_rate_limited, "429 Client Error") is True
    assert one(spark, text.is_rate_limited, "404 for /p?id=1429") is True
    assert one(spark, text.is_rate_limited, None) is False


def test_retry_after_seconds(spark):
    now = dt.datetime(2026, 3, 10, 10, 0, 0)
    df = spark.createDataFrame([("30", now), ("Tue, 10 Mar 2026 09:00:00 GMT", now), ("-5", now), ("soon", now),
                                ("Mon, 10 Mar 2026 10:15:00 GMT", now), (" ", now)], "v string, at timestamp")
    got = [r[0] for r in df.select(fetch.retry_after_seconds(F.col("v"), F.col("at"))).collect()]
    assert got == [30.0, 0.0, None, None, 900.0, None]


def test_fetch_outcome_and_delay(spark):
    rows = [(503, 0, None), (503, 6, None), (503, 10, None), (404, 0, None), (429, 0, "300"), (None, 2, None)]
    df = spark.createDataFrame(rows, "status int, attempt int, ra string").withColumn(
        "at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp"))
    out = df.select(fetch.fetch_outcome("status", "attempt").alias("o"),
                    fetch.retry_delay("status", "attempt", "ra", "at").alias("d")).collect()
    assert [(r.o, r.d if r.o == "retry" else None) for r in out] == [
        ("retry", 2.0), ("retry", 120.0), ("failed", None), ("failed", None), ("retry", 300.0), ("retry", 8.0)]


def test_local_time_string(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 12, 0, 0, 999),)], "at timestamp")
    assert df.select(fetch.local_time_string(F.col("at"))).first()[0] == "2026-01-05 09:00:00"
