"""Small hand-made cases with known answers for repair, HTML text, snapshots and missing tables."""

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import repair
from strata.operators.html import parse_html
from strata.plans.load import normalize_country_envelopes
from strata.sources import snapshots, tables


def rows(spark, name, *values):
    """A stored table from dicts; other columns are null."""
    schema = schemas.STORED[name]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_repair_keeps_one_copy_when_the_lower_silver_row_hangs_on_the_removed_raw_row(spark, scratch):
    key = {"id_alliance": 1, "country_name": "Norland", "person_link": "/person.php?q=1"}
    stored = {
        "alliances": rows(spark, "alliances", {"id_alliance": 1, "alliance_name": "North"}),
        "raw_countries": rows(spark, "raw_countries", {"id": 9, "id_alliance": 1, "country_name": "Norland", "payload": "{}"}),
        "raw_persons": rows(spark, "raw_persons", {"id": 1, "payload": "{}", **key}, {"id": 2, "payload": "{}", **key}),
        "bronze_persons": rows(spark, "bronze_persons", {"id": 11, "raw_id": 2, **key}, {"id": 12, "raw_id": 1, **key}),
        "silver_persons": rows(spark, "silver_persons", {"id": 21, "bronze_id": 11, "raw_id": 2, **key}, {"id": 22, "bronze_id": 12, "raw_id": 1, **key}),
        "retry_persons": rows(spark, "retry_persons"),
    }
    after, _ = repair.repair(stored, lambda df, name: tables.materialize(spark, df, scratch, name))
    assert [r["id"] for r in after["silver_persons"].collect()] == [22]
    assert [r["id"] for r in after["bronze_persons"].collect()] == [12]


@pytest.mark.parametrize("html, text", [
    ("<p>a < b</p>", ["a < b"]), ("<p>abc<</p>", ["abc<"]), ("<p>x &amp; y</p>", ["x & y"]),
    ("<p>one<!-- c -->two</p>", ["one", "two"]), ("<p>a</p><![foo bar<b>c</b>", ["a", "<![foo bar", "c"]),
])
def test_text_nodes_stay_whole(html, text):
    assert parse_html(html, frozenset(["p", "b"]))[1] == text


def test_elements_after_a_broken_declaration_are_read_once():
    elements, _ = parse_html("<b>1</b><![foo bar><b>2</b>", frozenset(["b"]))
    assert len(elements) == 2


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_table(spark, scratch, "raw_persons").count()
    assert tables.read_table(spark, scratch, "cache_log").count() == 0


def test_only_real_lists_are_sections(spark):
    doc = '{"A": "[{\\"basic\\": {}}]", "B": [1, {"basic": {"name": "x"}}], "C": null}'
    df = spark.createDataFrame([(1, "persons", doc)], "snapshot_id long, entity string, doc string")
    assert [(r["section"], r["section_pos"], r["item_pos"]) for r in snapshots.read_sectioned_json(df).collect()] == [("B", 1, 1)]
    assert snapshots.read_sectioned_json(df, objects_only=False).count() == 2


def test_two_index_pages_round_trip_through_a_snapshot(spark):
    """Both pages list the section North; the second also has one that comes first on it."""
    entries = [(1, "North", 0, 0, "a"), (1, "North", 0, 1, "b"), (1, "South", 1, 0, "c"), (2, "East", 0, 0, "d"), (2, "North", 1, 0, "e")]
    df = spark.createDataFrame(entries, "index_fetch_id long, section string, section_pos int, item_pos int, name string").select(
        "*", F.struct("name", F.lit(None).cast("string").alias("link")).alias("basic"), F.lit(None).cast("string").alias("details"), F.lit("x").alias("error"))
    rows = snapshots.write_sectioned_json(normalize_country_envelopes(df))
    placed = [(r["section"], r["section_pos"], r["item_pos"]) for r in rows.orderBy("section_pos", "item_pos").collect()]
    assert placed == [("North", 0, 0), ("North", 0, 1), ("North", 0, 2), ("South", 1, 0), ("East", 2, 0)]
    docs = snapshots.snapshot_documents(rows).withColumn("snapshot_id", F.lit(1))
    back = snapshots.read_sectioned_json(docs).select("section", "section_pos", "item_pos", F.get_json_object("basic", "$.name").alias("name"))
    assert [tuple(r) for r in back.orderBy("section_pos", "item_pos").collect()] == [(*p, n) for p, n in zip(placed, "abecd")]
