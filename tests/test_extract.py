"""Extraction rules on small pages written for the tests (all names and values are made up)."""
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from strata.operators import extract, html

BASE = "https://histarchive.example"


def parsed(spark, *pages):
    rows = [(i + 1, url, body) for i, (url, body) in enumerate(pages)]
    df = spark.createDataFrame(rows, "fetch_id long, url string, html string")
    return html.parse_pages(df)


def test_element_texts_and_nesting(spark):
    els, texts = html.parse_html("<a>Jo <i>Doe</i></a><table><tr><td>x<td>y</tr></table><br><img src=q>")
    a = els[0]
    assert "".join(texts[a[2]:a[3]]) == "JoDoe"
    assert " ".join(texts[a[2]:a[3]]) == "Jo Doe"
    tags = [e[0] for e in els]
    assert tags == ["a", "table", "tr", "td", "td", "img"]
    # Nothing closes implicitly: the second td sits inside the first.
    assert els[3][4] == 4 and els[5][4] == 5


def test_script_text_and_stray_end_tags(spark):
    els, texts = html.parse_html('<b>T</b></td><script>var s = "</b>";</script><b>U &amp; V</b>')
    assert ["".join(texts[e[2]:e[3]]) for e in els] == ["T", "U & V"]


def test_section_links(spark):
    # Made-up page: the lists stand side by side in one row, titles differ in case, one link has an empty name first.
    page = (f"{BASE}/country/norland", """<div><table class="wide table_noborder"><tr><th>Index</th></tr>
      <tr><td><b>people</b><p><a href="/person.php?q=30"> </a><a href="/person.php?q=30">Ask, Una</a>, <a href="/person.php?q=8">Birk, Odd</a></p></td></tr></table>
      <p><a href="/person.php?q=77">Outside, Any List</a></p>
      <table class="table_noborder"><tr><td><b>Weapons</b></td></tr><tr><td>none named</td></tr>
      <tr><td><ul><li><a href="/weapon.php?q=5">Mortar K</a></li></ul></td></tr></table></div>""")
    out = extract.section_links(parsed(spark, page)).orderBy("entity", "item_pos").collect()
    assert [(r.entity, r.name, r.link) for r in out] == [
        ("person", "Ask, Una", "/person.php?q=30"), ("person", "Birk, Odd", "/person.php?q=8"), ("weapon", "Mortar K", "/weapon.php?q=5")]


def test_person_fields_come_from_the_inner_table_and_the_heading(spark):
    # Made-up page: the record is nested in a layout table, rows are out of order, the surname is only in the heading.
    page = """<h2 itemprop="name">Ask , Una Mai</h2><table><tr><td>menu</td><td><table>
      <tr><td>GENDER :</td><td>female</td><td>x</td></tr><tr><td>Unknown label</td><td>?</td></tr>
      <tr><td>Category</td><td>Pilot<br>Mechanic</td></tr><tr><td>Given Names</td><td>Una</td></tr></table></td></tr></table>
      <img class="small filephoto" data-original="pics/ask.png">"""
    r = extract.person_details(parsed(spark, (f"{BASE}/person.php?q=30", page)), BASE).first()
    assert (r.name, r.surname, r.country, r.born, r.died, r.category, r.gender) == ("Una", "Ask", "", None, None, "Pilot Mechanic", "female")
    assert (r.img, r.link) == (f"{BASE}/pics/ask.png", "/person.php?q=30")


def test_person_without_a_table_has_the_heading_alone(spark):
    r = extract.person_details(parsed(spark, (f"{BASE}/person.php?q=1", '<h1 itemprop="name">Birk</h1>')), BASE).first()
    assert (r.name, r.surname, r.img) == ("Birk", "", None)


def test_weapon_fields_in_any_order(spark):
    # Made-up page: few rows, the last of two equal labels counts, the photo stands before the table.
    page = """<img itemprop="image" data-src="/images/k.png"><table><tr><td>Weight</td><td>80 kg</td></tr>
      <tr><td>Range:</td><td>2 km</td></tr><tr><td>Type</td><td>Gun</td></tr><tr><td>type</td><td>Mortar</td></tr></table>
      <h2 itemprop="name">Mortar K</h2>"""
    r = extract.weapon_details(parsed(spark, (f"{BASE}/weapon.php?q=5", page)), BASE).first()
    assert (r.name, r.type, r.weight, r.range, r.caliber, r.country, r.img) == ("Mortar K", "Mortar", "80 kg", "2 km", None, "", f"{BASE}/images/k.png")


def test_weapon_conflict_rules(spark):
    page = """<table><tr><td>Ammunition Weight</td><td>a</td></tr><tr><td>Capacity</td><td> </td></tr>
    <tr><td>Ammunition Weight</td><td>b</td></tr><tr><td>Ceiling</td><td>c1</td></tr>
    <tr><td>Range</td><td>r2</td></tr><tr><td>Type</td><td>t</td></tr></table>"""
    r = extract.weapon_details(parsed(spark, (f"{BASE}/weapon.php?q=1", page)), BASE).first()
    assert (r.capacity, r.range, r.name, r.country) == ("b", "c1", "", "")


def test_person_last_row_wins_even_empty(spark):
    page = """<h1 itemprop="name">Doe, Jo</h1><table><tr><td>Born</td><td>x</td></tr>
    <tr><td>Born:</td><td></td></tr><tr><td>Gender</td><td>M</td></tr></table>"""
    r = extract.person_details(parsed(spark, (f"{BASE}/person.php?q=2", page)), BASE).first()
    assert r.born is None
    assert (r.name, r.surname) == ("Jo", "Doe")


def test_best_table_rules(spark):
    one_label = "<table><tr><td>Born</td><td>1</td></tr><tr><td>Zzz</td><td>2</td></tr></table>"
    two_tables = ("<table><tr><td>Born</td><td>1</td></tr><tr><td>Died</td><td>2</td></tr></table>"
                  "<table><tr><td>Gender</td><td>F</td></tr><tr><td>Category</td><td>C</td></tr></table>")
    df = parsed(spark, (f"{BASE}/person.php?q=1", one_label), (f"{BASE}/person.php?q=2", two_tables))
    got = {r.fetch_id: (r.table_pos, r.score) for r in extract.best_info_table(df).collect()}
    assert got[1] == (None, 1)
    assert got[2][0] == 0 and got[2][1] == 2


def test_image_rule_priority(spark):
    page = ('<img class="filephoto" src="/images/b.jpg"><img itemprop="image" data-src=" ">'
            '<img src="/images/person_c.jpg">')
    r = extract.person_details(parsed(spark, (f"{BASE}/person.php?q=3", page)), BASE).first()
    assert r.img is None
    page2 = '<img alt="File Photo" data-lazy-src="pics/a.png"><img src="/x.png">'
    r2 = extract.person_details(parsed(spark, (f"{BASE}/person.php?q=4", page2)), BASE).first()
    assert r2.img == f"{BASE}/pics/a.png"


def test_index_sections(spark):
    page = """<b>Note</b><p>x</p><b>North Pact</b><table><tr><td><a href="/country/a">A</a></td>
    <td>Plain Land</td><td><a href="/country/none"></a></td></tr></table>
    <b>South Pact</b><table><tr><td><a href="/country/b">B</a><a href="/country/b">B</a></td></tr></table>
    <b>North Pact</b><table><tr><td><a href="/country/c">C</a></td></tr></table>
    <b>Empty</b><table><tr><td> </td></tr></table><b>Last</b>"""
    rows = extract.index_sections(parsed(spark, (f"{BASE}/country/", page))).orderBy(
        "section_pos", "item_pos").collect()
    got = [(r.section, r.section_pos, r.item_pos, r.name, r.link) for r in rows]
    assert got == [
        ("Note", 0, 0, "A", "/country/a"), ("Note", 0, 1, "Plain Land", None),
        ("North Pact", 1, 0, "C", "/country/c"),
        ("South Pact", 2, 0, "B", "/country/b"),
    ]


def test_long_index_keeps_each_entry_once_in_order(spark):
    cells = "".join(f"<tr><td><a href='/country/{i % 20000}'>{i % 20000}:=</a></td></tr>" for i in range(40000))
    rows = extract.index_sections(parsed(spark, (f"{BASE}/country/", f"<b>Long</b><table>{cells}<tr><td>7:=</td></tr></table>")))
    assert rows.filter("name = concat(item_pos, ':=') and link = concat('/country/', item_pos)").count() == 20000
    assert [(r.item_pos, r.name) for r in rows.filter("link is null").collect()] == [(20000, "7:=")]


def test_section_links_take_the_first_name_of_the_first_titled_table(spark):
    page = """<table class="table_noborder"><tr><td>no title</td></tr></table><b>People</b>
    <table class="wide table_noborder"><tr><td><b> PEOPLE </b><a href="/p2">Two</a><a href="/p1">One</a><a href="/p2">Again</a><a href="">x</a><a>y</a><a href="/p3"></a></td></tr></table>
    <table class="table_noborder"><tr><td><b>People</b><a href="/p4">Four</a></td></tr></table>"""
    rows = extract.section_links(parsed(spark, (f"{BASE}/country/a", page))).orderBy("item_pos").collect()
    assert [(r.entity, r.item_pos, r.name, r.link) for r in rows] == [("person", 0, "Two", "/p2"), ("person", 1, "One", "/p1")]


def test_country_details(spark):
    page = """<h2 itemprop="name">Ostmark</h2><img src="/images/flags/ostmark.png">
    <table class="table_noborder"><tr><td>Full Name</td><td>&nbsp;</td><td>12 Kingdom of Ostmark</td></tr>
    <tr><td>Alliance</td><td></td><td>North Pact</td></tr>
    <tr><td>Military Deaths in the War</td><td></td><td>1,000</td></tr>
    <tr><td>Civilian Deaths from Holocaust</td><td></td><td>5</td></tr>
    <tr><td>Civilian Deaths</td><td></td><td>2,000</td></tr>
    <tr><td>Population</td><td></td><td>1.5 million</td></tr></table>"""
    r = extract.country_details(parsed(spark, (f"{BASE}/country/ostmark", page)), BASE).first()
    assert (r.name, r.full_name, r.alliance, r.military_deaths, r.civilian_deaths, r.civilian_holocaust_deaths,
            r.total_deaths, r.population) == ("Ostmark", "Kingdom of Ostmark", "North Pact", 1000, 2000, 5, 3000, 15)
    assert r.flag == f"{BASE}/images/flags/ostmark.png" and r.link == "/country/ostmark"


def test_a_large_batch_of_pages_is_handed_on_in_small_ones():
    page = "<table><tr><td>Type</td><td><a href='/x'>Gun</a></td></tr></table>" + "text " * 2000
    pages = [page, None, "<b>last</b>", ""] * 200
    columns = {"fetch_id": pa.array(range(800)), "url": pa.array([f"u{i}" for i in range(800)]), "html": pa.array(pages)}
    parts = list(html._parse_batches([pa.RecordBatch.from_pydict(columns)], frozenset(html.DEFAULT_TAGS), "fetch_id", ("url",)))
    assert max(sum(len(pages[i] or "") for i in part["fetch_id"].to_pylist()) for part in parts) <= html.BATCH_CHARS + len(page)
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [(r["fetch_id"], r["url"]) for r in rows] == [(i, f"u{i}") for i in range(800)]
    assert [[e["tag"] for e in r["elements"]] for r in rows] == [["table", "tr", "td", "td", "a"], [], ["b"], []] * 200
    assert all(r["elements"][4]["attrs"] == [("href", "/x")] and r["elements"][1]["end_pos"] == 4 for r in rows[::4])


def test_elements_of_a_long_page_stay_in_one_row():
    n = html.PACKED_ELEMENTS + 10
    batch = pa.RecordBatch.from_pydict({"fetch_id": [1, 2], "html": ["<b>x</b>", "<table>" + "<a href=q>y</a>" * n + "</table><b>z</b>"]})
    (part,) = html._parse_batches([batch], frozenset(html.DEFAULT_TAGS), "fetch_id", ())
    first, second = part["elements"].to_pylist()
    assert [e["text_tight"] for e in first] == ["x"]
    assert [e["pos"] for e in second] == list(range(n + 2)) and {e["next_b"] for e in second[:-1]} == {n + 1}
    assert (second[0]["end_pos"], second[0]["text_tight"], second[n]["attrs"]) == (n, "y" * n, [("href", "q")])


def test_a_long_page_takes_little_memory_beside_its_own_text():
    page = "<table><tr><td><table><tr><td>" + "".join(f"<a href='/person.php?q={i}'>Name {i}</a>" for i in range(50_000)) + "</td></tr></table></td></tr></table>"
    batch = pa.RecordBatch.from_pydict({"fetch_id": [1], "html": [page]})
    tracemalloc.start()
    (part,) = html._parse_batches([batch], frozenset(html.DEFAULT_TAGS), "fetch_id", ())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(part["elements"][0]) == 50_006
    assert peak < 8 * len(page)
