"""Record extraction from parsed pages, entirely with array expressions.

Input is the output of :func:`strata.operators.html.parse_pages`: one row per
page with its pre-ordered ``elements`` array. Every rule here runs inside that
row (``filter`` / ``transform`` / ``slice`` / ``aggregate``), so extraction is
map-only and scales with the number of pages, never with cross-page joins.
Descendants of an element ``x`` are ``slice(elements, x.pos + 2, x.end_pos - x.pos)``.

Page kinds are told apart by URL path: the index (``/country/``, any query),
country pages (``/country/<slug>``), person pages (``/person.php``) and weapon
pages (``/weapon.php``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import presets
from strata.functions import links, text

def _E() -> Column:
    return F.col("elements")


ENTRY_ARRAY = "array<struct<name:string,link:string>>"


# ---------------------------------------------------------------- helpers

def page_kind(url) -> Column:
    """'index', 'country', 'person', 'weapon' or 'other' from the URL path."""
    path = links.url_path(url)
    return (
        F.when(path == "/country/", F.lit("index"))
        .when(path.startswith("/country/"), F.lit("country"))
        .when(path == "/person.php", F.lit("person"))
        .when(path == "/weapon.php", F.lit("weapon"))
        .otherwise(F.lit("other"))
    )


def with_kind(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("kind", page_kind(F.col("url")))


def inside(els: Column, x: Column) -> Column:
    """Descendant elements of ``x`` (a contiguous run in pre-order)."""
    return F.slice(els, x["pos"] + 2, x["end_pos"] - x["pos"])


def tagged(arr: Column, *tags: str) -> Column:
    if len(tags) == 1:
        return F.filter(arr, lambda e: e["tag"] == tags[0])
    return F.filter(arr, lambda e: e["tag"].isin(*tags))


def attr(e: Column, name: str) -> Column:
    return e["attrs"][name]


def runs_of(ordered: Column, key: str) -> tuple[Column, Column]:
    """First and last element of each run of equal, non-null ``key`` values in an array of structs sorted by it."""
    none = F.array(F.get(ordered, F.size(ordered)))
    changes = lambda x, other: F.when(x[key].isNotNull() & ~x[key].eqNullSafe(other[key]), x)
    firsts = F.zip_with(ordered, F.concat(none, ordered), changes)
    lasts = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), changes)
    return F.array_compact(firsts), F.array_compact(lasts)


def has_class(e: Column, token: str) -> Column:
    return F.array_contains(F.split(F.coalesce(attr(e, "class"), F.lit("")), r"\s+"), token)


# ---------------------------------------------------------------- index pages

def _cell_entries(els: Column, cell: Column) -> Column:
    inner = inside(els, cell)
    anchors = tagged(inner, "a")
    named = F.filter(anchors, lambda a: a["text_tight"] != "")
    from_anchors = F.transform(
        named, lambda a: F.struct(a["text_tight"].alias("name"), attr(a, "href").alias("link"))
    )
    plain = F.when(
        cell["text_spaced"] != "",
        F.array(F.struct(cell["text_spaced"].alias("name"), F.lit(None).cast("string").alias("link"))),
    ).otherwise(F.array().cast(ENTRY_ARRAY))
    return F.when(F.size(anchors) > 0, from_anchors).otherwise(plain)


def _table_entries(els: Column, table: Column) -> Column:
    rows = tagged(inside(els, table), "tr")
    per_row = F.transform(
        rows, lambda tr: F.flatten(F.transform(tagged(inside(els, tr), "td", "th"), lambda c: _cell_entries(els, c)))
    )
    return _decoded(F.array_distinct(_encoded(F.flatten(per_row))))


def _encoded(entries: Column) -> Column:
    """Entries as single strings, which Spark tells apart by hashing; structs are compared each with each."""
    return F.transform(entries, lambda e: F.concat(F.length(e["name"]).cast("string"), F.lit(":"), e["name"], F.coalesce(F.concat(F.lit("="), e["link"]), F.lit(""))))


def _decoded(entries: Column) -> Column:
    def entry(e: Column) -> Column:
        size = F.substring_index(e, ":", 1)
        start = F.length(size) + 2
        end = start + size.cast("int")
        return F.struct(F.substring(e, start, size.cast("int")).alias("name"),
                        F.when(F.length(e) >= end, F.substring(e, end + 1, F.length(e))).alias("link"))
    return F.transform(entries, entry)


def index_sections(parsed: DataFrame) -> DataFrame:
    """Ordered alliance sections of an index page: one row per entry.

    Each ``b`` titles the first table starting after it; a title seen again
    takes its later non-empty list and keeps its first kept position.
    Output: fetch_id, section, section_pos, item_pos, name, link.
    """
    titled = with_kind(parsed).filter(F.col("kind") == "index").select(
        "fetch_id",
        F.transform(
            tagged(_E(), "b"),
            lambda b: F.struct(
                b["pos"].alias("bpos"),
                b["text_tight"].alias("title"),
                F.get(_E(), b["next_table"]).alias("tbl"),
            ),
        ).alias("titles"),
        _E(),
    )
    entries = F.transform(
        F.filter("titles", lambda s: s["tbl"].isNotNull()),
        lambda s: F.struct(s["title"].alias("title"), s["bpos"].alias("bpos"), _table_entries(_E(), s["tbl"]).alias("entries")))
    by_title = titled.select("fetch_id", entries.alias("kept")).select(
        "fetch_id", F.array_sort(F.filter("kept", lambda s: F.size(s["entries"]) > 0)).alias("kept"))
    # Both lists are in the order of titles: where each title comes first, and its last entries.
    firsts, lasts = runs_of(F.col("kept"), "title")
    merged = by_title.select("fetch_id", F.array_sort(F.zip_with(firsts, lasts, lambda first, last: F.struct(
        first["bpos"].alias("bpos"), first["title"].alias("section"), last["entries"].alias("entries")))).alias("found"))
    merged = merged.select("fetch_id", F.transform("found", lambda s, i: F.struct(
        i.alias("section_pos"), s["section"].alias("section"), s["entries"].alias("entries"))).alias("sections"))
    sections = merged.select("fetch_id", F.inline("sections"))
    return sections.select(
        "fetch_id", "section", F.col("section_pos").cast("int").alias("section_pos"),
        F.posexplode("entries").alias("item_pos", "entry"),
    ).select("fetch_id", "section", "section_pos", F.col("item_pos").cast("int"), "entry.name", "entry.link")


# ---------------------------------------------------------------- country pages

def _section_anchors(els: Column, title: str) -> Column:
    """(link, pos, name) of the links in the first table titled ``title``."""
    def titled(t: Column) -> Column:
        b = F.get(els, t["next_b"])
        return (t["tag"] == "table") & has_class(t, "table_noborder") & (b["pos"] <= t["end_pos"]) & (F.lower(text.strip(b["text_tight"])) == title)

    anchors = F.filter(
        inside(els, F.get(F.filter(els, titled), 0)),
        lambda a: (a["tag"] == "a") & (a["text_tight"] != "") & (F.coalesce(attr(a, "href"), F.lit("")) != ""),
    )
    return F.transform(anchors, lambda a: F.struct(attr(a, "href").alias("link"), a["pos"].alias("pos"), a["text_tight"].alias("name")))


def section_links(parsed: DataFrame, entities=("person", "weapon")) -> DataFrame:
    """Person and weapon links of country pages, first name per link.

    Output: fetch_id, entity, item_pos, name, link.
    """
    per_entity = F.array(*[
        F.struct(F.lit(e).alias("entity"), F.array_sort(_section_anchors(_E(), presets.PRESETS[e].list_title)).alias("anchors"))
        for e in entities
    ])
    found = with_kind(parsed).filter(F.col("kind") == "country").select("fetch_id", F.inline(per_entity))
    firsts, _ = runs_of(F.col("anchors"), "link")
    in_order = F.array_sort(F.transform(firsts, lambda a: F.struct(a["pos"].alias("at"), a["name"].alias("name"), a["link"].alias("link"))))
    return (
        found.select("fetch_id", "entity", F.posexplode(in_order))
        .select("fetch_id", "entity", F.col("pos").cast("int").alias("item_pos"), "col.name", "col.link")
    )


# ---------------------------------------------------------------- info tables

def _row_cells(els: Column, within: Column | None = None) -> Column:
    """(pos, tds) of every tr in ``within`` (default: the page); cells index the full page array."""
    rows_from = els if within is None else within
    return F.transform(
        tagged(rows_from, "tr"),
        lambda tr: F.struct(tr["pos"].alias("pos"), tagged(inside(els, tr), "td").alias("tds")),
    )


def best_table_col(els: Column, labels: Column) -> Column:
    """The table holding most label rows (earliest on a tie), as struct(pos, score)."""
    rows = F.transform(
        _row_cells(els),
        lambda r: F.struct(
            r["pos"].alias("pos"),
            ((F.size(r["tds"]) >= 2)
             & F.array_contains(labels, text.normalize_label(F.get(r["tds"], 0)["text_spaced"]))).alias("ok"),
        ),
    )
    good = F.filter(rows, lambda r: r["ok"])
    scored = F.transform(
        tagged(els, "table"),
        lambda t: F.struct(
            t["pos"].alias("pos"),
            F.size(F.filter(good, lambda r: (r["pos"] > t["pos"]) & (r["pos"] <= t["end_pos"]))).alias("score"),
        ),
    )
    # (pos, score) of the best table, score -1 without tables; see table_pos_of / score_of.
    return F.aggregate(
        scored,
        F.struct(F.lit(None).cast("int").alias("pos"), F.lit(-1).alias("score")),
        lambda acc, s: F.when(s["score"] > acc["score"], s).otherwise(acc),
    )


def table_pos_of(best: Column) -> Column:
    """The best table's pos, null when its score is below 2."""
    return F.when(best["score"] >= 2, best["pos"])


def score_of(best: Column) -> Column:
    return F.greatest(best["score"], F.lit(0))


def label_set(kind: Column) -> Column:
    return (
        F.when(kind == "person", F.array(*[F.lit(x) for x in presets.PERSON.labels]))
        .when(kind == "weapon", F.array(*[F.lit(x) for x in presets.WEAPON.labels]))
        .otherwise(F.array().cast("array<string>"))
    )


def pairs_col(els: Column, kind: Column, table_pos: Column) -> Column:
    """Ordered (row_pos, label, value) rows of a page's information table(s)."""
    best = F.get(els, table_pos)
    detail_rows = F.filter(_row_cells(els, inside(els, best)), lambda r: F.size(r["tds"]) >= 2)
    detail = F.transform(
        detail_rows,
        lambda r: F.struct(
            r["pos"].alias("row_pos"),
            F.get(r["tds"], 0)["text_spaced"].alias("label"),
            text.empty_to_null(F.get(r["tds"], 1)["text_spaced"]).alias("value"),
        ),
    )
    noborder = F.filter(els, lambda t: (t["tag"] == "table") & has_class(t, "table_noborder"))
    country_rows = F.filter(
        _row_cells(els),
        lambda r: (F.size(r["tds"]) >= 3)
        & F.exists(noborder, lambda t: (t["pos"] < r["pos"]) & (r["pos"] <= t["end_pos"])),
    )
    country = F.transform(
        country_rows,
        lambda r: F.struct(
            r["pos"].alias("row_pos"),
            F.get(r["tds"], 0)["text_spaced"].alias("label"),
            F.get(r["tds"], 2)["text_spaced"].alias("value"),
        ),
    )
    return F.when(kind == "country", country).when(table_pos.isNotNull(), F.coalesce(detail, F.array())).otherwise(
        F.array().cast("array<struct<row_pos:int,label:string,value:string>>")
    )


def with_pairs(parsed: DataFrame) -> DataFrame:
    """Adds kind, best (table_pos, score) and the information pairs."""
    df = with_kind(parsed)
    df = df.withColumn("best", best_table_col(_E(), label_set(F.col("kind"))))
    return df.withColumn("pairs", pairs_col(_E(), F.col("kind"), table_pos_of(F.col("best"))))


def best_info_table(parsed: DataFrame) -> DataFrame:
    """Output: fetch_id, entity, table_pos, score for person and weapon pages."""
    df = with_kind(parsed).filter(F.col("kind").isin("person", "weapon"))
    df = df.withColumn("best", best_table_col(_E(), label_set(F.col("kind"))))
    return df.select("fetch_id", F.col("kind").alias("entity"), table_pos_of(F.col("best")).alias("table_pos"),
                     score_of(F.col("best")).alias("score"))


def info_table_pairs(parsed: DataFrame) -> DataFrame:
    """Output: fetch_id, entity, row_pos, label, value."""
    df = with_pairs(parsed).filter(F.col("kind").isin("country", "person", "weapon"))
    return df.select("fetch_id", F.col("kind").alias("entity"), F.inline("pairs"))


# ---------------------------------------------------------------- headings and images

def heading_col(els: Column, kind: Column) -> Column:
    def itemprop_name(tags):
        return F.get(F.filter(els, lambda e: e["tag"].isin(*tags) & (attr(e, "itemprop") == "name")), 0)

    country = F.coalesce(itemprop_name(["h2"])["text_tight"], F.lit("Unknown"))
    person = text.empty_to_null(itemprop_name(["h1", "h2"])["text_spaced"])
    weapon_el = F.coalesce(itemprop_name(["h1", "h2"]), F.get(tagged(els, "h1", "h2"), 0))
    weapon = F.coalesce(weapon_el["text_spaced"], F.lit(""))
    return F.when(kind == "country", country).when(kind == "person", person).when(kind == "weapon", weapon)


def _image_rank(kind: Column, img: Column) -> Column:
    itemprop = attr(img, "itemprop") == "image"
    photo = has_class(img, "filephoto")
    src = F.coalesce(attr(img, "src"), F.lit(""))
    person = (
        F.when(itemprop & photo, 1).when(itemprop, 2).when(photo, 3)
        .when(src.contains("/images/person_"), 4)
        .when(F.lower(F.coalesce(attr(img, "alt"), F.lit(""))).contains("file photo"), 5)
    )
    weapon = F.when(itemprop, 1).when(photo, 2).when(src.contains("/images/") & F.lower(src).contains("weapon"), 3)
    country = F.when(src.contains("/images/flags/"), 1)
    return F.when(kind == "person", person).when(kind == "weapon", weapon).when(kind == "country", country)


def image_col(els: Column, kind: Column, base: str = links.DEFAULT_BASE) -> Column:
    """The page's portrait, weapon photo or flag as an absolute URL (null when none).

    Each candidate's URL is built inside the per-image lambda, so the chosen
    one is a single ``array_min`` over (rank, pos, url).
    """
    def url_of(i: Column) -> Column:
        source = F.coalesce(*[text.blank_to_null(attr(i, a)) for a in presets.IMAGE_SOURCE_ATTRS])
        return F.when(kind == "country", F.concat(F.lit(base), attr(i, "src"))).otherwise(
            links.resolve_url(source, base))

    ranked = F.filter(
        F.transform(
            tagged(els, "img"),
            lambda i: F.struct(_image_rank(kind, i).alias("rank"), i["pos"].alias("pos"), url_of(i).alias("url")),
        ),
        lambda c: c["rank"].isNotNull(),
    )
    return F.array_min(ranked)["url"]


def page_heading(parsed: DataFrame) -> DataFrame:
    df = with_kind(parsed).filter(F.col("kind").isin("country", "person", "weapon"))
    return df.select("fetch_id", F.col("kind").alias("entity"), heading_col(_E(), F.col("kind")).alias("heading"))


def pick_image(parsed: DataFrame, base: str = links.DEFAULT_BASE) -> DataFrame:
    df = with_kind(parsed).filter(F.col("kind").isin("country", "person", "weapon"))
    return df.select("fetch_id", F.col("kind").alias("entity"), image_col(_E(), F.col("kind"), base).alias("image"))


# ---------------------------------------------------------------- pivot

def _lab_in(labels):
    return lambda p: p["lab"].isin(*labels)


def _field_is(field):
    return lambda p: p["field"] == field


def _last(arr: Column, pred) -> Column:
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def _first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


def person_fields(pairs: Column) -> Column:
    n = F.transform(pairs, lambda p: F.struct(p["row_pos"].alias("row_pos"),
                                              text.normalize_label(p["label"]).alias("lab"),
                                              p["value"].alias("value")))
    kv = []
    for field, synonyms in presets.PERSON.fields:
        kv += [F.lit(field), _last(n, _lab_in(synonyms))["value"]]
    return F.create_map(*kv)


def weapon_fields(pairs: Column) -> Column:
    n = F.transform(pairs, lambda p: F.struct(p["row_pos"].alias("row_pos"),
                                              text.normalize_label(p["label"]).alias("lab"),
                                              p["value"].alias("value")))
    kv = []
    for field, synonyms in presets.WEAPON.fields:
        kv += [F.lit(field), _last(n, _lab_in(synonyms))["value"]]
    rng = _first(n, lambda p: p["lab"].isin(*presets.WEAPON_RANGE_LABELS) & p["value"].isNotNull())["value"]
    cap = _last(n, lambda p: p["lab"] == presets.WEAPON_CAPACITY_LABEL)
    ammo_any = _first(n, lambda p: (p["lab"] == presets.WEAPON_CAPACITY_FALLBACK) & p["value"].isNotNull())
    ammo_after = _first(
        n,
        lambda p: (p["lab"] == presets.WEAPON_CAPACITY_FALLBACK) & p["value"].isNotNull()
        & (p["row_pos"] > cap["row_pos"]),
    )
    capacity = F.when(cap.isNull(), ammo_any["value"]).when(cap["value"].isNotNull(), cap["value"]).otherwise(
        ammo_after["value"]
    )
    kv += [F.lit("range"), rng, F.lit("capacity"), capacity]
    return F.create_map(*kv)


def country_field_of(label: Column) -> Column:
    lab = text.normalize_country_label(label)
    out = None
    for field, needles in presets.COUNTRY_RULES:
        cond = None
        for needle in needles:
            c = lab.contains(needle)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, F.lit(field)) if out is None else out.when(cond, F.lit(field))
    return out


def country_fields(pairs: Column) -> Column:
    n = F.transform(pairs, lambda p: F.struct(country_field_of(p["label"]).alias("field"), p["value"].alias("value")))
    kv = []
    for field, _ in presets.COUNTRY_RULES:
        kv += [F.lit(field), _last(n, _field_is(field))["value"]]
    return F.create_map(*kv)


def fields_col(kind: Column, pairs: Column) -> Column:
    return (
        F.when(kind == "person", person_fields(pairs))
        .when(kind == "weapon", weapon_fields(pairs))
        .when(kind == "country", country_fields(pairs))
    )


def pivot_fields(parsed: DataFrame) -> DataFrame:
    df = with_pairs(parsed).filter(F.col("kind").isin("country", "person", "weapon"))
    return df.select("fetch_id", F.col("kind").alias("entity"), fields_col(F.col("kind"), F.col("pairs")).alias("fields"))


# ---------------------------------------------------------------- records

def _with_record_parts(parsed: DataFrame, kind: str, base: str) -> DataFrame:
    df = with_kind(parsed).filter(F.col("kind") == kind)
    df = df.withColumn("best", best_table_col(_E(), label_set(F.col("kind"))))
    df = df.withColumn("pairs", pairs_col(_E(), F.col("kind"), table_pos_of(F.col("best"))))
    return df.select(
        "*",
        fields_col(F.col("kind"), F.col("pairs")).alias("fields"),
        heading_col(_E(), F.col("kind")).alias("heading"),
        image_col(_E(), F.col("kind"), base).alias("image"),
    )


def country_details(parsed: DataFrame, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Country record per country page (fetch_id, link, name, full_name, ..., flag)."""
    df = _with_record_parts(parsed, "country", base)
    f = F.col("fields")
    mil = text.parse_digits(f["military_deaths"])
    civ = text.parse_digits(f["civilian_deaths"])
    full = text.clean_full_name(f["full_name"])
    return df.select(
        "fetch_id",
        links.url_path(F.col("url")).alias("link"),
        F.col("heading").alias("name"),
        F.coalesce(full, F.col("heading")).alias("full_name"),
        f["alliance"].alias("alliance"),
        mil.alias("military_deaths"),
        civ.alias("civilian_deaths"),
        text.parse_digits(f["civilian_holocaust_deaths"]).alias("civilian_holocaust_deaths"),
        text.total_deaths(text.parse_digits(f["total_deaths"]), mil, civ).alias("total_deaths"),
        text.parse_digits(f["population"]).alias("population"),
        f["entry_date"].alias("entry_date"),
        F.col("image").alias("flag"),
    )


def person_details(parsed: DataFrame, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Person record per person page; missing name parts come from the heading."""
    df = _with_record_parts(parsed, "person", base)
    f, h = F.col("fields"), F.col("heading")
    given, surname = f["name"], f["surname"]
    need = h.isNotNull() & (given.isNull() | surname.isNull())
    comma = h.contains(",")
    parts = F.split(h, ",", 2)
    h_sur = text.blank_to_null(F.get(parts, 0))
    h_given = text.blank_to_null(F.get(parts, 1))
    given2 = F.when(need & given.isNull(), F.when(comma, h_given).otherwise(h)).otherwise(given)
    given2 = F.coalesce(given, given2)
    surname2 = F.when(need & surname.isNull() & comma, h_sur).otherwise(surname)
    return df.select(
        "fetch_id",
        links.url_path_and_query(F.col("url")).alias("link"),
        F.coalesce(given2, F.lit("")).alias("name"),
        F.coalesce(surname2, F.lit("")).alias("surname"),
        F.coalesce(f["country"], F.lit("")).alias("country"),
        f["born"].alias("born"),
        f["died"].alias("died"),
        f["category"].alias("category"),
        f["gender"].alias("gender"),
        F.col("image").alias("img"),
    )


def weapon_details(parsed: DataFrame, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Weapon record per weapon page; values are cell texts as extracted."""
    df = _with_record_parts(parsed, "weapon", base)
    f = F.col("fields")
    return df.select(
        "fetch_id",
        links.url_path_and_query(F.col("url")).alias("link"),
        F.col("heading").alias("name"),
        F.coalesce(f["country"], F.lit("")).alias("country"),
        *[f[k].alias(k) for k in ("type", "caliber", "capacity", "length", "barrel_length", "weight", "range",
                                  "muzzle_velocity")],
        F.col("image").alias("img"),
    )
