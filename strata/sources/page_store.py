"""The page store: the current page per store key, and how a crawl batch refreshes it.

Store keys are the country slug for country pages and the full URL for every
other page. The archive (``site_pages``) keeps every fetch; the store view
keeps the latest fetch per key. Every reduction here is a single keyed
aggregation (``max_by`` with map-side partial aggregation), so the HTML column
crosses the shuffle once and a hot key cannot pile up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata import schemas
from strata.functions import links
from strata.operators import extract, html
from strata.sources import tables

DEFAULT_CUTOFF = dt.datetime(2026, 7, 1)
STORE_COLUMNS = ("page_key", "fetch_id", "url", "html", "fetched_at")


def read_site_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl archive with its explicit schema."""
    return tables.read_table(spark, folder, "site_pages", schemas.SITE_PAGES)


def read_html_directory(spark: SparkSession, path: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """A folder of ``<slug>.html`` files as pages; the key is the file name without extension."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(path)
    key = F.regexp_extract(F.col("path"), r"([^/]+)\.html$", 1)
    return files.select(
        key.alias("page_key"),
        F.lit(None).cast("long").alias("fetch_id"),
        F.concat(F.lit(base + "/country/"), key).alias("url"),
        F.decode(F.col("content"), "UTF-8").alias("html"),
        F.col("modificationTime").alias("fetched_at"),
    )


def page_store_scan(pages: DataFrame) -> DataFrame:
    """One row per page_key: latest fetched_at, then highest fetch_id; null html as ''."""
    latest = pages.groupBy("page_key").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in ("fetch_id", "url", "html", "fetched_at")]),
            F.struct("fetched_at", "fetch_id"),
        ).alias("row")
    )
    return latest.select(
        "page_key", "row.fetch_id", "row.url", F.coalesce("row.html", F.lit("")).alias("html"), "row.fetched_at"
    )


def current_keys(pages: DataFrame) -> DataFrame:
    """(page_key, fetch_id, url) of the rows that :func:`page_store_scan` keeps, found without reading any HTML."""
    latest = pages.groupBy("page_key").agg(
        F.max_by(F.struct("fetch_id", "url"), F.struct("fetched_at", "fetch_id")).alias("row"))
    return latest.select("page_key", "row.fetch_id", "row.url")


def current_pages(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """:func:`page_store_scan` rows of some :func:`current_keys`; the HTML of other and older pages is dropped early."""
    wanted = keys.select(F.col("page_key").alias("_k"), F.col("fetch_id").alias("_f"))
    own = F.col("page_key").eqNullSafe(F.col("_k")) & F.col("fetch_id").eqNullSafe(F.col("_f"))
    return page_store_scan(pages.join(wanted, own, "left_semi"))


def split_at(pages: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(store, batch): fetches before the cutoff and at or after it."""
    ts = F.lit(cutoff).cast("timestamp")
    return pages.filter(F.col("fetched_at") < ts), pages.filter(F.col("fetched_at") >= ts)


def is_index_url(url) -> F.Column:
    return links.url_path(url) == "/country/"


def page_store_upsert(store: DataFrame, batch: DataFrame, force: bool = False,
                      always_from_batch=None) -> DataFrame:
    """Merge a batch into the store; the store wins unless forced.

    ``always_from_batch`` is an optional predicate on the row (e.g. index pages)
    whose batch rows win even without force. Both sides are reduced as in
    :func:`page_store_scan`; the merge is one union and one keyed aggregation.
    """
    s = page_store_scan(store).withColumn("source", F.lit("cached"))
    b = page_store_scan(batch).withColumn("source", F.lit("fetched"))
    batch_wins = F.lit(bool(force))
    if always_from_batch is not None:
        batch_wins = batch_wins | always_from_batch
    b = b.withColumn("prio", F.when(batch_wins, F.lit(2)).otherwise(F.lit(0)))
    s = s.withColumn("prio", F.lit(1))
    merged = s.unionByName(b).groupBy("page_key").agg(
        F.max_by(F.struct("fetch_id", "url", "html", "fetched_at", "source"), "prio").alias("row")
    )
    return merged.select("page_key", "row.fetch_id", "row.url", "row.html", "row.fetched_at", "row.source")


def refresh_page_store(pages: DataFrame, cutoff=DEFAULT_CUTOFF, force: bool = False) -> DataFrame:
    """The refreshed store (with a 'cached'/'fetched' source column); the index always comes from the batch."""
    store, batch = split_at(pages, cutoff)
    return page_store_upsert(store, batch, force, always_from_batch=is_index_url(F.col("url")))


def current_index_sections(pages: DataFrame) -> DataFrame:
    """index_sections of the current index pages of an archive or store."""
    index_keys = current_keys(pages).filter(is_index_url(F.col("url")))
    return extract.index_sections(html.parse_pages(current_pages(pages.filter(is_index_url(F.col("url"))), index_keys)))


def fetch_plan(store: DataFrame, sections: DataFrame, base: str = links.DEFAULT_BASE, force: bool = False) -> DataFrame:
    """URLs still to fetch: every current index page, and linked countries without a stored page.

    ``store`` needs only the columns of :func:`current_keys`; ``sections`` are those of its index pages.
    """
    index_rows = store.filter(is_index_url(F.col("url"))).select(
        F.col("url").alias("page_key"), "url", F.lit("index").alias("reason")
    )
    linked = sections.filter(F.coalesce(F.length(F.regexp_replace("link", r"(?U)^\s+|\s+$", "")), F.lit(0)) > 0)
    linked = linked.select(
        links.link_slug(F.col("link")).alias("slug"),
        links.country_url(F.col("link"), base).alias("url"),
        F.struct("section_pos", "item_pos", "fetch_id").alias("ord"),
    )
    per_slug = linked.groupBy("slug").agg(F.min_by("url", "ord").alias("url"))
    if not force:
        keys = store.select(F.col("page_key").alias("slug"))
        per_slug = per_slug.join(keys, "slug", "left_anti").withColumn("reason", F.lit("missing"))
    else:
        per_slug = per_slug.withColumn("reason", F.lit("forced"))
    return index_rows.unionByName(per_slug.select(F.col("slug").alias("page_key"), "url", "reason"))


def cache_walk(store: DataFrame, batch: DataFrame, sections: DataFrame, force: bool = False) -> DataFrame:
    """Status of every linked index entry in index order: 'cached', 'fetched' or 'error'."""
    linked = sections.filter(F.coalesce(F.length(F.regexp_replace("link", r"(?U)^\s+|\s+$", "")), F.lit(0)) > 0)
    occ = linked.select(links.link_slug(F.col("link")).alias("slug"), "fetch_id", "section_pos", "item_pos")
    stored = store.select(F.col("page_key").alias("slug")).distinct().withColumn("in_store", F.lit(True))
    fetched = batch.select(F.col("page_key").alias("slug")).distinct().withColumn("in_batch", F.lit(True))
    occ = occ.join(stored, "slug", "left").join(fetched, "slug", "left")
    in_store = F.coalesce("in_store", F.lit(False))
    in_batch = F.coalesce("in_batch", F.lit(False))
    own = F.when(in_batch, F.lit("fetched")).otherwise(F.lit("error"))
    if force:
        status = own
    else:
        first = F.row_number().over(Window.partitionBy("slug").orderBy("fetch_id", "section_pos", "item_pos")) == 1
        first_status = F.when(in_store, F.lit("cached")).otherwise(own)
        status = F.when(first, first_status).when(in_store | in_batch, F.lit("cached")).otherwise(F.lit("error"))
    return occ.select("slug", "fetch_id", "section_pos", "item_pos", status.alias("status"))


def refresh_walk(pages: DataFrame, cutoff=DEFAULT_CUTOFF, force: bool = False) -> DataFrame:
    """:func:`cache_walk` of refreshing the store before ``cutoff`` with what was fetched since."""
    store, batch = split_at(pages, cutoff)
    return cache_walk(store.select("page_key"), batch.select("page_key"), current_index_sections(store), force)


def cache_report(walk: DataFrame) -> DataFrame:
    """One row: total, cached, fetched, errors and the fetched slugs in index order."""
    return walk.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "cached").alias("cached"),
        F.count_if(F.col("status") == "fetched").alias("fetched"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.array_sort(
            F.collect_list(F.when(F.col("status") == "fetched", F.struct("fetch_id", "section_pos", "item_pos", "slug")))
        ).alias("keys"),
    ).select(
        "total", "cached", "fetched", "errors",
        F.coalesce(F.transform("keys", lambda k: k["slug"]), F.array().cast("array<string>")).alias("fetched_keys"),
    )


def cache_log_row(report: DataFrame, log_id, at) -> DataFrame:
    """The cache-log row of one refresh."""
    return report.select(
        F.lit(log_id).cast("long").alias("id"), F.lit(at).cast("timestamp").alias("data"),
        "total", "cached", "fetched", "errors",
    )
