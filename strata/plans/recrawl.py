"""A later crawl batch applied to a warehouse.

Loading never changes a clean row that exists: the first write wins. Here the pages of a newer crawl do change them. Rows
whose page is in the batch take its values, and queued countries and persons whose page has arrived are drained.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import presets
from strata.functions import links, text
from strata.operators import envelopes, layers, retry
from strata.plans import jobs
from strata.plans.crawl import Crawl
from strata.plans.load import Layout
from strata.sources import page_store, tables


def _page_key(entity: str, link: Column, base: str) -> Column:
    """Store key of the page that a link of a country, person or weapon leads to; null without a link."""
    key = links.link_slug(link) if entity == "country" else links.detail_url(link, base)
    return F.when(text.blank_to_null(link).isNotNull(), key)


def changed_rows(ctx: jobs.JobContext, crawl: Crawl, entity: str) -> DataFrame:
    """(id, old, new): page fields of stored clean rows that their page in ``crawl`` gives other values for.

    A page without a value for a field, or with 'Unknown', leaves the stored one.
    """
    lay, fields = Layout.of(entity), layers.PAGE_FIELDS[entity]
    stored = ctx.wh.read(lay.silver).withColumn("page_key", _page_key(entity, text.strip(F.col(lay.link_col)), ctx.base))
    pages = crawl.store_keys.select("page_key", "fetch_id")
    old = F.struct(*fields).alias("old")
    if entity == "country":
        rows = stored.select("id", "page_key", "id_alliance", F.struct(F.col("country_name").alias("name"), "link").alias("basic"), old)
        details = envelopes.country_page_details(crawl.country_records)
    else:
        names = ctx.wh.read(lay.raw).select(F.col("id").alias("raw_id"), F.col(lay.name_col).alias("item_name"))
        rows = stored.select("id", "raw_id", "page_key", "country_id", "id_alliance", "country_name", "country_link",
                             F.col(lay.link_col).alias("item_link"), old).join(names, "raw_id", "left")
        details = envelopes.details_map(crawl.records_of(entity, stored), presets.PRESETS[entity]).withColumnRenamed("record", "details")
    rows = rows.join(pages, "page_key").join(details, "fetch_id").select("id", "old", F.struct(*layers.SILVER_COLUMNS[entity]()).alias("page"))

    def merged(field: str) -> Column:
        value = F.col(f"page.{field}")
        return F.when(~F.coalesce(value.cast("string"), F.lit("")).isin("", "Unknown"), value).otherwise(F.col(f"old.{field}")).alias(field)

    return rows.select("id", "old", F.struct(*map(merged, fields)).alias("new")).filter(~F.col("old").eqNullSafe(F.col("new")))


def update_silver(ctx: jobs.JobContext, entity: str, changes: DataFrame) -> None:
    """Write the clean layer as a new version with the ``new`` values of ``changes``."""
    lay, fields = Layout.of(entity), layers.PAGE_FIELDS[entity]
    stored = ctx.wh.read(lay.silver)
    rows = stored.join(changes.select("id", "new"), "id", "left")
    rows = rows.select(*[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
                         for c in stored.columns])
    ctx.wh.replace(lay.silver, ctx.wh.marked_strays(rows, ctx.wh.read(lay.raw), ctx.wh.read(lay.bronze)))


def arrived(ctx: jobs.JobContext, crawl: Crawl, entity: str) -> DataFrame:
    """(id) of queued items whose page is in ``crawl``."""
    if entity == "country":
        link = F.from_json("payload", "struct<link:string>")["link"]
    else:
        basic = F.from_json("payload", retry._BASIC)
        link = F.coalesce(basic[presets.PRESETS[entity].link_col], basic["link"])
    queue = ctx.wh.read(Layout.of(entity).queue).select("id", _page_key(entity, link, ctx.base).alias("page_key"))
    return queue.join(crawl.store_keys.select("page_key"), "page_key", "left_semi").select("id")


def _differing(changes: DataFrame, entity: str) -> DataFrame:
    """Changes as maps from each differing field to its text before and after."""
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("was"), F.col(f"new.{c}").cast("string").alias("now"))
                      for c in layers.PAGE_FIELDS[entity]])
    rows = changes.select("id", F.filter(cells, lambda x: ~x["was"].eqNullSafe(x["now"])).alias("changed"))
    return rows.select(F.lit(entity).alias("entity"), F.lit("updated").alias("action"), "id",
                       F.map_from_arrays("changed.field", "changed.was").alias("old_values"),
                       F.map_from_arrays("changed.field", "changed.now").alias("new_values"))


def apply_recrawl(ctx: jobs.JobContext, fetches: DataFrame) -> DataFrame:
    """Bring the warehouse up to date with later ``fetches`` and list what changed.

    Returns entity, action ('updated', with the id of the clean row, or 'added', with that of the queue row), id, old_values
    and new_values. Fetches without text are passed over. The new page store is written beside the layers. Applying the
    same batch again updates nothing.
    """
    spark, scratch = ctx.spark, f"{ctx.scratch}/recrawl"
    batch = fetches.filter(F.col("html") != "")
    crawl = Crawl(spark, batch, ctx.attempts(), scratch, ctx.base)
    listed = []
    for entity in layers.PAGE_FIELDS:
        changes = tables.materialize(spark, changed_rows(ctx, crawl, entity), scratch, f"changed_{entity}")
        if not changes.isEmpty():
            update_silver(ctx, entity, changes)
        listed.append(_differing(changes, entity))
    tables.write_table(page_store.page_store_upsert(ctx.pages(), batch, force=True).drop("source"), ctx.wh.folder, "page_store")
    for entity in ("country", "person"):
        only = tables.materialize(spark, arrived(ctx, crawl, entity), scratch, f"arrived_{entity}")
        drained = jobs.drain_countries(ctx, crawl, None, only) if entity == "country" else jobs.drain_items(ctx, crawl, entity, None, only)
        unset = F.transform_values("values", lambda k, v: F.lit(None).cast("string"))
        listed.append(drained.filter("values is not null").select(
            F.lit(entity).alias("entity"), F.lit("added").alias("action"), "id", unset.alias("old_values"), F.col("values").alias("new_values")))
    return tables.materialize(spark, reduce(DataFrame.unionByName, listed), scratch, "changes")
