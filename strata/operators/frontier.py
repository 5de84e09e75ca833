"""Links between the site's pages, and the linked pages that the store lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import links, text
from strata.sources import tables


def page_links(parsed: DataFrame, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Distinct (source, target) addresses of the links on parsed pages that stay on the site ``base``."""
    hrefs = parsed.select("url", F.explode(F.filter("elements", lambda e: e["tag"] == "a")).alias("a"))
    hrefs = hrefs.select("url", text.strip(F.col("a")["attrs"]["href"]).alias("href")).filter("href is not null").distinct()
    target = links.resolve_reference(F.col("href"), F.col("url"))
    rows = hrefs.select(links.address(F.col("url")).alias("source"), target.alias("_url"))
    return rows.filter(links.site_of("_url") == links.site_of(F.lit(base))).select("source", links.address(F.col("_url")).alias("target")).distinct()


def depths(edges: DataFrame, starts: DataFrame, scratch: str) -> DataFrame:
    """(address, depth): the fewest links from any of ``starts`` (address) to every address they lead to.

    Goes out one link at a time; each step joins only the addresses that the step before found and is written to ``scratch``.
    """
    spark = edges.sparkSession
    found = new = tables.materialize(spark, starts.distinct().withColumn("depth", F.lit(0)), scratch, "depth_0")
    step = 0
    while not new.isEmpty():
        step += 1
        ahead = edges.join(new.select(F.col("address").alias("source")), "source").select(F.col("target").alias("address")).distinct()
        ahead = ahead.join(found, "address", "left_anti").withColumn("depth", F.lit(step))
        new = tables.materialize(spark, ahead, scratch, f"depth_{step}")
        found = found.unionByName(new)
    return found


def crawl_frontier(edges: DataFrame, stored: DataFrame, attempts: DataFrame, scratch: str, base: str = links.DEFAULT_BASE) -> DataFrame:
    """Linked addresses that no stored page has: their distance from the index, and what their last fetch did.

    edges: :func:`page_links`; stored: (address) of pages with text; attempts: one row per attempt.
    """
    index = stored.filter(F.col("address").rlike(r"^[^:]+://[^/?]+/country(\?|$)"))
    missing = edges.join(stored.select(F.col("address").alias("target")), "target", "left_anti")
    missing = missing.groupBy(F.col("target").alias("address")).agg(F.count("*").alias("linked_from"))
    tried = attempts.groupBy(links.address(F.col("url")).alias("address")).agg(
        F.count("*").alias("attempts"), F.max_by(F.struct("status", "error"), F.struct("at", "attempt", "attempt_id")).alias("last"))
    rows = missing.join(depths(edges, index, scratch), "address", "left").join(tried, "address", "left")
    return rows.select("address", "depth", "linked_from", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                       F.col("last.status").alias("last_status"), F.col("last.error").alias("last_error"))
