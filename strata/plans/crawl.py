"""One crawl's derived frames, computed once and shared by every job.

Which fetch of each page is current is found once, from short columns alone;
only then is the HTML of the pages a job needs (index, country, person and
weapon pages) read and tokenised, and the result is written under the run
folder, so the three jobs and their branches never parse a page twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import presets
from strata.functions import links
from strata.operators import envelopes, extract, html
from strata.sources import page_store, tables


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that yields fewer tasks than the cluster has cores.

    A large input already splits into many scan tasks and is left alone; only a
    small file with one row group, which would put the Python stage in a single
    task, is spread out.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Crawl:
    """``pages`` is an archive of fetches or a store that already holds one row per page."""

    def __init__(self, spark: SparkSession, pages: DataFrame, attempts: DataFrame, scratch: str,
                 base: str = links.DEFAULT_BASE):
        self.spark = spark
        self.pages = pages
        self.attempts = attempts
        self.scratch = scratch
        self.base = base
        #: Parsed index, country, person and weapon pages, where a job shares them between crawls.
        self.parsed: DataFrame | None = None

    def _parsed_kind(self, kinds, name: str, only: DataFrame | None = None) -> DataFrame:
        """Parsed pages of some kinds: a filter of ``parsed`` when that is set, else a parse of just those.

        ``only``: an optional (page_key) frame restricting the pages to parse.
        """
        kind = extract.page_kind(F.col("url"))
        if self.parsed is not None:
            return self.parsed.filter(kind.isin(*kinds))
        current = self.store_keys.filter(kind.isin(*kinds))
        if only is not None:
            current = current.join(only, "page_key", "left_semi")
        pages = page_store.current_pages(self.pages.filter(kind.isin(*kinds)), current)
        return self._keep(html.parse_pages(pages, keep=("url", "page_key")), name)

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self._parsed_kind(("index", "country"), "parsed_listing_pages")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return tables.materialize(self.spark, df, self.scratch, name)

    @cached_property
    def store_keys(self) -> DataFrame:
        """(page_key, fetch_id, url) of the store: the HTML-free part every join needs."""
        return self._keep(page_store.current_keys(self.pages), "store_keys")

    @cached_property
    def sections(self) -> DataFrame:
        return self._keep(extract.index_sections(self.listing_pages), "index_sections")

    @cached_property
    def store_links(self) -> DataFrame:
        return self._keep(extract.section_links(self.listing_pages), "section_links")

    @cached_property
    def country_records(self) -> DataFrame:
        return self._keep(extract.country_details(self.listing_pages, self.base), "country_records")

    @cached_property
    def _records(self) -> dict:
        return {}

    def records(self, entity: str) -> DataFrame:
        if entity not in self._records:
            # Only pages some listing links to are parsed ("each distinct link once").
            rows = self.listings.filter(F.col("entity") == entity).select(
                links.detail_url(F.col("item_link"), self.base).alias("page_key")).distinct()
            pages = self._parsed_kind((entity,), f"parsed_{entity}_pages", only=rows)
            rec = extract.person_details(pages, self.base) if entity == "person" else \
                extract.weapon_details(pages, self.base)
            self._records[entity] = self._keep(rec, f"{entity}_records")
        return self._records[entity]

    def records_of(self, entity: str, page_keys: DataFrame) -> DataFrame:
        """Records of the stored pages among ``page_keys``, which need not be listed on any country page."""
        pages = self._parsed_kind((entity,), f"parsed_chosen_{entity}_pages", only=page_keys.select("page_key").distinct())
        return extract.person_details(pages, self.base) if entity == "person" else extract.weapon_details(pages, self.base)

    @cached_property
    def listings(self) -> DataFrame:
        return self._keep(envelopes.entity_links(self.sections, self.store_keys, self.store_links), "listings")

    @cached_property
    def country_envelopes(self) -> DataFrame:
        return self._keep(envelopes.country_envelopes(self.sections, self.store_keys, self.country_records,
                                                      self.attempts, self.base), "country_envelopes")

    @cached_property
    def _envelopes(self) -> dict:
        return {}

    def entity_envelopes(self, entity: str, listings: DataFrame | None = None) -> DataFrame:
        if listings is not None:
            return envelopes.entity_envelopes(listings, self.store_keys, self.records(entity), self.attempts,
                                              presets.PRESETS[entity], self.base)
        if entity not in self._envelopes:
            env = envelopes.entity_envelopes(self.listings, self.store_keys, self.records(entity), self.attempts,
                                             presets.PRESETS[entity], self.base)
            self._envelopes[entity] = self._keep(env, f"{entity}_envelopes")
        return self._envelopes[entity]
