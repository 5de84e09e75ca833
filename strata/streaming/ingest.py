"""Structured Streaming versions of the store, the fetch outcomes, the run log and person loading.

Each stream reads its table with an explicit schema, keeps its progress and
operator state in a checkpoint folder, and writes every micro-batch's output
to a folder named after the batch id with ``overwrite``: a batch replayed
after a crash or restart rewrites exactly its own output, so results have no
loss and no duplicates whatever the batch boundaries. No watermark drops late
rows; the keyed state keeps the latest value per key instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions import fetch
from strata.operators import extract, html, runs
from strata.sources import page_store, tables


def read_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A table of a folder as a file stream (a single-file table is selected by a file filter)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(df: DataFrame, sink, checkpoint: str, mode: str = "update", once: bool = True):
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


def _read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not any(d.startswith("batch_id=") for d in tables.list_names(spark, out)):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out)


# ---------------------------------------------------------------- page store

STORE_ROW = T.StructType([
    T.StructField("page_key", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def stream_page_ingest(spark: SparkSession, source: str, work: str, once: bool = True):
    """Keep the page store current from the archive stream.

    State: the latest (fetched_at, fetch_id) row per page_key; each batch emits
    the keys it touched. The store is the latest emitted row per key.
    """
    pages = read_stream(spark, source, "site_pages", schemas.SITE_PAGES)
    latest = pages.groupBy("page_key").agg(
        F.max_by(F.struct("fetch_id", "url", "html", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("r"))
    rows = latest.select("page_key", "r.fetch_id", "r.url", F.coalesce("r.html", F.lit("")).alias("html"),
                         "r.fetched_at")
    return _run(rows, _batch_writer(f"{work}/store_changes"), f"{work}/checkpoints/page_store", once=once)


def page_store_from_changes(spark: SparkSession, work: str) -> DataFrame:
    changes = _read_batches(spark, f"{work}/store_changes", STORE_ROW)
    return page_store.page_store_scan(changes.drop("batch_id"))


# ---------------------------------------------------------------- fetch outcomes

OUTCOME_ROW = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("attempts", T.LongType()),
    T.StructField("first_at", T.TimestampType()), T.StructField("last_at", T.TimestampType()),
    T.StructField("last_status", T.IntegerType()), T.StructField("last_outcome", T.StringType()),
    T.StructField("rate_limited", T.LongType()),
])


def stream_fetch_outcomes(spark: SparkSession, source: str, work: str, once: bool = True):
    """Per URL: distinct attempts, first/last time, final status and outcome, 429 attempts."""
    attempts = read_stream(spark, source, "fetch_attempts", schemas.FETCH_ATTEMPTS)
    distinct = attempts.dropDuplicates(["attempt_id"])
    per_url = distinct.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.max_by(F.struct("status", "attempt"), F.struct("at", "attempt", "attempt_id")).alias("last"),
        F.count_if(F.coalesce(F.col("error").contains("429"), F.lit(False))).alias("rate_limited"),
    )
    rows = per_url.select("url", "attempts", "first_at", "last_at", F.col("last.status").alias("last_status"),
                          fetch.fetch_outcome(F.col("last.status"), F.col("last.attempt")).alias("last_outcome"),
                          "rate_limited")
    return _run(rows, _batch_writer(f"{work}/outcome_changes"), f"{work}/checkpoints/fetch_outcomes", once=once)


def fetch_outcomes_from_changes(spark: SparkSession, work: str) -> DataFrame:
    changes = _read_batches(spark, f"{work}/outcome_changes", OUTCOME_ROW)
    latest = changes.groupBy("url").agg(F.max_by(F.struct(*[c for c in OUTCOME_ROW.fieldNames() if c != "url"]),
                                                 "batch_id").alias("r"))
    return latest.select("url", "r.*")


# ---------------------------------------------------------------- run log

def stream_run_log(spark: SparkSession, source: str, work: str, once: bool = True):
    """Append new events per batch, then rebuild the run log from all events seen so far.

    Run events are one row per run start or finish, so the rebuild is small;
    it keeps late starts and finishes exact (a late start still aborts the
    runs that were running at its time).
    """
    events = read_stream(spark, source, "run_events", schemas.RUN_EVENTS)
    events_dir = f"{work}/events"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(f"{events_dir}/batch_id={batch_id}")
        seen = spark.read.schema(schemas.RUN_EVENTS).parquet(events_dir).dropDuplicates(["event_id"])
        runs.run_log(seen).write.mode("overwrite").parquet(f"{work}/run_log/batch_id={batch_id}")

    return _run(events, sink, f"{work}/checkpoints/run_log", mode="append", once=once)


def run_log_from_stream(spark: SparkSession, work: str) -> DataFrame:
    log = _read_batches(spark, f"{work}/run_log", schemas.RUN_LOG)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


# ---------------------------------------------------------------- persons

#: What names a listing that has been loaded.
LISTING = ("section", "country_name", "country_link", "item_link")


def stream_person_ingest(spark: SparkSession, source: str, work: str, once: bool = True):
    """Load person listings into the layers as their pages arrive in the crawl stream.

    Only the pages of a batch are parsed. Their sections, links and records join
    those of earlier batches, of which the ones from current fetches count. A
    listing waits until its page has come; then it is loaded and settled. A
    page seen twice, or a batch replayed after a restart, adds no layer rows,
    and rate-limited listings stay queued until their page arrives.
    """
    from strata.plans import jobs
    from strata.plans.crawl import Crawl
    from strata.plans.load import load_layers
    pages = read_stream(spark, source, "site_pages", schemas.SITE_PAGES)
    ctx = jobs.context(spark, source, f"{work}/warehouse")

    def so_far(name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` of this batch, stored, with those of the batches before it."""
        rows.write.mode("overwrite").parquet(f"{work}/state/{name}/batch_id={batch_id}")
        return _read_batches(spark, f"{work}/state/{name}", rows.schema).filter(F.col("batch_id") <= batch_id).drop("batch_id")

    def sink(batch: DataFrame, batch_id: int) -> None:
        scratch = f"{work}/scratch/batch_id={batch_id}"
        arrived = tables.materialize(spark, page_store.page_store_scan(batch), scratch, "pages")
        wanted = arrived.filter(extract.page_kind(F.col("url")).isin("index", "country", "person"))
        parsed = tables.materialize(spark, html.parse_pages(wanted, keep=("url", "page_key")), scratch, "parsed")

        crawl = Crawl(spark, so_far("pages", arrived.drop("html"), batch_id), ctx.attempts(), scratch, ctx.base)
        current = crawl.store_keys.select("fetch_id")
        crawl.sections, crawl.store_links, records = (
            so_far(name, rows, batch_id).join(current, "fetch_id", "left_semi") for name, rows in (
                ("sections", extract.index_sections(parsed)), ("links", extract.section_links(parsed)),
                ("persons", extract.person_details(parsed, ctx.base))))
        crawl._records["person"] = records

        listed = crawl.listings.filter(F.col("entity") == "person")
        settled = _read_batches(spark, f"{work}/state/settled", listed.select(*LISTING).schema).filter(F.col("batch_id") < batch_id)
        settled = settled.select(*[F.col(c).alias(f"_{c}") for c in LISTING]).distinct()
        waiting = listed.join(settled, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LISTING], "left_anti")
        env = tables.materialize(spark, crawl.entity_envelopes("person", waiting), scratch, "envelopes")
        load_layers(ctx.wh, env, "person", f"{scratch}/load", ctx.now)
        env.filter(F.col("details").isNotNull()).select(*LISTING).distinct().write.mode("overwrite").parquet(
            f"{work}/state/settled/batch_id={batch_id}")

    return _run(pages, sink, f"{work}/checkpoints/person_ingest", mode="append", once=once), ctx
