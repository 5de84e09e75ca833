"""Run log and fetch audit, derived from appended events and attempts.

The run log is a pure function of run start/finish events: a start aborts
every run still running at that moment, a finish sets the final status (even
of an aborted run; a later finish overwrites). Fetch outcomes label every
HTTP attempt and mark each URL's final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fetch, text
from strata.operators import keys

RUN_STATUSES = ("completed", "failed", "aborted")


def run_log(events: DataFrame) -> DataFrame:
    """One row per opened run: run_id, pipeline_type, started_at, finished_at, status."""
    ev = events.withColumn("_ord", F.struct("at", "event_id"))
    starts = ev.filter(F.col("event") == "start").groupBy("run_id").agg(
        F.min_by(F.struct("at", "event_id", "pipeline_type"), F.col("_ord")).alias("s")
    ).select("run_id", F.col("s.at").alias("started_at"), F.col("s.event_id").alias("start_event"),
             F.col("s.pipeline_type").alias("pipeline_type"))
    # The next start in (at, event_id) order, via a bucketed global numbering.
    numbered = keys.sequence(starts.withColumn("_day", F.to_date("started_at")), [], ["_day"],
                             ["started_at", "start_event"], out="_n")
    nxt = numbered.select(F.col("_n").alias("_m"), F.col("started_at").alias("next_start"))
    numbered = numbered.join(nxt, F.col("_n") + 1 == F.col("_m"), "left").drop("_m", "_day", "_n")
    finishes = ev.filter(F.col("event") == "finish").select(
        F.col("run_id").alias("_rid"), F.col("at").alias("f_at"), F.col("event_id").alias("f_id"), "status")
    j = numbered.join(finishes, (F.col("run_id") == F.col("_rid"))
                      & (F.struct(F.col("f_at"), F.col("f_id")) > F.struct(F.col("started_at"), F.col("start_event"))),
                      "left")
    last = j.groupBy("run_id", "pipeline_type", "started_at", "next_start").agg(
        F.max_by(F.struct("f_at", "status"), F.struct("f_at", "f_id")).alias("f"),
        F.count("f_id").alias("n_fin"),
    )
    st = F.lower(text.strip(F.col("f.status")))
    status = F.when(st.isin(*RUN_STATUSES), st).otherwise(F.lit("completed"))
    ptype = text.strip(F.col("pipeline_type"))
    return last.select(
        "run_id",
        F.when(ptype.isNull() | (ptype == ""), F.lit("unknown")).otherwise(ptype).alias("pipeline_type"),
        "started_at",
        F.when(F.col("n_fin") > 0, F.col("f.f_at")).when(F.col("next_start").isNotNull(), F.col("next_start"))
        .alias("finished_at"),
        F.when(F.col("n_fin") > 0, status).when(F.col("next_start").isNotNull(), F.lit("aborted"))
        .otherwise(F.lit("running")).alias("status"),
    )


def latest_logs(log: DataFrame, n: int | None = 20, key: str = "run_id") -> DataFrame:
    """The ``n`` rows of a log with the highest ``key``, all for None, with pos 1 for the highest."""
    top = log if n is None else log.orderBy(F.desc(key)).limit(n)
    top = top.withColumn("_neg", -F.col(key)).withColumn("_part", F.floor(F.col("_neg") / 4096))
    ranked = keys.sequence(top, [], ["_part"], ["_neg"], out="pos", start=1)
    return ranked.drop("_neg", "_part").withColumn("pos", F.col("pos").cast("int"))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Each attempt_id once (rows equal in attempt_id are exact copies)."""
    return attempts.dropDuplicates(["attempt_id"])


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """attempt_id, url, attempt, outcome, delay_s, is_final (one final attempt per url)."""
    a = distinct_attempts(attempts)
    outcome = fetch.fetch_outcome(F.col("status"), F.col("attempt"))
    delay = F.when(outcome == "retry",
                   fetch.retry_delay(F.col("status"), F.col("attempt"), F.col("retry_after"), F.col("at")))
    labelled = a.select("attempt_id", "run_id", "url", "attempt", "status", "error", "at",
                        outcome.alias("outcome"), delay.cast("double").alias("delay_s"))
    last = a.groupBy("url").agg(F.max(F.struct("at", "attempt", "attempt_id")).alias("_last")).select(
        F.col("url").alias("_u"), F.col("_last.attempt_id").alias("_final_id"))
    j = labelled.join(last, labelled["url"] == F.col("_u"), "left")
    return j.select(*[labelled[c] for c in labelled.columns],
                    (F.col("attempt_id") == F.col("_final_id")).alias("is_final"))


def crawl_run_report(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per run: attempts, urls, ok/failed urls (last attempt in the run), 429s and backoff spent."""
    per_run = outcomes.groupBy("run_id").agg(
        F.count_distinct("attempt_id").alias("attempts"),
        F.count_distinct("url").alias("urls"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.coalesce(F.sum("delay_s"), F.lit(0.0)).alias("backoff_s"),
    )
    last = outcomes.groupBy("run_id", "url").agg(
        F.max_by("outcome", F.struct("at", "attempt", "attempt_id")).alias("last_outcome"))
    urls = last.groupBy("run_id").agg(
        F.count_if(F.col("last_outcome") == "ok").alias("ok_urls"),
        F.count_if(F.col("last_outcome") == "failed").alias("failed_urls"),
    )
    runs = log.select("run_id", "pipeline_type", "status")
    ids = runs.select("run_id").unionByName(per_run.select("run_id")).distinct()
    j = ids.join(runs, "run_id", "left").join(per_run, "run_id", "left").join(urls, "run_id", "left")
    return j.select(
        "run_id", "pipeline_type", "status",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("urls", F.lit(0)).cast("long").alias("urls"),
        F.coalesce("ok_urls", F.lit(0)).cast("long").alias("ok_urls"),
        F.coalesce("failed_urls", F.lit(0)).cast("long").alias("failed_urls"),
        F.coalesce("rate_limited", F.lit(0)).cast("long").alias("rate_limited"),
        F.coalesce("backoff_s", F.lit(0.0)).cast("double").alias("backoff_s"),
    )


def rate_limit_curve(attempts: DataFrame, seconds: int = 60) -> DataFrame:
    """How often a first try was answered 429, by the number of requests in the ``seconds`` before it.

    Requests of one instant are counted together first. Each count is then seen in its own stretch of ``seconds`` and in the
    next, so that every stretch can be looked back from by itself.
    """
    width = seconds * 1_000_000
    tries = distinct_attempts(attempts.select("attempt_id", F.unix_micros("at").alias("t"), "attempt", "status"))
    first = F.col("attempt") == 0
    counts = tries.groupBy("t").agg(F.count("*").alias("n"), F.count_if(first).alias("tried"), F.count_if(first & (F.col("status") == 429)).alias("limited"))
    stretch = F.floor(F.col("t") / width)
    seen = counts.select("*", F.posexplode(F.array(stretch, stretch + 1)).alias("later", "stretch"))
    before = Window.partitionBy("stretch").orderBy("t").rangeBetween(-width, -1)
    loads = seen.withColumn("load", F.coalesce(F.sum("n").over(before), F.lit(0))).filter("later = 0 and tried > 0")
    return loads.groupBy("load").agg(F.sum("tried").alias("first_tries"), F.sum("limited").alias("rate_limited")).withColumn(
        "share", F.col("rate_limited") / F.col("first_tries"))


def run_log_row(run_id: int, pipeline_type: str, started_at, finished_at, status: str, spark) -> DataFrame:
    """A single run-log row, as jobs append when they open and close a run."""
    return spark.createDataFrame(
        [(run_id, pipeline_type, started_at, finished_at, status)],
        "run_id long, pipeline_type string, started_at timestamp, finished_at timestamp, status string",
    )
