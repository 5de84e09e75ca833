"""How archived pages, and the records on them, changed from fetch to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import blank_to_null


def _in_order():
    """Fetches of one page in the order they were made."""
    return Window.partitionBy("page_key").orderBy("fetched_at", "fetch_id")


def page_store_history(fetches: DataFrame) -> DataFrame:
    """Fetches and text changes per page_key of an archive in which a fetch may be stored twice.

    Texts are compared by length and SHA-256, so no HTML is shuffled. Null and empty text are the same.
    """
    body = F.coalesce("html", F.lit(""))
    short = fetches.select("page_key", "fetch_id", "fetched_at", F.sha2(body, 256).alias("digest"),
                           F.length(body).alias("size")).dropDuplicates(["fetch_id"])
    text = F.struct("digest", "size")
    before = F.lag(text).over(_in_order())
    marked = short.withColumn("changed", before.isNotNull() & (before != text))
    return marked.groupBy("page_key").agg(
        F.count("*").alias("fetches"), F.count_if("changed").alias("changes"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(F.col("changed"), F.col("fetched_at"))).alias("last_changed_at"))


def record_values(records: DataFrame, entity: str) -> DataFrame:
    """(fetch_id, entity, names, values) of extracted records, each fetch once; values as text in column order."""
    fields = [c for c in records.columns if c not in ("fetch_id", "link")]
    return records.select(
        "fetch_id", F.lit(entity).alias("entity"), F.array(*map(F.lit, fields)).alias("names"),
        F.array(*[F.col(c).cast("string") for c in fields]).alias("values")).dropDuplicates(["fetch_id"])


def record_history(values: DataFrame, fetches: DataFrame) -> DataFrame:
    """Versions of each page's record: a new one starts whenever a fetch gives other values than the one before.

    values: :func:`record_values`; fetches: (fetch_id, page_key, fetched_at).
    """
    dated = values.join(fetches.select("fetch_id", "page_key", "fetched_at").dropDuplicates(["fetch_id"]), "fetch_id")
    seen = dated.withColumn("before", F.lag("values").over(_in_order()))
    starts = seen.filter(~F.col("values").eqNullSafe(F.col("before")))
    differs = F.filter("names", lambda name, i: ~F.get("values", i).eqNullSafe(F.get("before", i)))
    return starts.select(
        "entity", "page_key", F.row_number().over(_in_order()).alias("version"), "fetch_id",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(_in_order()).alias("valid_to"),
        F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differs).alias("changed"),
        F.map_from_arrays("names", "values").alias("fields"))


def extraction_health(values: DataFrame, fetches: DataFrame) -> DataFrame:
    """How many of each month's pages fill each field of their record, with the rate of the month before.

    values: :func:`record_values`; fetches: (fetch_id, fetched_at). Blank values are not filled, and neither is a country
    called 'Unknown'. A sudden fall tells that the site's layout has changed.
    """
    dated = values.join(fetches.select("fetch_id", "fetched_at").dropDuplicates(["fetch_id"]), "fetch_id")
    dated = dated.select("entity", F.trunc("fetched_at", "month").alias("month"), F.col("names").alias("field"), F.col("values").alias("value"))
    cells = dated.select("entity", "month", F.inline(F.arrays_zip("field", "value")))
    unnamed = (F.col("entity") == "country") & F.col("field").isin("name", "full_name") & (F.col("value") == "Unknown")
    filled = blank_to_null("value").isNotNull() & ~unnamed
    months = cells.groupBy("entity", "month", "field").agg(F.count("*").alias("pages"), F.count_if(filled).alias("filled"))
    rate = months.withColumn("fill_rate", F.col("filled") / F.col("pages"))
    return rate.withColumn("previous_rate", F.lag("fill_rate").over(Window.partitionBy("entity", "field").orderBy("month")))
