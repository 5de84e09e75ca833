"""The retry queue for rate-limited items, as pure functions from one queue table to the next.

Queue key: (id_alliance, <entity>_link). Every operation returns the rows it
touched; callers write the whole next queue as a new table version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import presets, schemas
from strata.functions import text
from strata.operators import keys

DEFAULT_NOW = dt.datetime(2026, 12, 31)
DEFAULT_BATCH = 500

_BASIC = (
    "struct<country_name:string,country_link:string,alliance:string,person_name:string,person_link:string,"
    "weapon_name:string,weapon_link:string,name:string,link:string>"
)


def queue_key(preset: presets.EntityPreset) -> list[str]:
    return ["id_alliance", preset.link_col]


def upsert(queue: DataFrame, batch: DataFrame, key: list[str], now=DEFAULT_NOW, order=("section_pos", "item_pos"),
           high_water: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Put the rows of ``batch`` (queue columns and ``order``) into the queue, one row per ``key``.

    The last row per key gives the values; references (raw_id, country_id) are the last non-null ones, else those
    stored. A stored key keeps its id, retry count and creation time.
    Returns (upserted rows with is_new, the full next queue).
    """
    ts = F.lit(now).cast("timestamp")
    o = F.struct(*order)
    references = [c for c in ("raw_id", "country_id") if c in queue.columns]
    values = [c for c in queue.columns if c in batch.columns and c not in (*key, *references)]
    last = batch.groupBy(*key).agg(
        F.max_by(F.struct(*values), o).alias("v"), F.min(o).alias("_first"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), o)).alias(f"_new_{c}") for c in references])
    old = queue.select(*[F.col(c).alias(f"old_{c}") for c in queue.columns])
    j = last.join(old, [last[c].eqNullSafe(old[f"old_{c}"]) for c in key], "left")
    hit = F.col("old_id").isNotNull()
    hw = keys.max_id(queue) if high_water is None else high_water
    new = keys.assign_ids(j.filter(~hit).select(*key, "_first.*"), list(order), hw, out="new_id")
    new = new.select(*[F.col(c).alias(f"_k_{c}") for c in key], "new_id")
    j = j.join(new, [j[c].eqNullSafe(F.col(f"_k_{c}")) for c in key], "left")
    made = {
        "id": F.coalesce("old_id", "new_id"),
        "retry_count": F.when(hit, F.col("old_retry_count")).otherwise(F.lit(0)).cast("long"),
        "created_at": F.when(hit, F.col("old_created_at")).otherwise(ts), "updated_at": ts,
        **{c: F.coalesce(f"_new_{c}", f"old_{c}") for c in references},
        **{c: F.col(f"v.{c}") for c in values}, **{c: F.col(c) for c in key},
    }
    upserted = j.select(*[made.get(c, F.col(f"old_{c}")).alias(c) for c in queue.columns], (~hit).alias("is_new"))
    untouched = queue.join(upserted.select("id"), "id", "left_anti")
    return upserted, untouched.unionByName(upserted.drop("is_new"))


def retry_enqueue(queue: DataFrame, batch: DataFrame, preset: presets.EntityPreset = presets.PERSON,
                  now=DEFAULT_NOW, order=("section_pos", "item_pos"), high_water: int | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """:func:`upsert` listings on (id_alliance, link)."""
    return upsert(queue, batch, queue_key(preset), now, order, high_water)


def queue_changes(queue: DataFrame, events: DataFrame, key: list[str], order=("section_pos", "item_pos")) -> DataFrame:
    """What each envelope does to the queue, taken one after the other.

    events: ``key``, raw_id, route ('queue' or 'load') and ``order``. Adds inserted, updated and deleted. Queueing a key
    that is queued at that moment is an update. Loading removes the rows queued under the raw row, once.
    """
    stored_keys = queue.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct().withColumn("_stored", F.lit(True))
    stored_raws = queue.filter(F.col("raw_id").isNotNull()).groupBy("raw_id").agg(F.count(F.lit(1)).alias("_queued"))
    w = Window.partitionBy(*key).orderBy(*order)
    e = events.withColumn("_before", F.lag(F.struct("route", "raw_id")).over(w))
    e = e.join(stored_keys, [e[c].eqNullSafe(F.col(f"_k_{c}")) for c in key], "left").join(stored_raws, "raw_id", "left")
    present = F.when(F.col("_before").isNull(), F.coalesce("_stored", F.lit(False))).otherwise(F.col("_before.route") == "queue")
    removes = (F.when(F.col("_before").isNull(), F.coalesce("_queued", F.lit(0)))
               .when((F.col("_before.route") == "queue") & F.col("_before.raw_id").eqNullSafe(F.col("raw_id")), 1).otherwise(0))
    queued = F.col("route") == "queue"
    return e.select(*events.columns, (queued & ~present).cast("long").alias("inserted"), (queued & present).cast("long").alias("updated"),
                    F.when(queued, 0).otherwise(removes).cast("long").alias("deleted"))


def retry_mark_failed(queue: DataFrame, failures: DataFrame, now=DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """Count a failed retry: retry_count + 1 (null as 0), new last_error, updated_at = now.

    failures: (id, error). Returns (changed rows, the full next queue).
    """
    ts = F.lit(now).cast("timestamp")
    f = failures.groupBy("id").agg(F.last("error").alias("_err")).withColumn("_hit", F.lit(True))
    j = queue.join(f, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    full = j.select(*[
        (F.when(hit, F.coalesce(F.col("retry_count"), F.lit(0)) + 1).otherwise(F.col("retry_count"))
         .alias("retry_count") if c == "retry_count"
         else F.when(hit, F.col("_err")).otherwise(F.col("last_error")).alias("last_error") if c == "last_error"
         else F.when(hit, ts).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
         else F.col(c))
        for c in queue.columns
    ] + [hit.alias("_changed")])
    changed = full.filter("_changed").select("id", "retry_count", "last_error", "updated_at")
    return changed, full.drop("_changed")


def retry_remove(queue: DataFrame, removal: DataFrame, mode: str = "key", alliances: DataFrame | None = None,
                 preset: presets.EntityPreset = presets.PERSON) -> tuple[DataFrame, DataFrame]:
    """Dequeue by 'key' (section, item_link), by 'id' or by 'raw_id'.

    A blank or unknown alliance or a null link removes nothing. Returns
    (removed rows (id, link), the full next queue).
    """
    link = preset.link_col
    if mode == "key":
        k = removal.select(text.strip(F.col("section")).alias("_name"), F.col("item_link").alias("_link"))
        k = k.filter((F.col("_name") != "") & F.col("_link").isNotNull())
        k = k.join(alliances.select(F.col("alliance_name").alias("_name"), F.col("id_alliance").alias("_aid")),
                   "_name").select("_aid", "_link").distinct()
        hit = queue.join(k, (queue["id_alliance"] == k["_aid"]) & (queue[link] == k["_link"]), "left_semi")
    else:
        col = "id" if mode == "id" else "raw_id"
        k = removal.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        hit = queue.join(k, queue[col] == k["_k"], "left_semi")
    removed = hit.select("id", link)
    return removed, queue.join(removed.select("id"), "id", "left_anti")


def alliance_names(queue: DataFrame, raw: DataFrame, alliances: DataFrame) -> DataFrame:
    """Adds alliance_name: of the row's id_alliance, else of its raw row's id_alliance."""
    a1 = alliances.select(F.col("id_alliance").alias("_a1"), F.col("alliance_name").alias("_n1"))
    a2 = alliances.select(F.col("id_alliance").alias("_a2"), F.col("alliance_name").alias("_n2"))
    r = raw.select(F.col("id").alias("_rid"), F.col("id_alliance").alias("_raid"))
    j = (queue.join(a1, queue["id_alliance"] == F.col("_a1"), "left")
         .join(r, queue["raw_id"] == F.col("_rid"), "left")
         .join(a2, F.col("_raid") == F.col("_a2"), "left"))
    return j.select(*[queue[c] for c in queue.columns], F.coalesce("_n1", "_n2").alias("alliance_name"))


def oldest(queue: DataFrame, n: int | None = DEFAULT_BATCH) -> DataFrame:
    """The ``n`` queue rows with the lowest ids (minimum 1; None: the whole queue), batch_pos 1.. by id."""
    head = queue if n is None else queue.orderBy("id").limit(max(1, int(n)))
    return keys.assign_ids(head, ["id"], 0, out="batch_pos").withColumn("batch_pos", F.col("batch_pos").cast("int"))


def retry_batch(queue: DataFrame, raw: DataFrame, alliances: DataFrame, n: int | None = DEFAULT_BATCH) -> DataFrame:
    """:func:`oldest` queue rows with their alliance_name."""
    return alliance_names(oldest(queue, n), raw, alliances)


def queue_backlog_age(queue: DataFrame, raw: DataFrame, alliances: DataFrame) -> DataFrame:
    """Backlog per alliance: queued, oldest_created_at, max and mean retry_count, stuck (>= 5)."""
    named = alliance_names(queue, raw, alliances)
    named = named.withColumn("alliance_name", F.coalesce("alliance_name", text.blank_to_null(F.col("alliance"))))
    return named.groupBy("alliance_name").agg(
        F.count(F.lit(1)).alias("queued"),
        F.min("created_at").alias("oldest_created_at"),
        F.max("retry_count").alias("max_retry_count"),
        F.avg("retry_count").alias("mean_retry_count"),
        F.count_if(F.col("retry_count") >= 5).alias("stuck"),
    )


def payload_link(payload: Column, preset: presets.EntityPreset) -> Column:
    """The entity link of a queued payload's basic object: <e>_link, else link."""
    b = F.from_json(payload, _BASIC)
    return F.coalesce(b[preset.link_col], b["link"])


def retry_summary(outcomes: DataFrame, remaining: DataFrame) -> DataFrame:
    """batch, succeeded, failed and the true remaining queue size after a drain."""
    counts = outcomes.agg(
        F.count(F.lit(1)).alias("batch"),
        F.count_if(F.col("outcome") == "succeeded").alias("succeeded"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    left = remaining.count()
    return counts.select("batch", "succeeded", "failed", F.lit(left).cast("long").alias("remaining"))


def empty_queue(spark, preset: presets.EntityPreset = presets.PERSON) -> DataFrame:
    return spark.createDataFrame([], schemas.RETRY_PERSONS if preset.name == "person" else schemas.RETRY_WEAPONS)
