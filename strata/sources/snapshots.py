"""Envelope snapshots: sectioned JSON documents ``{section: [envelope, ...]}``.

Reading keeps section order (JSON text order) and list order, skips null or
non-list sections and non-object items (other items keep their positions), and
keeps non-ASCII text. Writing produces one envelope JSON per row with its
positions (the form written at scale, as JSON Lines per entity), and can fold
rows back into the one-document form for bounded exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULLS = {"ignoreNullFields": "false"}


def _member(item: Column, name: str) -> Column:
    v = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None)).otherwise(F.to_json(v))


def read_sectioned_json(snapshots: DataFrame, objects_only: bool = True) -> DataFrame:
    """Flat envelope rows: snapshot_id, entity, section, section_pos, item_pos, basic, details, error.

    basic, details and error are the JSON text of those members (null when absent or null). Items that are no
    objects are left out, or kept with null members if ``objects_only`` is false.
    """
    sections = snapshots.select(
        "snapshot_id", "entity",
        F.posexplode(F.from_json("doc", "map<string,variant>")).alias("section_pos", "section", "value"),
    )
    items = sections.select(
        "snapshot_id", "entity", "section", "section_pos",
        F.expr("try_cast(value as array<variant>)").alias("items"),
    )
    rows = items.select(
        "snapshot_id", "entity", "section", "section_pos", F.posexplode("items").alias("item_pos", "item")
    )
    if objects_only:
        rows = rows.filter(F.schema_of_variant("item").startswith("OBJECT"))
    return rows.select(
        "snapshot_id", "entity", "section",
        F.col("section_pos").cast("int").alias("section_pos"),
        F.col("item_pos").cast("int").alias("item_pos"),
        _member(F.col("item"), "basic").alias("basic"),
        _member(F.col("item"), "details").alias("details"),
        _member(F.col("item"), "error").alias("error"),
    )


def json_text_value(col: Column) -> Column:
    """The text of a JSON string value ('"x"' gives 'x'); other JSON stays as written."""
    v = F.try_parse_json(col)
    return F.coalesce(F.try_variant_get(v, "$", "string"), col)


def envelope_json(basic: Column, details: Column, error: Column) -> Column:
    """``{"basic":..,"details":..[,"error":..]}`` with null members written out, error omitted when null."""
    with_error = F.to_json(F.struct(basic.alias("basic"), details.alias("details"), error.alias("error")), _NULLS)
    without = F.to_json(F.struct(basic.alias("basic"), details.alias("details")), _NULLS)
    return F.when(error.isNull(), without).otherwise(with_error)


def write_sectioned_json(envelopes: DataFrame) -> DataFrame:
    """entity, section, section_pos, item_pos, envelope (JSON text) per envelope row."""
    return envelopes.select(
        "entity", "section", "section_pos", "item_pos",
        envelope_json(F.col("basic"), F.col("details"), F.col("error")).alias("envelope"),
    )


def save_snapshots(rows: DataFrame, folder: str) -> str:
    """Write envelope rows as JSON Lines, one folder per entity."""
    path = f"{folder.rstrip('/')}/snapshots"
    rows.write.mode("overwrite").partitionBy("entity").json(path)
    return path


def _json_string(col: Column) -> Column:
    """A string as a JSON string literal (quotes and escapes), via a one-element array."""
    return F.regexp_replace(F.to_json(F.array(col)), r"^\[|\]$", "")


def snapshot_documents(rows: DataFrame) -> DataFrame:
    """Fold envelope rows into one document per entity (for bounded exports and tests)."""
    per_section = rows.groupBy("entity", "section", "section_pos").agg(
        F.array_sort(F.collect_list(F.struct("item_pos", "envelope"))).alias("items")
    )
    text = F.concat(
        _json_string(F.col("section")), F.lit(":["),
        F.array_join(F.transform("items", lambda i: i["envelope"]), ","), F.lit("]"),
    )
    per_entity = per_section.groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct("section_pos", text.alias("part")))).alias("parts")
    )
    return per_entity.select(
        "entity",
        F.concat(F.lit("{"), F.array_join(F.transform("parts", lambda p: p["part"]), ","), F.lit("}")).alias("doc"),
    )
