"""Reading stored envelope payloads, which may be null, empty, broken or no object at all."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_object(payload) -> Column:
    """The payload as a variant object; null when it is none, ``{}`` for a null or empty text."""
    v = F.try_parse_json(F.coalesce(F.nullif(F.col(payload), F.lit("")), F.lit("{}")))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def payload_text(obj: Column, path: str) -> Column:
    """A value as text: strings as they are, other values as JSON, JSON null as null."""
    x = F.try_variant_get(obj, path, "variant")
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None)).otherwise(
        F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x)))


def has_details(obj: Column) -> Column:
    """Whether the envelope carries details, be they empty."""
    details = F.try_variant_get(obj, "$.details", "variant")
    return F.coalesce(details.isNotNull() & ~F.is_variant_null(details), F.lit(False))
