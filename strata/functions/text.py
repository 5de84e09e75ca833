"""Text cleaning as built-in Column expressions (no Python UDFs).

"Strip" here follows Python's ``str.strip()``: every character Unicode treats
as white space, NBSP and the separators U+001C..U+001F included. Spark's
``trim`` removes only spaces, so a regular expression is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters ``str.isspace`` accepts, as a Java regex class.
WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{WS}+|{WS}+$"
NBSP = "\u00a0"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def blank_to_null(col) -> Column:
    """Strip; an empty result (or a null input) becomes null."""
    return F.nullif(strip(col), F.lit(""))


def empty_to_null(col) -> Column:
    """'' becomes null, other values unchanged."""
    return F.nullif(_c(col), F.lit(""))


def normalize_label(col) -> Column:
    """Label form used for person and weapon tables: case, NBSP, spacing and colons ignored."""
    s = F.coalesce(_c(col), F.lit(""))
    s = strip(F.regexp_replace(s, NBSP, " "))
    s = F.regexp_replace(s, rf"(?U){WS}+", " ")
    s = F.regexp_replace(s, ":+$", "")
    return strip(F.lower(s))


def normalize_country_label(col) -> Column:
    """Country labels are matched by substring: lower-cased, NBSP to space, stripped."""
    s = F.lower(F.coalesce(_c(col), F.lit("")))
    return strip(F.regexp_replace(s, NBSP, " "))


def parse_digits(col) -> Column:
    """Delete every non-ASCII-digit and read the rest as a bigint; null when empty or too large."""
    digits = F.regexp_replace(_c(col), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def clean_full_name(col) -> Column:
    """Drop the leading run of decimal digits, strip, empty to null."""
    return blank_to_null(F.regexp_replace(_c(col), r"(?U)^\d+", ""))


def split_person_name(col) -> tuple[Column, Column]:
    """Split a list name 'Surname, Given' into (given, surname); blank parts are null."""
    s = strip(col)
    parts = F.split(s, ",", 2)
    has_comma = s.contains(",")
    given = F.when(has_comma, blank_to_null(F.get(parts, 1))).otherwise(blank_to_null(s))
    surname = F.when(has_comma, blank_to_null(F.get(parts, 0)))
    return given, surname


def compose_full_name(given, surname, list_name) -> Column:
    """'Given Surname' with each missing part taken from the list name, else the list name."""
    g0, s0 = blank_to_null(given), blank_to_null(surname)
    lg, ls = split_person_name(list_name)
    g, s = F.coalesce(g0, lg), F.coalesce(s0, ls)
    return F.when(g.isNull() & s.isNull(), blank_to_null(list_name)).otherwise(F.concat_ws(" ", g, s))


def normalize_gender(col) -> Column:
    """'male'/'female' in any case become 'Male'/'Female'; others stripped; blank to null."""
    s = blank_to_null(col)
    low = F.lower(s)
    return F.when(low == "male", F.lit("Male")).when(low == "female", F.lit("Female")).otherwise(s)


def total_deaths(total, military, civilian) -> Column:
    """Stated total, else military + civilian when both are present (null on overflow)."""
    return F.coalesce(_c(total), F.try_add(_c(military), _c(civilian)))


def is_rate_limited(col) -> Column:
    """True when the error text holds '429' anywhere; false for null."""
    return F.coalesce(_c(col).contains("429"), F.lit(False))
