"""Fetch-log rules as Column expressions: retry decisions, Retry-After, local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _c, strip

# HTTP statuses that are retried (with network errors, whose status is null).
RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_RETRIES = 10
BACKOFF_BASE_S = 2.0
BACKOFF_CAP_S = 120.0
LOCAL_ZONE = "America/Sao_Paulo"

# RFC 1123 / 850-style HTTP date, weekday optional and not checked.
_HTTP_DATE = (
    r"^(?:[A-Za-z]+,?\s*)?(\d{1,2})[ \-]([A-Za-z]{3})[ \-](\d{2,4})\s+(\d{1,2}:\d{2}(?::\d{2})?)"
    r"\s*(GMT|UTC|UT|Z|[+\-]\d{4})?$"
)


def retry_after_seconds(col, now) -> Column:
    """Seconds to wait from a Retry-After value: digits, or an HTTP date relative to ``now``."""
    s = strip(_c(col))
    digits = s.rlike("^[0-9]+$")
    day = F.regexp_extract(s, _HTTP_DATE, 1)
    mon = F.regexp_extract(s, _HTTP_DATE, 2)
    year = F.regexp_extract(s, _HTTP_DATE, 3)
    clock = F.regexp_extract(s, _HTTP_DATE, 4)
    zone = F.regexp_extract(s, _HTTP_DATE, 5)
    year4 = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    clock_s = F.when(F.length(clock) - F.length(F.regexp_replace(clock, ":", "")) == 1,
                     F.concat(clock, F.lit(":00"))).otherwise(clock)
    text = F.concat_ws(" ", day, F.initcap(mon), year4, clock_s)
    ts = F.try_to_timestamp(text, F.lit("d MMM yyyy H:mm:ss"))
    offset_s = F.when(
        zone.rlike(r"^[+\-]\d{4}$"),
        (F.substring(zone, 2, 2).cast("int") * 3600 + F.substring(zone, 4, 2).cast("int") * 60)
        * F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    at_utc_s = F.unix_micros(ts) / 1e6 - offset_s
    diff = at_utc_s - F.unix_micros(_c(now)) / 1e6
    date_s = F.when(ts.isNotNull() & (day != ""), F.when(diff < 0, F.lit(0.0)).otherwise(diff))
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("double"))
        .when(digits, s.try_cast("double"))
        .otherwise(date_s.cast("double"))
    )


def backoff_seconds(attempt) -> Column:
    """Exponential backoff min(120, 2 * 2^attempt)."""
    return F.least(F.lit(BACKOFF_CAP_S), F.lit(BACKOFF_BASE_S) * F.pow(F.lit(2.0), _c(attempt).cast("double")))


def fetch_outcome(status, attempt) -> Column:
    """'ok', 'retry' or 'failed' for one HTTP attempt."""
    st, at = _c(status), _c(attempt)
    retryable = st.isNull() | st.isin(*RETRY_STATUSES)
    return (
        F.when(retryable, F.when(at < MAX_RETRIES, F.lit("retry")).otherwise(F.lit("failed")))
        .when(st < 400, F.lit("ok"))
        .otherwise(F.lit("failed"))
    )


def retry_delay(status, attempt, retry_after, now) -> Column:
    """Backoff before the next attempt; a 429's Retry-After wins, uncapped."""
    ra = retry_after_seconds(retry_after, now)
    return F.when((_c(status) == 429) & ra.isNotNull(), ra).otherwise(backoff_seconds(attempt))


def local_time_string(col, zone: str = LOCAL_ZONE) -> Column:
    """A UTC instant as 'yyyy-MM-dd HH:mm:ss' wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(_c(col), zone), "yyyy-MM-dd HH:mm:ss")
