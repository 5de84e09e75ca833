"""Not-modified captures of a web archive, resolved to full responses.

A crawler that gets "304 Not Modified" stores a revisit record without a body. Each is matched as of its date with the
latest earlier full response of the same canonical URL. If the validators agree, it becomes a full response: the
earlier body, with the headers that a 304 may update (RFC 9111, section 3.2) taken from the revisit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

#: Headers that describe the stored body or one connection, and which a 304 never changes.
FIXED = ("content-length", "content-encoding", "content-type", "content-range", "connection", "keep-alive",
         "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)"
BREAK = "\r\n"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page: host in lower case without scheme, ``www.``, ``m.`` or standard port,
    without fragment, tracking parameters or trailing slash."""
    url = F.regexp_replace(F.trim(url), r"#.*$", "")
    url = F.regexp_replace(url, rf"(?i)(?<=[?&]){TRACKING}=[^&]*(&|$)", "")
    url = F.regexp_replace(url, r"[/?&]+$", "")
    url = F.regexp_replace(url, r"/+\?", "?")
    host = F.regexp_extract(url, r"(?i)^(?:https?://)?(?:www\.|m\.)?([^/?:]*)", 1)
    rest = F.regexp_replace(url, r"(?i)^(?:https?://)?[^/?:]*(:(80|443)(?=$|[/?]))?", "")
    return F.concat(F.lower(host), rest)


def _fields(block: Column) -> Column:
    """Header lines as an array of (name in lower case, value); lines without a colon are left out."""
    lines = F.filter(F.split(block, BREAK), lambda line: F.instr(line, ":") > 1)
    return F.transform(lines, lambda line: F.struct(F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))


def field(fields: Column, name: str) -> Column:
    """First value of a header, null if absent."""
    return F.get(F.filter(fields, lambda f: f["name"] == name), F.lit(0))["value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Read WARC response and revisit records: ``record_id`` and ``record``, the whole record as text.

    Returns record_id, type, url, at (microseconds), status, headers (of the HTTP response), digest and body. Records
    of other types, and null or broken ones without type, address or date, are left out.
    """
    gap = BREAK * 2
    split = records.select("record_id", F.substring_index("record", gap, 1).alias("warc"), F.expr("substring(record, instr(record, '\r\n\r\n') + 4)").alias("http"))
    line = lambda name: F.nullif(F.regexp_extract("warc", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))
    rows = split.select(
        "record_id", F.lower(line("WARC-Type")).alias("type"), line("WARC-Target-URI").alias("url"), F.unix_micros(F.try_to_timestamp(line("WARC-Date"))).alias("at"),
        F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"), _fields(F.substring_index("http", gap, 1)).alias("headers"),
        line("WARC-Payload-Digest").alias("digest"), F.expr("if(instr(http, '\r\n\r\n') > 0, substring(http, instr(http, '\r\n\r\n') + 4), '')").alias("body"))
    return rows.where("type in ('response', 'revisit') and url is not null and at is not null")


def merged(old: Column, new: Column) -> Column:
    """Stored headers with those that a 304 may update replaced by, or completed with, its own."""
    allowed = F.filter(new, lambda f: ~f["name"].isin(*FIXED))
    names = F.transform(allowed, lambda f: f["name"])
    return F.concat(F.filter(old, lambda f: ~F.array_contains(names, f["name"])), allowed)


def agree(revisit: Column, response: Column) -> Column:
    """Whether validators match: the entity tag (compared weakly) if both have one, else the date of change, else the digest."""
    tag = lambda side: F.regexp_replace(side["etag"], r"^W/", "")
    same = lambda a, b: F.when(a.isNotNull() & b.isNotNull(), a == b)
    return F.coalesce(same(tag(revisit), tag(response)), same(revisit["modified"], response["modified"]), same(revisit["digest"], response["digest"]), F.lit(False))


def resolve_revisits(records: DataFrame, period_hours: int = 24) -> DataFrame:
    """One row for every revisit of ``records`` (as from ``parse_records``).

    Returns record_id, url (canonical), at, outcome (``resolved``, ``changed`` if the validators differ, ``no_response``
    if no earlier full response is known), response_id, status, headers and body; the last three are null unless
    resolved. Only responses dated strictly earlier count; of several at one time the one with the largest record_id.
    Captures of one URL are searched by period, with the last response of earlier periods carried over, so that a page
    captured without end is no single task.
    """
    known = F.struct(field(F.col("headers"), "etag").alias("etag"), field(F.col("headers"), "last-modified").alias("modified"), "digest")
    period = F.floor(F.col("at") / (period_hours * 3_600_000_000))
    rows = written(records.select("record_id", canonical_url(F.col("url")).alias("url"), "at", period.alias("period"), "type", "status", known.alias("known"), "headers", "body"), "captures")
    response = F.when((F.col("type") == "response") & (F.col("status") == 200), F.struct("at", "record_id", "known"))
    short = rows.select("url", "at", "period", "record_id", "type", "known", response.alias("response"))
    ends = short.groupBy("url", "period").agg(F.max("response").alias("end"))
    earlier = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("url", "period", F.max("end").over(earlier).alias("carried"))
    before = Window.partitionBy("url", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = short.withColumn("own", F.max("response").over(before)).where("type = 'revisit'").join(ends, ["url", "period"])
    found = found.withColumn("match", F.coalesce("own", "carried"))
    outcome = F.when(F.col("match").isNull(), "no_response").when(agree(F.col("known"), F.col("match.known")), "resolved").otherwise("changed")
    found = found.select("record_id", "url", "at", outcome.alias("outcome"), F.col("match.record_id").alias("response_id"))
    new = rows.where("type = 'revisit'").select("record_id", F.col("headers").alias("new"))
    stored = rows.where("type = 'response' and status = 200").select(F.col("record_id").alias("response_id"), F.lit("resolved").alias("outcome"), F.col("status"), F.col("headers").alias("old"), "body")
    full = found.join(new, "record_id").join(stored, ["response_id", "outcome"], "left")
    return full.select("record_id", "url", "at", "outcome", "response_id", "status", F.when(F.col("old").isNotNull(), merged(F.col("old"), F.col("new"))).alias("headers"), "body")
