"""Link handling as Column expressions: bare paths, store slugs, absolute URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _c, strip

DEFAULT_BASE = "https://histarchive.example"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def url_path(col) -> Column:
    """Path of an absolute URL (no scheme, host, query or fragment)."""
    return F.regexp_extract(_c(col), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def url_path_and_query(col) -> Column:
    """Path plus query of an absolute URL, as pages are linked (e.g. /person.php?q=7)."""
    return F.regexp_extract(_c(col), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)", 1)


_HTTP_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?([^?#]*)"


def normalize_link(col) -> Column:
    """Reduce a link to its bare path with a leading '/', no trailing '/'; blank gives ''.

    Each sub-result is referenced once, keeping the expression tree small.
    """
    s = strip(F.coalesce(_c(col), F.lit("")))
    # Absolute form: the path after scheme and authority, without ';params' of the last segment.
    http_path = F.regexp_replace(F.regexp_extract(s, _HTTP_PATH, 1), ";[^/]*$", "")
    plain_path = F.regexp_extract(s, "^([^#?]*)", 1)
    path = F.when(s.rlike("^http") & s.rlike(_HTTP_PATH), http_path).otherwise(plain_path)
    rooted = F.regexp_replace(path, "^(?!/)", "/")
    trimmed = F.regexp_replace(F.regexp_replace(rooted, "/+$", ""), "^$", "/")
    return F.when(s == "", F.lit("")).otherwise(trimmed)


def link_slug(col) -> Column:
    """Page-store key of a country link: path without '/country/', lower-case, [a-z0-9_-] only."""
    rest = F.regexp_replace(normalize_link(col), "^/country/|^/+|/+$", "")
    slug = F.regexp_replace(F.regexp_replace(F.lower(rest), "[^a-z0-9_\\-]+", "_"), "^_+|_+$", "")
    return F.regexp_replace(slug, "^$", "unknown")


def detail_url(col, base: str = DEFAULT_BASE) -> Column:
    """Fetch URL of a person or weapon link: 'http...' passes, else base + link as stored."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None)).when(c.startswith("http"), c).otherwise(F.concat(F.lit(base), c))


def country_url(col, base: str = DEFAULT_BASE) -> Column:
    """Fetch URL of a country link: a stripped 'http...' link passes, else base + bare path."""
    s = strip(_c(col))
    return (
        F.when(s.isNull() | (s == ""), F.lit(None))
        .when(s.startswith("http"), s)
        .otherwise(F.concat(F.lit(base), normalize_link(s)))
    )


def _remove_dot_segments(path: Column, absolute: Column) -> Column:
    """RFC 3986 style resolution of '.' and '..' against the root path '/'."""
    segs = F.split(path, "/")
    n = F.size(segs)
    # A relative reference is joined to the root; empty middle segments then collapse.
    rel = F.concat(
        F.array(F.lit("")),
        F.filter(F.slice(segs, 1, F.greatest(n - 1, F.lit(0))), lambda s: s != ""),
        F.slice(segs, F.greatest(n, F.lit(1)), 1),
    )
    parts = F.when(absolute, segs).otherwise(rel)
    resolved = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(parts, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    joined = F.array_join(resolved, "/")
    joined = F.when(joined == "", F.lit("/")).otherwise(joined)
    return F.when(joined.startswith("/"), joined).otherwise(F.concat(F.lit("/"), joined))


def resolve_url(col, base: str = DEFAULT_BASE) -> Column:
    """Resolve a reference against ``base + '/'`` as a browser would; 'http...' passes."""
    s = _c(col)
    scheme = base.split(":", 1)[0]
    tail = F.regexp_extract(s, r"^[^?#]*(.*)$", 1)
    path = F.regexp_extract(s, r"^([^?#]*)", 1)
    resolved = F.concat(F.lit(base), _remove_dot_segments(path, path.startswith("/")), tail)
    only_tail = F.concat(F.lit(base + "/"), tail)
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s.startswith("http"), s)
        .when(s.startswith("//"), F.concat(F.lit(scheme + ":"), s))
        .when(s.rlike(_SCHEME), s)
        .when(path == "", only_tail)
        .otherwise(resolved)
    )


_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def resolve_reference(ref, page) -> Column:
    """Address that a link on a page leads to, by RFC 3986 section 5.2, without its fragment; nothing is re-encoded."""
    part = lambda i: F.regexp_extract(_c(ref), _PARTS, i)
    own = lambda i: F.regexp_extract(_c(page), _PARTS, i)
    scheme, host, path, query = (part(i) for i in (1, 2, 3, 4))
    elsewhere = (scheme != "") | (host != "")
    folder = F.regexp_replace(own(3), "[^/]*$", "")
    merged = F.when(elsewhere | path.startswith("/"), path).when(path == "", own(3)).otherwise(
        F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), path))
    plain = F.when(merged.rlike(r"(^|/)\.\.?(/|$)"), _remove_dot_segments(merged, F.lit(True))).otherwise(merged)
    return F.concat(
        F.when(scheme != "", scheme).otherwise(own(1)), F.when(elsewhere, host).otherwise(own(2)), plain,
        F.when(elsewhere | (path != "") | (query != ""), query).otherwise(own(4)))


def address(url) -> Column:
    """A URL without its fragment and without any '/' at the end of its path."""
    return F.regexp_replace(F.regexp_replace(_c(url), "#.*$", ""), r"^([^?]*?)/+(\?.*)?$", "$1$2")


def site_of(url) -> Column:
    """Scheme and host of an absolute URL in lower case, such as 'https://site.example'."""
    return F.lower(F.regexp_extract(_c(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1))
