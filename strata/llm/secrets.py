"""Secrets in text: credentials by their form, and random strings by how badly a tokenizer compresses them.

A tokenizer's vocabulary holds the pieces that people write often, so words and names take few tokens while a random
string falls apart into pieces of one or two characters. Runs of key characters with few characters a token are
reported, unless their form tells that they are a digest, a number, or an identifier made of words.
"""

import base64
import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text

#: Kinds found by form, in the order in which they are listed: pattern, group measured and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Texts without any of these hold no assignment.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
RANDOM = "random"
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Hexadecimal lengths of the MD5 and SHA families, and the form of UUIDs.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|sha(?:256|384|512)-[A-Za-z0-9+/]{43,86}={0,2})", re.I)
#: Words of three or more letters and numbers, joined or set apart: names, paths, dates, part numbers.
IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]+|[+/=_-]+)+")
#: The split pattern that the vocabulary was made with.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters encoded at a time, so that the time for a long run grows with its length only.
CHUNK = 256

SCAN = T.StructType([
    *[T.StructField(f"n_{kind}", T.LongType()) for kind in FORMS],
    T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
])


def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def by_form(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``FORMS`` and end of every credential that shows by its form."""
    found, low = [], text.lower()
    for k, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        if kind != "assign" or any(name in low for name in NAMES):
            found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def characters_per_token(encoding: tiktoken.Encoding, run: str) -> float:
    tokens = sum(len(encoding.encode_ordinary(run[i:i + CHUNK])) for i in range(0, len(run), CHUNK))
    return len(run) / tokens


def random_runs(encoding: tiktoken.Encoding, text: str, most: float) -> list[tuple[int, int]]:
    """Start and end of every run of key characters with at most ``most`` characters a token."""
    return [m.span() for m in RUN.finditer(text)
            if any(c.isdigit() for c in m[0]) and not DIGEST.fullmatch(m[0].strip("+/=_-")) and not IDENTIFIER.fullmatch(m[0])
            and characters_per_token(encoding, m[0]) <= most]


def scanner(path: str, most: float):
    def listed(spans: list) -> str:
        kinds = [*FORMS, RANDOM]
        return ",".join(f"{kinds[k]}:{start}:{end}" for start, k, end in spans)

    def make():
        encoding = vocabulary(path)

        def scan(text: str | None) -> tuple:
            text = text or ""
            base = by_form(text)
            starts, ends = [start for start, _, _ in base], [0, *accumulate((end for _, _, end in base), max)]
            more = [(start, len(FORMS), end) for start, end in random_runs(encoding, text, most) if ends[bisect_left(starts, end)] <= start]
            counts = [sum(k == kind for _, kind, _ in base) for k in range(len(FORMS))]
            return (*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(sorted(base + more)))

        return lambda texts: [scan(t) for t in texts]

    return make


def scan_secrets(docs: DataFrame, vocabulary_path: str, most: float = 2.0) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, the number of each kind found by form (n_assign, n_access, n_hex), base_sha256 (digest of their list) and
    spans: ``kind:start:end`` in code points by start, with random strings of at most ``most`` characters a token as a
    fourth kind where no other span lies. Null and empty texts have no spans. ``vocabulary_path`` names a file of
    tokens and ranks that every executor can read.
    """
    return docs.select("doc_id", per_text(scanner(vocabulary_path, most), SCAN)(F.col("text")).alias("s")).select("doc_id", "s.*")
