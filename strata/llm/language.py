"""Language identification in two steps: the family first, then the language within it.

Texts become counts of hashed letter trigrams over the whole text. A linear support vector machine for each family
picks the family; machines for each pair of its languages then vote, so closely related languages are separated by
what distinguishes exactly them.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text

#: Language codes by family; a code that is not listed forms its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "pl", "cs", "sk"),
}
SIZE = 2048
UNKNOWN = "und"

#: Bytes as letters: capitals lowered; digits, punctuation and white space become blanks.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigrams(text: str) -> np.ndarray:
    """Counts of the hashed trigrams of a whole text, as float32."""
    b = LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    b[1:][(b[:-1] == 0xC3) & (b[1:] >= 0x80) & (b[1:] < 0x9F)] += 32  # accented Latin capitals
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(21)
    return np.bincount(code, minlength=SIZE).astype(np.float32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Rows of square roots of counts at unit length, so that text length plays no part."""
    x = np.sqrt(counts)
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def support_vectors(x: np.ndarray, y: np.ndarray, rounds: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """Weights and offset of a linear machine with squared hinge loss; ``y`` is 1 or -1. Classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    weigh = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + 0.25 * (2 * (weigh * short * y) @ x - ridge * ahead)
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


def fit(counts: np.ndarray, langs: list[str], families: dict[str, tuple[str, ...]] = FAMILIES) -> dict:
    """The machines: ``family`` by name against the rest, ``pair`` by two languages of one family."""
    of = {code: name for name, codes in families.items() for code in codes}
    x, lang = scaled(counts), np.array(langs)
    family = np.array([of.get(code, code) for code in langs])
    names = sorted(set(family))
    model = {"members": {f: sorted(set(lang[family == f])) for f in names}, "pair": {}, "family": {}}
    if len(names) > 1:
        model["family"] = {f: support_vectors(x, np.where(family == f, 1, -1)) for f in names}
    for members in model["members"].values():
        for a, b in combinations(members, 2):
            own = (lang == a) | (lang == b)
            model["pair"][a, b] = support_vectors(x[own], np.where(lang[own] == a, 1, -1))
    return model


def predict(model: dict, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and confidence of each text: half at a machine's border, near 1 far from every border."""
    out = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if has_letter(t)]
    if not known or not model["members"]:
        return out
    x = scaled(np.stack([trigrams(texts[i]) for i in known]))
    margin = {kind: {k: x @ w[:-1] + w[-1] for k, w in model[kind].items()} for kind in ("family", "pair")}
    for row, i in enumerate(known):
        family, sure = next(iter(model["members"])), 9.0
        if len(margin["family"]) > 1:
            second, first = sorted((m[row], f) for f, m in margin["family"].items())[-2:]
            family, sure = first[1], (first[0] - second[0]) / 2
        votes = dict.fromkeys(model["members"][family], (0, 0.0))
        for (a, b), m in margin["pair"].items():
            if a in votes:
                won = a if m[row] >= 0 else b
                votes[won] = (votes[won][0] + 1, votes[won][1] + abs(float(m[row])))
        best = max(votes, key=lambda k: (votes[k], k))
        if votes[best][0]:
            sure = min(sure, votes[best][1] / votes[best][0])
        out[i] = best, float(1 / (1 + np.exp(-4 * sure)))
    return out


def train(labelled: DataFrame, per_language: int = 1000) -> dict:
    """Fit on ``labelled`` (doc_id, text, lang), null languages left out.

    About ``per_language`` documents of each language are used, picked by a hash of their id: their trigram counts
    are the only corpus data on the driver.
    """
    known = labelled.where("lang is not null")
    share = {r["lang"]: per_language / r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return fit(np.zeros((0, SIZE), np.float32), [])
    pick = F.lit(False)
    for lang, part in share.items():
        pick = pick | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1))
    count = per_text(lambda: lambda texts: [trigrams(t or "").astype(np.uint32).tobytes() for t in texts], T.BinaryType())
    rows = known.where(pick).select("lang", "doc_id", count(F.col("text")).alias("x")).toPandas().sort_values(["lang", "doc_id"])
    return fit(np.stack([np.frombuffer(x, np.uint32) for x in rows["x"]]).astype(np.float32) if len(rows) else np.zeros((0, SIZE), np.float32), list(rows["lang"]))


def language(model: dict):
    """Column function: struct of ``lang_pred`` and ``score`` for whole texts; ``und`` for null or letterless ones."""
    return per_text(lambda: lambda texts: predict(model, texts), T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def keep_known(docs: DataFrame, model: dict) -> DataFrame:
    """The documents whose text is in some language, with all their columns; a missing ``lang`` is filled in."""
    told = docs.select(F.struct(*docs.columns).alias("d"), language(model)(F.col("text")).alias("told")).where(F.col("told.lang_pred") != UNKNOWN)
    return told.select(*[(F.coalesce("d.lang", "told.lang_pred") if c == "lang" else F.col("d")[c]).alias(c) for c in docs.columns])
