"""Toxicity of whole texts: a small bidirectional gated recurrent network with attention pooling, written in numpy.

Each word enters the network with how strongly the word itself, and its character sequences, speak for toxic texts in
the labelled sample; so inflected and unseen forms of known words still count. The network reads every window of a
text, each overlapping half of the next, and the most toxic window decides.
"""

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW, STEP = 32, 16
HIDDEN = 6
TABLE_BITS = 18
GRAMS = (3, 4, 5)
#: Words whose inputs a task remembers, and windows scored at a time.
KNOWN, BATCH = 1 << 19, 2048


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").lower().encode())


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table places of each word, and of all character sequences with the number of the word each is from."""
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    own = np.repeat(np.arange(len(words)), size)
    b = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    places, owners = [], []
    for n in GRAMS:
        if len(b) >= n:
            code = sum((b[k:len(b) - n + 1 + k] << np.uint64(8 * k) for k in range(n)), np.uint64(n) << np.uint64(56))
            inside = own[:len(code)] == own[n - 1:]
            places.append((code[inside] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS))
            owners.append(own[:len(code)][inside])
    whole = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) >> np.uint32(32 - TABLE_BITS)
    order = np.argsort(np.concatenate(owners), kind="stable")
    return whole, np.concatenate(places)[order].astype(np.int64), np.concatenate(owners)[order]


def counts(docs: list[list[bytes]], toxic: np.ndarray) -> np.ndarray:
    """Texts with each word and each character sequence, by label and table place; the last place counts all texts."""
    seen = np.zeros((2, 2, (1 << TABLE_BITS) + 1), np.float32)
    for words, label in zip(docs, toxic):
        seen[:, label, -1] += 1
        if words:
            whole, grams, _ = features(list(set(words)))
            seen[0, label, np.unique(whole)] += 1
            seen[1, label, np.unique(grams)] += 1
    return seen


def evidence(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that a text with a word, or a character sequence, is toxic, against those of any text.

    Two texts with the usual share of toxic ones are added to each count, so that what was seen once says little.
    """
    share = seen[:, :, -1:] / seen[:, :, -1:].sum(1, keepdims=True)
    odds = np.log((seen + 2 * share) / share)
    return odds[0, 1] - odds[0, 0], odds[1, 1] - odds[1, 0]


def inputs(words: list[bytes], tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Network inputs of words: evidence of the word, and the strongest and the mean of its character sequences."""
    whole, grams, owner = features(words)
    odds, starts = tables[1][grams], np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.diff(np.append(starts, len(owner)))
    return np.stack([tables[0][whole], np.maximum.reduceat(odds, starts), np.add.reduceat(odds, starts) / count], 1).astype(np.float32) / 3


def windows(n: int) -> np.ndarray:
    """Word numbers of all overlapping windows of a text of ``n`` words; -1 after its end."""
    starts = np.arange(0, max(1, n - WINDOW + STEP), STEP)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < n, at, -1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def start_weights(seed: int = 0) -> dict[str, np.ndarray]:
    """Gates are in the order update, reset, candidate; the first axis is the reading direction."""
    rng, h = np.random.default_rng(seed), HIDDEN
    draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
    return {"w": draw(2, 3, 3 * h), "u": draw(2, h, 3 * h), "b": np.zeros((2, 1, 3 * h), np.float32), "attend": draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32)}


def forward(m: dict, x: np.ndarray, keep: bool = False):
    """Logits of windows ``x`` (n, WINDOW, 3); with ``keep`` also what the backward pass needs."""
    h, n = HIDDEN, len(x)
    both = np.stack([x, x[:, ::-1]])
    gates = np.matmul(both.reshape(2, -1, 3), m["w"]).reshape(2, n, WINDOW, 3 * h) + m["b"][:, :, None]
    state, states, steps = np.zeros((2, n, h), np.float32), np.empty((2, n, WINDOW, h), np.float32), []
    for t in range(WINDOW):
        g, r = gates[:, :, t], np.matmul(state, m["u"])
        zr = sigmoid(g[..., :2 * h] + r[..., :2 * h])
        z, reset = zr[..., :h], zr[..., h:]
        new = 2 * sigmoid(2 * (g[..., 2 * h:] + reset * r[..., 2 * h:])) - 1
        if keep:
            steps.append((state, z, reset, new, r[..., 2 * h:]))
        state = new + z * (state - new)
        states[:, :, t] = state
    joined = np.concatenate([states[0], states[1][:, ::-1]], 2)
    weight = joined @ m["attend"]
    weight = np.exp(weight - weight.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    pooled = np.matmul(weight[:, None], joined)[:, 0]
    logit = pooled @ m["out"] + m["bias"][0]
    return (logit, both, steps, joined, weight, pooled) if keep else logit


def gradients(m: dict, x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss of windows ``x`` with labels ``y``."""
    h = HIDDEN
    logit, both, steps, joined, weight, pooled = forward(m, x, True)
    d = cost * (sigmoid(logit) - y)
    out = {k: np.zeros_like(v) for k, v in m.items()}
    out["out"], out["bias"] = d @ pooled, d.sum(keepdims=True)
    d_pool = d[:, None] * m["out"]
    d_weight = np.matmul(joined, d_pool[:, :, None])[..., 0]
    d_weight = weight * (d_weight - (weight * d_weight).sum(1, keepdims=True))
    out["attend"] = np.einsum("nt,nth->h", d_weight, joined)
    d_joined = weight[..., None] * d_pool[:, None] + d_weight[..., None] * m["attend"]
    d_states = np.stack([d_joined[..., :h], d_joined[:, ::-1, h:]])
    carry = np.zeros_like(steps[0][0])
    for t in reversed(range(WINDOW)):
        state, z, reset, new, r = steps[t]
        carry = carry + d_states[:, :, t]
        d_new = carry * (1 - z) * (1 - new * new)
        d_gates = np.concatenate([carry * (state - new) * z * (1 - z), d_new * r * reset * (1 - reset), d_new], 2)
        d_r = np.concatenate([d_gates[..., :2 * h], d_new * reset], 2)
        out["w"] += np.matmul(both[:, :, t].transpose(0, 2, 1), d_gates)
        out["b"] += d_gates.sum(1, keepdims=True)
        out["u"] += np.matmul(state.transpose(0, 2, 1), d_r)
        carry = carry * z + np.matmul(d_r, m["u"].transpose(0, 2, 1))
    return out


def descend(m: dict, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.01, seed: int = 0) -> None:
    """Improve the weights in place with Adam, each step on half toxic and half other windows."""
    rng = np.random.default_rng(seed)
    sides, mean, square = [np.flatnonzero(y == k) for k in (0, 1)], {k: 0 for k in m}, {k: 0 for k in m}
    for step in range(1, steps + 1):
        own = np.concatenate([rng.choice(side, 128) for side in sides])
        for k, g in gradients(m, x[own], y[own], np.full(len(own), 1 / len(own), np.float32)).items():
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g * g
            m[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


def window_inputs(docs: list[list[bytes]], tables: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of all windows of the texts, and the first window of each text."""
    known = {w: i for i, w in enumerate(sorted(set().union(*docs)))}
    values = np.vstack([inputs(list(known), tables), np.zeros((1, 3), np.float32)]) if known else np.zeros((1, 3), np.float32)
    at = [np.append(np.fromiter(map(known.__getitem__, d), np.int64, len(d)), -1)[windows(len(d))] for d in docs]
    size = np.fromiter(map(len, at), np.int64, len(at))
    return values[np.concatenate(at)], np.cumsum(size) - size


def fit(texts: list[str], toxic: list[int], share: float) -> dict | None:
    """Train on labelled texts. ``share``: how much of the corpus is toxic, whatever the sample holds."""
    y, docs = np.array(toxic, np.int64), [words_of(t) for t in texts]
    # Evidence for one half of the texts comes from the other, as it will for texts never seen.
    half = np.arange(len(docs)) % 2
    seen = [counts([d for d, h in zip(docs, half) if h == k], y[half == k]) for k in (0, 1)]
    if not min(s[0, label, -1] for s in seen for label in (0, 1)):
        return None
    parts = [window_inputs([d for d, h in zip(docs, half) if h == k], evidence(seen[1 - k])) for k in (0, 1)]
    x = np.concatenate([p[0] for p in parts])
    first = np.concatenate([parts[0][1], parts[1][1] + len(parts[0][0])])
    y = np.concatenate([y[half == 0], y[half == 1]])
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    m, score = start_weights(), x[:, :, :2].max((1, 2))
    for steps in (240, 160, 160):  # a toxic text need not be toxic throughout: learn from its worst window so far
        top = np.lexsort((score, owner))[np.append(first[1:], len(x)) - 1]
        descend(m, x[top], y[np.arange(len(y))].astype(np.float32), steps)
        score = np.concatenate([forward(m, x[i:i + BATCH]) for i in range(0, len(x), BATCH)])
    worst = np.maximum.reduceat(score, first).astype(float)
    cost = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    design, fitted = np.stack([worst, np.ones(len(worst))], 1), np.array([1.0, 0.0])
    for _ in range(25):  # logistic regression of the label on the worst window, at the corpus's share
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        slope = design.T @ (cost * (p - y)) + 0.1 * (fitted - [1, 0])
        fitted = fitted - np.linalg.solve((design.T * (cost * p * (1 - p))) @ design + 0.1 * np.eye(2), slope)
    scale, shift = fitted.tolist()
    return {"net": m, "tables": evidence(seen[0] + seen[1]), "scale": scale, "shift": shift}


def scorer(model: dict | None):
    """Function from whole texts to toxicity between 0 and 1."""
    known: dict[bytes, int] = {}
    values = np.zeros((1, 3), np.float32)

    def score(texts: list[str | None]) -> list[float]:
        nonlocal values
        if model is None:
            return [0.0] * len(texts)
        docs = [words_of(t) for t in texts]
        if new := set().union(*docs).difference(known):
            if len(known) + len(new) > KNOWN:
                known.clear()
                new, values = set().union(*docs), values[:1]
            new = list(new)
            known.update(zip(new, range(len(values), len(values) + len(new))))
            values = np.vstack([values, inputs(new, model["tables"])])
        at = [np.append(np.fromiter(map(known.__getitem__, d), np.int64, len(d)), 0)[windows(len(d))] for d in docs]
        size = np.fromiter(map(len, at), np.int64, len(at))
        at = np.concatenate(at)
        logit = np.concatenate([forward(model["net"], values[at[i:i + BATCH]]) for i in range(0, len(at), BATCH)])
        worst = np.maximum.reduceat(logit, np.cumsum(size) - size).astype(float)
        return (1 / (1 + np.exp(-np.clip(model["scale"] * worst + model["shift"], -30, 30)))).tolist()

    return score


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500, longest: int = 50_000) -> dict | None:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic); None unless both classes occur often enough.

    About ``per_class`` texts of each class, of at most ``longest`` characters, are used, picked by a hash of their id.
    Only this sample reaches the driver.
    """
    count = {r["toxic"]: r["n"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(count) < 2:
        return None
    part = F.when(F.col("toxic") == 1, per_class / count[1]).otherwise(per_class / count[0])
    picked = labels.where("toxic in (0, 1)").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)).select("doc_id", "toxic")
    # At most about twice per_class rows of two numbers: small enough for every executor.
    rows = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(picked), "doc_id").toPandas().sort_values("doc_id")
    return fit(list(rows["text"]), [int(t) for t in rows["toxic"]], count[1] / (count[0] + count[1]))


def toxicity(model: dict | None):
    """Column function: toxicity of whole texts, 0 to 1. Null and empty texts are scored as a text without words."""
    return per_text(lambda: scorer(model), T.DoubleType())
