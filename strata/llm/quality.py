"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule rejects a document when one of its measures exceeds a cutoff. Labelled holdout documents choose the cutoffs
of all rules for each stratum: along a fixed sequence of cutoff sets, each stricter than the last, every set is tested
as a whole with the exact binomial distribution, and the strictest one before the first failure is taken. Rejecting good
documents more often than the allowed rate is then unlikely for all strata together, since the error probability is
divided among them (Bonferroni); testing in a fixed order costs no further division. With the default rate and four
strata about 220 good labels prove a set; a stratum with too few to prove any has the base rule alone.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import per_text, written

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = string.ascii_uppercase.encode()
MIN_WORDS = 50

MEASURES = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts")])

#: Rules: the measured share that rejects a document when it is above the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "exclamations": ("n_shouts", "n_words"),
}
#: Cutoffs from mild to strict.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
#: How far each rule is tightened, one after the other. What prose hardly ever has comes first, so that repetition or
#: emphasis in good documents of a stratum does not end the sequence before symbols are judged strictly.
ORDER = (("symbols", 0.01), ("exclamations", 0.1), ("capitals", 0.1), ("repeated_lines", 0.3), ("repeated_words", 0.3), ("exclamations", 0.01))


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one whole text; all 0 for a null one."""
    text = text or ""
    words = text.encode().split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), -1
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    capitals = len(text.encode()) - len(text.encode().translate(None, CAPITALS))
    return (n, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines), capitals, text.count("!"))


measures = per_text(lambda: lambda texts: [measure(t) for t in texts], MEASURES)


def share(measured: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.coalesce(measured[part] / F.nullif(measured[whole], F.lit(0)), F.lit(0.0))


def base_failed(measured: Column) -> Column:
    """Too few words, or more than half of them in repeated three-word passages."""
    return (measured["n_words"] < MIN_WORDS) | (100 * measured["n_repeat_words"] > 50 * measured["n_words"])


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """Binomial probability of ``k`` or fewer hits among ``n``, for k below the mean."""
    log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    term = total = math.exp(log)
    for i in range(k, 0, -1):
        term *= i * (1 - rate) / ((n - i + 1) * rate)
        total += term
        if term < 1e-12 * total:
            break
    return total


def cutoff_sets() -> list[dict[str, float]]:
    """Cutoffs of all rules from mild to strict; each set rejects whatever the one before it does."""
    sets = [dict.fromkeys(RULES, CUTOFFS[0])]
    for rule, limit in ORDER:
        sets += [sets[-1] | {rule: c} for c in CUTOFFS if limit <= c < sets[-1][rule]]
    return sets


def strictest_cutoff(rejected: list[int], n: int, rate: float, error: float, cutoffs: Sequence = CUTOFFS):
    """The last of ``cutoffs``, from mild to strict, proven to reject at most ``rate`` of good documents; None if none is.

    ``rejected``: how many of the ``n`` good holdout documents each cutoff rejects.
    """
    found = None
    for cutoff, k in zip(cutoffs, rejected):
        if k >= rate * n or chance_of_at_most(k, n, rate) > error:
            break
        found = cutoff
    return found


def calibrate(measured: DataFrame, labels: DataFrame, rate: float = 0.02, error: float = 0.05) -> dict[str, dict[str | None, float]]:
    """Cutoffs by rule and stratum from ``measured`` (doc_id, stratum, m) and ``labels`` (doc_id, quality).

    ``rate``: the share of good documents (quality 1) that all rules together may reject in a stratum; ``error``: the
    probability that this is exceeded anywhere. All labelled documents that pass the base rule count. Only counts for
    each stratum and cutoff set reach the driver. Without labels no rule applies.
    """
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi").where(~base_failed(F.col("m")))
    sets = cutoff_sets()
    steps = F.array(*[F.struct(*[F.lit(c).alias(rule) for rule, c in s.items()]) for s in sets])
    shares = good.select("stratum", F.struct(*[share(F.col("m"), rule).alias(rule) for rule in RULES]).alias("s"))
    passes = F.filter(steps, lambda step: reduce(and_, [F.col("s")[rule] <= step[rule] for rule in RULES]))
    strata: dict[str | None, list[int]] = {}
    for row in shares.groupBy("stratum", F.size(passes).alias("passed")).count().collect():
        strata.setdefault(row["stratum"], [0] * (len(sets) + 1))[row["passed"]] = row["count"]
    cutoffs = {rule: {} for rule in RULES}
    for name, counts in strata.items():
        found = strictest_cutoff(list(accumulate(counts[:-1])), sum(counts), rate, error / len(strata), sets)
        for rule, cutoff in (found or {}).items():
            cutoffs[rule][name] = cutoff
    return cutoffs


def rejected(measured: Column, stratum: Column, cutoffs: dict[str, dict[str | None, float]]) -> Column:
    """Whether the base rule or a calibrated rule rejects a document."""
    fails = base_failed(measured)
    for rule, by_stratum in cutoffs.items():
        for name, cutoff in by_stratum.items():
            fails = fails | (stratum.eqNullSafe(F.lit(name)) & (share(measured, rule) > cutoff))
    return fails


def judge(docs: DataFrame, labels: DataFrame, rate: float = 0.02, error: float = 0.05) -> DataFrame:
    """``doc_id``, ``m`` (all measures), ``base_failed`` and ``kept`` of every row of ``docs`` (doc_id, text, lang).

    The language is the stratum; null is one of its own. Null and empty texts have no words and fail the base rule.
    """
    measured = written(docs.select("doc_id", F.col("lang").alias("stratum"), measures(F.col("text")).alias("m")), "quality-measures")
    cutoffs = calibrate(measured, labels, rate, error)
    return measured.select("doc_id", "m", base_failed(F.col("m")).alias("base_failed"), (~rejected(F.col("m"), F.col("stratum"), cutoffs)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, rate: float = 0.02, error: float = 0.05) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Texts are measured a second time instead of being shuffled to meet the verdict on their doc_id.
    """
    cutoffs = calibrate(docs.select("doc_id", F.col("lang").alias("stratum"), measures(F.col("text")).alias("m")), labels, rate, error)
    judged = docs.select(F.struct(*docs.columns).alias("d"), measures(F.col("text")).alias("m"))
    return judged.where(~rejected(F.col("m"), F.col("d.lang"), cutoffs)).select("d.*")
