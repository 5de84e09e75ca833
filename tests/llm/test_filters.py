"""Language, quality, licence and toxicity scoring."""
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language, licenses, quality, toxicity


def test_language_of_held_out_texts_and_of_texts_without_letters():
    rng, words = random.Random(1), {"en": "the and of with", "de": "der und von mit", "fr": "le et de avec", "es": "el y del con"}
    text = lambda lang: " ".join(rng.choices(words[lang].split(), k=30))
    langs = [lang for lang in words for _ in range(20)]
    model = language.fit(np.stack([language.trigrams(text(lang)) for lang in langs]), langs)
    assert [p[0] for p in language.predict(model, [text(lang) for lang in langs])] == langs
    assert language.predict(model, [None, "", "12 ?"]) == [("und", 0.0)] * 3


def test_language_of_odd_rows(odd, none):
    model = language.train(odd)
    assert language.keep_known(odd, model).columns == odd.columns
    assert {r["doc_id"] for r in language.keep_known(odd, model).collect()} == {5, 6, 7, 8, None}
    assert language.keep_known(none, language.train(none)).count() == 0


@pytest.mark.parametrize("text, repeated", [("a b c a b c a", 7), ("x a b c y a b c", 6), ("a a a", 0), ("a a a a", 4), (None, 0)])
def test_repeated_passages(text, repeated):
    assert quality.measure(text)[4] == repeated


def test_binomial_bound_is_exact():
    from math import comb
    assert quality.chance_of_at_most(3, 200, 0.05) == pytest.approx(sum(comb(200, i) * 0.05 ** i * 0.95 ** (200 - i) for i in range(4)))
    assert quality.strictest_cutoff([0] * len(quality.CUTOFFS), 10, 0.02, 0.05) is None
    assert quality.strictest_cutoff([0, 0, 900] + [1000] * 17, 1000, 0.02, 0.05) == quality.CUTOFFS[1]


def test_quality_rules_learn_from_labels(spark):
    good = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "en", 1) for i in range(900)]
    bad = [(i, " ".join(f"w{i}x{k}###" for k in range(60)), "en", 0) for i in range(900, 910)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int")
    kept = quality.judge(docs, docs.select("doc_id", "quality"), rate=0.05).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(900))


def test_few_labels_suffice_and_natural_repetition_does_not_shield_symbols(spark):
    """Made-up documents: 240 good ones, of which some repeat lines, and junk with one symbol in ten characters."""
    words = lambda i, end="": [f"w{i}x{k}{end}" for k in range(60)]
    good = [(i, "\n".join(words(i)[:40] + ["same"] * 30) if i < 4 else " ".join(words(i)), "en", 1) for i in range(240)]
    bad = [(i, " ".join(words(i, "#")), "en", 0) for i in range(900, 910)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int")
    kept = quality.judge(docs, docs.select("doc_id", "quality")).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(240))


def test_quality_of_odd_rows(odd, none):
    labels = odd.select("doc_id", F.lit(1).alias("quality"))
    judged = quality.judge(odd, labels)
    assert judged.count() == odd.count() and judged.where("kept").count() == 0
    assert quality.keep_good(none, labels).columns == odd.columns


def test_licence_blocks_match_a_plain_search(spark):
    rng = random.Random(2)
    pool = sorted({w.decode() for _, t in licenses.TEMPLATES for w in licenses.words_of(t)})
    texts = [" ".join(rng.choices(["x"] * 5 + pool, k=70)) for _ in range(40)]
    texts += [f"{'pad ' * rng.randint(0, 150)}{t[1]} {'pad ' * 20}" for t in licenses.TEMPLATES]
    known = licenses.Templates(threshold=0.6)

    def plain(text):
        words, labels = licenses.words_of(text), set()
        for at in range(0, len(words) + known.step, known.step):
            block = {known.ids.get(w) for w in words[max(0, at - known.step):at + known.step]}
            labels |= {label for (label, ids), need in zip(known.rows, known.need) if len(block & set(ids)) >= need}
        return {a for a in labels if not any(set(a.split("-")) < set(b.split("-")) for b in labels)}

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: {x for x in r["labels"].split(",") if x} for r in licenses.scan_licenses(df, threshold=0.6, phrases={}).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_restricted_licences_are_not_called_free(spark):
    forms = {"Attribution 4.0": "cc-by", "Attribution-NonCommercial 4.0": "cc-by-nc", "Attribution-ShareAlike 4.0": "cc-by-sa", "Attribution-NoDerivatives 4.0": "cc-by-nd",
             "Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa"}
    texts = [f"{'pad ' * (i * 17)}This work is licensed under a Creative Commons {form} International License." for i, form in enumerate(forms)]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(forms.values())


def test_places_of_a_repeated_phrase_take_linear_time():
    scan = licenses.scanner(licenses.Templates(), licenses.PHRASES)()
    start = time.process_time()
    (found,) = scan(["mit license " * 90_000])
    assert found[:4] == (180_000, 90_000, 0, 179_998) and time.process_time() - start < 5


def test_licence_phrases(spark, odd, none):
    df = spark.createDataFrame([(1, "MIT License, mit-license! Smit license")], "doc_id long, text string")
    r = licenses.scan_licenses(df).first()
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (6, 2, 0, 2, "mit")
    assert licenses.scan_licenses(odd).count() == odd.count() and licenses.scan_licenses(none).count() == 0


def test_toxicity_gradients_and_held_out_texts():
    rng = np.random.default_rng(5)
    m = {k: v.astype(float) for k, v in toxicity.start_weights(1).items()}
    x, y, cost = rng.normal(size=(4, toxicity.WINDOW, 3)).astype(np.float32), np.array([0, 1, 1, 0.0]), np.full(4, 0.25)
    loss = lambda m: (cost * (np.logaddexp(0, z := toxicity.forward(m, x).astype(float)) - y * z)).sum()
    for k, g in toxicity.gradients(m, x, y, cost).items():
        at, up, down = tuple(rng.integers(0, n) for n in m[k].shape), {**m, k: m[k].copy()}, {**m, k: m[k].copy()}
        up[k][at] += 0.01
        down[k][at] -= 0.01
        assert g[at] == pytest.approx((loss(up) - loss(down)) / 0.02, abs=1e-4)
    draw = random.Random(3)
    text = lambda bad: " ".join([*draw.choices([f"word{i}" for i in range(99)], k=80), *["vile" + draw.choice("abcd")] * bad, *draw.choices([f"word{i}" for i in range(99)], k=20)])
    labels = [i % 5 == 0 for i in range(400)]
    score = toxicity.scorer(toxicity.fit([text(b) for b in labels], [int(b) for b in labels], 0.2))
    assert [s >= 0.3 for s in score([text(b) for b in labels])] == labels
    assert len(score([None, "", "?"])) == 3


def test_toxicity_of_odd_rows(odd):
    assert toxicity.train(odd, odd.select("doc_id", F.lit(0).alias("toxic"))) is None
    assert odd.select(toxicity.toxicity(None)(F.col("text")).alias("t")).where("t = 0").count() == odd.count()
