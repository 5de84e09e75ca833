"""Sharding, mixing, packing, near duplicates and revisits."""
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing, packing, revisits, sharding, simhash, vectors
from strata.llm.queries import TOKENIZER


def test_differencing_keeps_sums_and_balances():
    parts = np.zeros((300, 8), np.int64)
    parts[:, -1] = np.random.default_rng(0).integers(1, 5000, 300)
    went, sums = sharding.difference(parts)
    placed = np.zeros(8, np.int64)
    np.add.at(placed, went[:, -1], parts[:, -1])
    assert (placed == sums).all() and sums.max() - sums.min() <= 5


def test_shards_of_odd_rows(odd, none):
    rows = sharding.shard(odd, 4, chunk=3).toPandas()
    assert len(rows) == odd.count() and rows.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharding.shard(none, 4).count() == 0


def test_mix_meets_targets_to_the_word(spark, odd, none):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 5 else None) for i in range(200)], "doc_id long, text string, source string")
    rows = mixing.plan(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = rows.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.taken - by.target).abs().max() <= 0.5 and by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (rows.taken <= 2 * rows["size"]).all() and (by.target <= 2 * by["size"]).all()
    mixed = mixing.mix(docs)
    words = mixed.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("words")).toPandas().set_index("source").words
    assert mixed.columns == docs.columns and mixed.join(docs, docs.columns, "left_anti").where("source is not null").isEmpty()
    # Whole documents: no source is further from its target than half of its longest one.
    assert (words.sort_index() - by.target.sort_index()).abs().max() <= 3.5 + 0.5
    assert mixing.plan(odd).count() == odd.count() and mixing.mix(odd).columns == odd.columns and mixing.plan(none).count() == 0


def test_repeated_rows_are_mixed_once_each(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x", 1), (1, "a b c d", "x", 2), (None, "e f g h", "x", 3), (1, "other text of one", "x", 4)], "doc_id long, text string, source string, size int")
    uses = mixing.mix(docs, amount=2.0).groupBy("size").count().collect()
    assert {r["size"]: r["count"] for r in uses} == {1: 2, 2: 2, 3: 2, 4: 2}


def test_source_without_words_leaves_the_others_their_mix(spark):
    docs = spark.createDataFrame([(1, "a b c", "a"), (2, "d e", "b"), (3, "", "c"), (4, None, "c"), (5, " \n", "c")], "doc_id long, text string, source string")
    rows = {r["doc_id"]: r for r in mixing.in_training_order(mixing.plan(docs)).collect()}
    assert rows[1]["taken"] and rows[2]["taken"] and all(rows[i]["taken"] == 0 and rows[i]["passes"] == [] for i in (3, 4, 5))
    assert {r["doc_id"] for r in mixing.mix(docs).collect()} == {1, 2}


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        at = sorted(rng.sample(range(1, 80), rng.randint(1, 30)))
        window, cost = max(12, *np.diff([0, *at])), {a: rng.choice([0, 3, 9]) for a in at}
        best = {0: 0}
        for a in at:
            best[a] = min(best[b] + window - (a - b) + cost[a] for b in best if a - b <= window)
        cuts = packing.cut(at, list(cost.values()), window)
        assert sum(window - (b - a) + cost[b] for a, b in zip([0, *cuts], cuts)) == best[at[-1]]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_ids_equal_those_of_whole_texts(tokenizer):
    words, rng = packing.Tokens(tokenizer), random.Random(4)
    letters = "aàéÉßΣσς 'sdtWẘ́ \x1c\x85\t\n\r  1٣二.!?<|#İABC\x01"
    texts = [None, "", "x<|endoftext|>Y", *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000))]
    assert [g.tolist() for g in words.encode(texts)] == [words.tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END] for t in texts]


def test_packing_of_odd_rows(odd, none, tokenizer):
    rows = packing.pack(odd.where("doc_id is not null").dropDuplicates(["doc_id"]).coalesce(1), tokenizer, 64).toPandas()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").doc_tokens.first()).all()
    for _, g in rows.groupby("sequence_id"):
        assert (g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 64
    assert packing.pack(odd, tokenizer).count() >= odd.count() and packing.pack(none, tokenizer).count() == 0


def test_sequences_follow_the_order_of_a_mix_in_several_files(spark, scratch, tokenizer):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(if(id < 10, 5, 100 * id)))").alias("text"))
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/mix")
    rows = corpus_pipeline.packed(spark, spark.read.parquet(f"{scratch}/mix"), scratch).orderBy("sequence_id", "offset").collect()
    order = [r["doc_id"] for r in rows if r["start"] == 0]
    assert order == list(range(40))


def test_fingerprint_is_the_majority_of_shingle_bits():
    for n in (0, 1, 3, 4, 5, 40):
        words = random.Random(n).choices("aBcdÉf", k=n)
        low = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        hashes = [xxhash.xxh64_intdigest(" ".join(low[i:i + 4]), 42) for i in range(max(1, n - 3))] if n else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(" \n".join(words), 4) % 2 ** 64 == want


@pytest.mark.parametrize("n", [1, 2, 9, 70, 1500])
def test_gray_index_finds_all_links(n):
    rng = np.random.default_rng(n)
    fp, key = rng.integers(0, 2 ** 63, n // 10 + 1, dtype=np.uint64)[rng.integers(0, n // 10 + 1, n)].copy(), rng.integers(0, 3, n)
    for _ in range(4):
        fp ^= np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
    order = np.lexsort((simhash.gray_rank(fp), key))
    fp, key = fp[order], key[order]
    a, b = np.nonzero((np.bitwise_count(fp[:, None] ^ fp) <= 4) & (key[:, None] == key))
    assert (simhash.close_groups(key, fp, 4) == simhash.roots(n, a, b)).all()


def test_near_duplicates_of_odd_rows(odd, none):
    rows = simhash.near_duplicates(odd).toPandas()
    group = rows.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id").component_id
    assert len(rows) == odd.count() and group[7] == group[6] == 6 and group[1] == group[2] == group[3] == 1
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 8]
    assert simhash.near_duplicates(none).count() == 0


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=40)) for _ in range(3)]
    rows = [(5, texts[0]), (5, texts[1]), (4, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0])]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], texts.index(r["text"])) for r in kept.collect()} == {(5, 0), (4, 1), (None, 2)} and kept.count() == 3


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 32))
    x = np.concatenate([base, base[:100] + rng.normal(size=(100, 32)) * 0.2, base[:3].repeat(40, 0) + rng.normal(size=(120, 32)) * 0.05, base[:5]])
    label = np.arange(len(x)) % 2
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, base[0].tolist(), None), (904, [1.0, None], 0), (905, [], 1)]
    df = spark.createDataFrame([(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + odd, "vec_id long, embedding array<float>, label int")
    rows = vectors.near_vectors(df).toPandas().set_index("vec_id").sort_index()
    x = x.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    assert (rows.n_links[:900].head(len(x)) <= links).all() and rows.n_links.sum() >= 0.95 * links.sum()
    assert (rows.n_links[900:] == 0).all() and rows.kept[900:].all()
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_links_inside_a_large_group_of_distinct_near_copies(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4500, 64))
    x[::3] = x[0] + rng.normal(size=(1500, 64)) * np.linalg.norm(x[0]) / 8 * 0.27
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    rows = vectors.near_vectors(df, pivots=1024).toPandas().set_index("vec_id").sort_index()
    x = x.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93).sum(1) - 1
    assert links.sum() > 500_000 and (rows.n_links <= links).all() and rows.n_links.sum() >= 0.95 * links.sum()


def test_revisits_take_the_latest_earlier_response(spark):
    full, none = [("etag", '"1"'), ("content-length", "5"), ("age", "1")], []
    rows = [
        (1, "response", "http://www.A.example/x/", 10, 200, full, "old"), (2, "response", "https://a.example/x#top", 20, 200, full, "new"),
        (3, "revisit", "http://a.example/x?utm_source=q", 20, 304, [("etag", 'W/"1"'), ("content-length", "0"), ("age", "9")], ""),
        (4, "revisit", "a.example/x", 10 ** 12, 304, [("etag", '"2"')], ""), (5, "revisit", "a.example/y", 30, 304, none, ""),
        (6, "revisit", "a.example/x", 10 ** 12, 304, [("etag", '"1"')], ""), (7, "response", "a.example/x", 25, 500, full, "broken"),
    ]
    schema = "record_id long, type string, url string, at long, status int, headers array<struct<name string, value string>>, body string"
    df = spark.createDataFrame(rows, schema.replace("name string, value string", "name: string, value: string")).withColumn("digest", F.lit(None).cast("string"))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r["outcome"], r["response_id"], r["body"]) for k, r in got.items()} == {
        3: ("resolved", 1, "old"), 4: ("changed", 2, None), 5: ("no_response", None, None), 6: ("resolved", 2, "new")}
    assert dict(tuple(h) for h in got[3]["headers"]) == {"etag": 'W/"1"', "content-length": "5", "age": "9"}


def test_archive_records_are_parsed(spark):
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2026-01-01T00:00:01Z\r\n\r\nHTTP/1.1 200 OK\r\nETag: \"1\"\r\n\r\nhello\r\n\r\nyou"
    df = spark.createDataFrame([(1, record), (2, None), (3, ""), (4, "junk")], "record_id long, record string")
    (r,) = revisits.parse_records(df).collect()
    assert (r["type"], r["status"], r["body"], [tuple(h) for h in r["headers"]]) == ("response", 200, "hello\r\n\r\nyou", [("etag", '"1"')])
