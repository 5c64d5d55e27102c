"""Corpus operators against the libraries they must agree with, brute force, or held-out labels.

All texts, vectors and labels written here are made up for the tests.
"""

from __future__ import annotations

import os
import tracemalloc
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payerlake.llm import bpe, fingerprints, language_id, learning, mixing, near_copies, quality, token_counts, toxicity, vector_join
from payerlake.plans.staging import Stager

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "Don't STOP, I'LL go!", "naïve ΑΣ İstanbul 🙂", "x<|endoftext|>y", "\x00 \x1c ab", "word " * 30_000, "a" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows, and columns whose names operators also use."""
    rows = [(k if k != 3 else None, t, "en" if k % 2 else None, None if k == 5 else "web", 7) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id bigint, text string, lang string, source string, score int")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_tokenizers_library(odd_documents, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = odd_documents.select(F.col("text").alias("kept"), "text", F.lit(1).alias("ids")).transform(bpe.encode_documents, path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        want = library.encode(row.kept or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False)


def test_marks_of_all_unicode_versions_are_encoded_alike(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, bpe.TOKENIZER_FILE)
    library, random = Tokenizer.from_file(path), np.random.default_rng(3)
    marks = [chr(c) for c in range(0x110000) if unicodedata.combining(chr(c))]
    texts = ["a" + m + str(n) for m in marks for n in random.choice(marks, 4)]
    texts += ["".join(map(chr, random.choice([*range(0x20, 0xD800), *range(0xE000, 0x20000)], 12))) for _ in range(5000)]
    with open(path, encoding="utf-8") as f:
        ids = bpe.Bpe(f.read()).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library_and_are_reused(odd_documents, tokenizers, tmp_path):
    import sentencepiece

    path, cache = os.path.join(tokenizers, token_counts.TOKENIZER_FILE), str(tmp_path / "cache")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = Counter(tuple(r) for r in token_counts.count_tokens(odd_documents, path, cache).collect())
    texts = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    assert got == Counter((i, len(t.encode()), len(library.encode(t))) for i, t in texts)
    stored = odd_documents.sparkSession.read.parquet(cache)
    assert stored.count() == len({t for _, t in texts})
    token_counts.count_tokens(odd_documents, path, cache)
    assert stored.sparkSession.read.parquet(cache).count() == len({t for _, t in texts})


def test_prefix_hashes_find_common_extensions_and_likeness(spark):
    words = " ".join(f"w{k}" for k in range(400))
    rows = spark.createDataFrame([(words, words), (words, words[:-500] + "x" * 500), (words, "other words altogether"), ("", ""), ("abc", "abd")], "a string, b string")
    near = rows.select(fingerprints.common_prefix("a", "b").alias("prefix"), fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    got = near.select("prefix", fingerprints.likeness("a", "b").alias("near")).collect()
    assert [r.prefix for r in got] == [len(words), len(words) - 500, 0, 0, 2]
    assert got[0].near == got[3].near == 1 and got[2].near == got[4].near == 0 and 0.6 < got[1].near < 0.95


def test_mix_meets_targets(odd_documents):
    mixed = mixing.mix_sources(odd_documents).cache()
    assert mixed.count() == odd_documents.count()
    per = mixed.groupBy("source").agg(F.sum(F.aggregate("draws", F.lit(0).cast("bigint"), lambda n, d: n + d["words"])).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size")).collect()
    assert all(r.taken == int(r.target) <= 2 * r.size for r in per) and {r.source for r in per} == {"web", None}
    assert mixing.mix_sources(odd_documents).exceptAll(mixed).isEmpty()


def test_mixed_documents_are_whole(spark):
    rows = spark.createDataFrame([(k, f"w{k} " * (50 + k), f"source {k % 3}") for k in range(30)], "doc_id bigint, text string, source string")
    mixed = mixing.mixed_documents(rows).drop("shard").cache()
    assert mixed.join(rows, rows.columns, "left_anti").isEmpty()
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    targets = {r.source: r.target for r in mixing.mix_sources(rows).select("source", "target").distinct().collect()}
    assert all(abs(words[s] - target) <= 41 for s, target in targets.items())


def test_repeated_rows_are_mixed_one_by_one(spark):
    """Three equal rows and columns named like those that the mix uses itself."""
    rows = spark.createDataFrame([(1, "one two three", "a", 5, 6, 7)] * 3 + [(k, f"w{k} x", "b", 5, 6, 7) for k in range(2, 40)], "doc_id bigint, text string, source string, size int, draw int, shard int")
    draws = {r.doc_id: r.n for r in mixing.mix_sources(rows).groupBy("doc_id").agg(F.sum(F.size(F.filter("draws", lambda d: d["words"] * 2 >= F.col("size")))).alias("n")).collect()}
    mixed = mixing.mixed_documents(rows)
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {k: n for k, n in draws.items() if n}
    assert set(mixed.columns) == set(rows.columns) and mixed.where("size != 5").isEmpty()


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 100, "b": 5000, "c": 300, "d": 0, "e": 900, "f": 40}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    weights = dict(zip(sizes, (3, 1, 2, 3, 1, 2)))
    want, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if full else level * weights[s] for s in (full or free)}
        left, free = left - sum(2 * sizes[s] for s in full), free - full if full else set()
    assert got == pytest.approx(want)


def test_splitting_tree_deals_every_block_once(spark):
    quotas = mixing.split_quotas(spark.createDataFrame([(1, 50), (2, 7), (3, 100), (4, 0)], "source_id int, blocks bigint"), 5, 3).collect()
    shards, sources = Counter(), Counter()
    for r in quotas:
        shards[r.shard] += r.blocks
        assert r.first == sources[r.source_id] or r.shard
        sources[r.source_id] += r.blocks
    assert sources == {1: 50, 2: 7, 3: 100} and set(shards.values()) <= {31, 32}


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    vectors = [(k, (centres[k % 40] + random.normal(0, 0.05 * (k % 4), 16)).tolist(), k % 3) for k in range(600)]
    vectors += [(700, vectors[5][1], 2), (701, vectors[5][1], None), (702, None, 1), (703, [0.0] * 16, 1), (704, [float("nan")] * 16, 1), (705, [1.0, None], 1), (706, [], 1)]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_join.link_vectors(frame).collect()}
    valid = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in vectors if i <= 700]
    links = {i: {j for j, w, h in valid if i != j and g == h and v @ w >= 0.98} for i, v, g in valid}
    least = {i: i for i, *_ in vectors}
    for _ in range(20):
        least |= {i: min([least[i], *(least[j] for j in near)]) for i, near in links.items()}
    assert got == {i: (len(links.get(i, ())), least[i]) for i in least}


def test_near_copies_equal_brute_force(spark):
    random = np.random.default_rng(4)
    base = [[f"w{n}" for n in random.integers(0, 500, 80)] for _ in range(12)]
    texts = [" ".join(b[:k] + ["new"] * (k % 3 > 0) + b[k:]) for b in base for k in (0, 20, 41, 60)] + ["", None, "one", "One!", "?"]
    rows = list(enumerate(texts))
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    want = {k: 4 * (k // 4) if k < 48 else k for k, _ in rows} | {51: 50}
    assert got == want


def test_texts_with_a_common_passage_pair_only_if_similar(spark):
    """Every text holds the same 60 words and 20 or 5 of its own; only those with 5 are near copies."""
    passage = " ".join(f"common{k}" for k in range(60))
    rows = [(k, " ".join(f"own{k}x{j}" for j in range(20 if k < 60 else 5)) + " " + passage) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {k: k if k < 60 else 60 for k in range(120)}
    bags = docs.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("class"), near_copies.shingle_bag("text").alias("bag"))
    pairs = near_copies.similar_pairs(bags, Stager(spark), 0.8).distinct().collect()
    assert {tuple(r) for r in pairs} == {(a, b) for a in range(60, 120) for b in range(a + 1, 120)}


def test_quality_votes_on_each_text_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.arrow_udf("int")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            seen.add(len(texts))
            yield pa.array([k % 2 for k in range(len(texts))], pa.int32())

    monkeypatch.setattr(quality, "vote_pattern", counted)
    quality.learn_quality(spark.range(40).select(F.concat(F.lit("a short text, number "), "id").alias("text")))
    assert seen.value == 40


@pytest.mark.parametrize("operator", [quality.learn_quality, lambda d: toxicity.learn_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")))])
def test_classifiers_learn_from_odd_or_no_rows(odd_documents, operator):
    assert operator(odd_documents) and operator(odd_documents.limit(0))


def test_samples_hold_repeated_texts_once(spark):
    for k in range(8):
        copies = spark.range(3000).select(F.lit(f"text {k}, repeated").alias("text"), F.lit("a").alias("lang"))
        rows = copies.union(spark.range(500).select(F.concat(F.lit("other "), "id"), F.lit("b")))
        picked = learning.pick_texts(rows, "lang", "text", F.col("text"), 100).collect()
        assert [r.stands_for for r in picked if r.lang == "a"] == [3000]
        assert 50 < len(picked) < 160 and sum(r.stands_for for r in picked) == pytest.approx(3500)
    assert quality.learn_quality(copies, most_texts=10)


def test_empty_tables_give_empty_results(odd_documents):
    none = odd_documents.limit(0)
    assert mixing.mix_sources(none).isEmpty() and near_copies.near_copy_classes(none).isEmpty() and language_id.identify_languages(none, none).isEmpty()
    assert vector_join.link_vectors(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(1).alias("label"))).isEmpty()


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = language_id.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    toxic = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    assert toxic.select(F.avg((F.col("toxic") == F.col("predicted")).cast("double"))).first()[0] > 0.85
    good = quality.document_quality(spark, sf001).join(labels, "doc_id")
    assert good.select(F.avg((F.col("quality") == F.col("keep").cast("int")).cast("double"))).first()[0] > 0.95


def test_fitting_quality_needs_far_less_memory_than_a_full_matrix():
    texts = 2000

    def found():
        for k in range(texts):
            shares = np.zeros(quality.BUCKETS + len(quality.HEURISTICS), np.float16)
            shares[k % 40 : quality.BUCKETS : 100] = 0.02
            shares[quality.BUCKETS :] = quality.LEVELS * np.arange(len(quality.HEURISTICS))
            yield shares.tobytes(), float(k % 40 < 20), 1.0

    tracemalloc.start()
    scorer = quality.fit_scorer(found(), texts, steps=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < texts * quality.BUCKETS * 4 / 4
    assert scorer.grams[10] > scorer.grams[30]


def test_learning_toxicity_keeps_each_word_once():
    texts = pa.array([f"{'awful' if k % 2 else 'lovely'} " + f"a b{k} " * 5000 for k in range(300)])
    words = 300 * 10_001
    tracemalloc.start()
    model = toxicity.train(texts, np.arange(300) % 2, np.ones(300), steps=30)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 * words
    bad, good = (toxicity.score_texts(model, np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in (b"awful a b", b"lovely a b"))
    assert bad > good
