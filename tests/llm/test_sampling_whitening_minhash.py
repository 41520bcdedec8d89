"""Importance sampling, whitening and MinHash groups against brute force on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supportlens.llm import bucket_links, importance_sampling, minhash_dedup, ngram_join, whitening
from supportlens.llm.words import shingle_sets

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


# --- importance sampling

TEXTS = ["a Foo bar", "", "Foo  bar, ü a-b  \x00 zz", "日本 a bar bar", "z" * 100 + " " + "y" * 64 + " q", " \n", "É é"]


@pytest.mark.parametrize("known", [[], ["a", "foo", "bar", "ü"], ["日本", "q", "y" * 64]])
def test_features_are_the_same_with_any_dictionary(known):
    dictionary = importance_sampling.Dictionary([w.encode() for w in known])
    found = importance_sampling.text_features(pa.array(TEXTS), dictionary, 3, 10_000)
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        runs = [" ".join(words[j:j + n]) for n in (1, 2, 3) for j in range(len(words) - n + 1)]
        assert sorted(found.buckets[found.text == i]) == sorted(zlib.crc32(r.encode()) % 10_000 for r in runs)
        assert found.n_words[i] == len(words)


def test_importance_sample_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("alpha beta gamma delta É 12".split()) for _ in range(rng.randrange(15, 60)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "only a few words"), (None, "beta " * 40), (63, "alpha " * 5000), (7, rows[7][1])]
    goal = [("beta beta gamma",), (None,), ("Gamma beta",)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("rank", F.lit(-1)).withColumn("w", F.lit("x")).repartition(3)
    target = spark.createDataFrame(goal, "text string")

    def features(text):
        words = words_of(text)
        return [" ".join(words[i:i + n]) for n in (1, 2) for i in range(len(words) - n + 1)]

    buckets = 50
    corpus, wanted = (Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)) for texts in ([t for _, t in rows], [t for t, in goal]))
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + buckets) / ((corpus[b] + 1) * (all_wanted + buckets)))) for b in range(buckets)]
    expected = []
    for i, text in rows:
        weight = sum(gains[zlib.crc32(f.encode()) % buckets] for f in features(text))
        number = int(hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32))), len(words_of(text))))
    eligible = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = [(r[0], r[3]) for r in eligible[:20 * len(eligible) // 100]]

    out = importance_sampling.importance_sample(docs, target, percent=20, buckets=buckets, seed=9).collect()
    assert Counter(tuple(r)[:4] for r in out) == Counter(r[:4] for r in expected)
    assert [(r.doc_id, r.score) for r in sorted((r for r in out if r["rank"]), key=lambda r: r["rank"])] == drawn

    empty = importance_sampling.importance_sample(docs.limit(0), target.limit(0))
    assert empty.count() == 0


# --- whitening

def test_whitening_matches_dense_algebra(spark):
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(plain)] + [(1000 + i, plain[0].tolist()) for i in range(200)]
    odd = [(1, None), (2, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (3, [float("nan")] * 6), (4, [float("inf")] * 6), (None, plain[1].tolist()), (2005, [0.5, 1.0]), (2006, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").withColumn("x", F.lit("clash")).withColumn("index", F.lit(0)).repartition(5)
    out = whitening.whitened_vectors(frame, components=4).collect()
    valid = rows + [(None, plain[1].tolist()), (2005, [0.5, 1.0, 0, 0, 0, 0]), (2006, [0.0] * 6)]
    assert Counter(r.vec_id for r in out) == Counter(i for i, _ in valid)

    x = np.floor(np.array([v for _, v in valid]) * 64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    by_id = {i: (np.abs(w), int(((n * v - sums) ** 2).sum())) for (i, _), w, v in zip(valid, expected, x)}
    for row in out:
        coordinates, deviation = by_id[row.vec_id]
        assert row.n == n and row.deviation == deviation and row.identity_error < 1e-9
        assert np.allclose(np.abs(row.whitened), coordinates, atol=1e-9)
        assert np.allclose(row.explained, variances[::-1][:4] / variances.sum())


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id bigint, embedding array<float>")
    assert whitening.whitened_vectors(same).count() == 0
    assert whitening.whitened_vectors(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(50)], "vec_id bigint, embedding array<float>")
    assert {len(r.whitened) for r in whitening.whitened_vectors(line).collect()} == {1}  # the second direction has none


# --- MinHash

def groups_by_brute_force(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return Counter((doc_id, len(s), smallest.get(root(i))) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def near_copies():
    rng = random.Random(11)
    base = [f"word{i}" for i in range(150)]
    rows = []
    for i in range(120):  # most are similar to each other, some only to a few, some to none
        text = list(base)
        for _ in range(rng.choice([1, 2, 4, 7, 9, 12])):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(text)))
    passage = " ".join(f"common{i}" for i in range(30))  # shared by texts that are not similar otherwise
    rows += [(200 + i, passage + " " + " ".join(f"own{i}x{j}" for j in range(20))) for i in range(60)]
    rows += [(300, None), (301, ""), (302, "two words"), (303, "TWO  words"), (None, "two words"), (5, rows[5][1]), (5, "another text of the same id"), (304, "x " * 4000)]
    return rows


@pytest.mark.parametrize("cell_rows", [bucket_links.CELL_ROWS, 25])
def test_minhash_groups_match_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(bucket_links, "CELL_ROWS", cell_rows)  # 25 cuts the crowded buckets into blocks
    rows = near_copies()
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", F.lit(0)).withColumn("bucket", F.lit("x")).repartition(3)
    out = minhash_dedup.near_duplicates(frame, n=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out) == groups_by_brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_prefix_tree_join_links_a_crowded_passage_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "CELL_ROWS", 25)
    rows = near_copies()
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", F.lit(0)).withColumn("gram", F.lit("x")).repartition(3)
    out = ngram_join.similarity_groups(frame, n=4, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out) == groups_by_brute_force(rows, 4, 85)


def two_families(bridge):
    """Texts made up for the test: members of a family are similar, those of different ones just miss that, unless a text stands between them."""
    rng = random.Random(4)
    base = [f"word{i}" for i in range(700)]
    moved = [base[i] if i % 34 else f"moved{i}" for i in range(700)]
    between = [moved[i] if i < 350 else base[i] for i in range(700)]
    rows = []
    for i in range(30):
        text = list((base, moved)[i % 2])
        text[rng.randrange(len(text))] = f"new{i}"
        rows.append((i, " ".join(text)))
    return rows + [(30, " ".join(between))] * bridge


@pytest.mark.parametrize("operator, bridge", [(minhash_dedup.near_duplicates, True), (ngram_join.similarity_groups, True), (ngram_join.similarity_groups, False)])
def test_groups_that_almost_touch_match_brute_force(spark, monkeypatch, operator, bridge):
    monkeypatch.setattr(bucket_links, "CELL_BYTES", 40_000)  # cuts the cluster of both families into blocks
    rows = two_families(bridge)
    out = operator(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), n=3, percent=85).collect()
    expected = groups_by_brute_force(rows, 3, 85)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out) == expected
    assert len({component for _, _, component in expected}) == (1 if bridge else 2)


def test_a_bucket_of_two_groups_gives_no_product_of_their_sizes():
    sets = [s for _, text in two_families(False) for s in shingle_sets(pa.array([text]), 3)]
    rows = pa.table({"bucket": [7] * len(sets), "key": range(len(sets)), "size": [len(s) for s in sets],
                     "sketch": [bucket_links.odd_sketch(s).tobytes() for s in sets], "group": [i % 2 for i in range(len(sets))]})
    ties = bucket_links._meet(85, False)(rows)
    assert 0 < len(ties) < len(sets)  # of 225 pairs that sketches allow


def test_minhash_without_rows_or_words(spark):
    frame = spark.createDataFrame([(1, None), (2, " ")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in minhash_dedup.near_duplicates(frame).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert minhash_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(1)
    for size in (3, 40, 500, 512, 700, 5000):
        for _ in range(30):
            pool = np.unique(rng.integers(0, 2**64, 3 * size, dtype=np.uint64))
            rng.shuffle(pool)
            changed = int(size * rng.uniform(0, 0.08))
            a, b = np.sort(pool[:size]), np.sort(np.concatenate([pool[:size - changed], pool[size:size + changed]]))
            common = size - changed
            odd = int(np.bitwise_count(bucket_links.odd_sketch(a) ^ bucket_links.odd_sketch(b)).sum())
            if 100 * common >= 85 * (2 * size - common):
                assert odd <= bucket_links.most_differences(np.array([size]), np.array([size]), 85)[0]
