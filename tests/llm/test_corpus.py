"""Corpus operators against brute force on small invented rows, odd ones included."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supportlens.llm import (decontamination, exact_dedup, license_scan, line_dedup, ngram_join, quality_model, secret_scan,
                             source_mix, url_reputation)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = " ".join(f"word{i}" for i in range(60))
LINE = "a line that many documents carry"
ROWS = [
    (1, BASE, "a"), (2, BASE.upper(), "a"), (3, BASE + " more", "a"), (4, None, None), (5, "", "b"), (6, "É é", "b"), (7, "é é", "b"),
    (8, f"{LINE}\nown text of eight", "b"), (9, f" {LINE.upper()}\t\nown text of nine", "c"), (10, f"x\n{LINE}", "c"),
    (11, "short", "c"), (11, "short", "c"), (None, "no id", "c"), (12, "long " * 3000, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves.
    frame = spark.createDataFrame(ROWS, "doc_id bigint, text string, source string")
    return frame.withColumn("sha", F.lit("x")).withColumn("key", F.lit(1)).withColumn("copy", F.lit(0)).repartition(3)


def plain(text):
    return (text or "").translate(LOWER)


def test_golomb_coding_round_trip():
    for gaps in (np.zeros(0, np.uint64), np.array([0, 5, 1 << 40, 7], np.uint64), np.arange(1000, dtype=np.uint64) ** 2):
        assert (exact_dedup.golomb_decode(len(gaps), *exact_dedup.golomb_encode(gaps)) == gaps).all()


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[plain(text)].append(i)
    report = exact_dedup.duplicate_report(docs).collect()
    assert len(report) == len(ROWS)
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in report:
        ids = by_sha[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max(ids, key=lambda i: (i is not None, i))
    assert sum(r.kept for r in report) == len(groups)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(plain(r.text) for r in kept.collect()) == sorted(groups)


def test_near_duplicates_match_brute_force(docs):
    sets = []
    for i, text, _ in ROWS:
        words = re.findall("[^\x20\x09-\x0D]+", plain(text))
        sets.append((i, {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    expected = sorted((str(i), len(s), str(min((sets[j][0] for j in range(len(sets)) if group[j] == group[a] and sets[j][0] is not None),
                                               default=None))) for a, (i, s) in enumerate(sets))
    found = ngram_join.similarity_groups(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_near_duplicates_of_long_texts(spark):
    """Sizes on both sides of a power of two, where sketches differ in length, and pairs just above and below the limit."""
    words = [f"w{i}" for i in range(9000)]
    texts = {1: words[:2040], 2: words[:2100], 3: words[200:2250], 4: words[3000:7000], 5: words[3300:7300], 6: words[3000:6000] + words[8000:],
             7: words[2500:3400]}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similarity_groups(rows, n=4, percent=85).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


def test_trie_matches_agree_with_sets():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 60, size)).astype(np.uint64) for size in random.integers(1, 80, 60)]
    for probe in sets[:20]:
        expected = [100 * len(np.intersect1d(probe, s)) >= 70 * len(np.union1d(probe, s)) for s in sets]
        assert ngram_join.trie_matches(probe, sets, 70).tolist() == expected


@pytest.mark.parametrize("block", [16 << 20, 100])
def test_benchmark_matches(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(20, 40))), (2, "Own, text"), (3, None), (None, "word59 more")],
                                  "item_id int, text string")
    found = {r.doc_id: r.m for r in decontamination.with_benchmark_matches(docs, items, "m").collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"], found[1].longest) == (60, 20, ["1"], 20)
    assert (found[3].n_hit, found[3]["items"]) == (22, ["", "1"])
    assert (found[8].n_hit, found[8]["items"]) == (2, ["2"])
    assert (found[4].n_words, found[4].n_hit, found[12].n_hit) == (0, 0, 0)
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns


@pytest.mark.parametrize("block", [16 << 20, 40])
def test_longest_benchmark_match_of_every_text(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items = [("a", BASE[:200]), ("b", "x y z x y"), ("c", "x y z x y"), ("d", "")]
    quotes = [BASE, f"see {BASE}", f"z x y, z {BASE[50:120]}", "y z x", "x y z x y", "none", "", "word3 y"]

    def longest(text):
        words = text.replace(",", "").split()
        runs = [(start - end, start, item) for start in range(len(words)) for end in range(start + 1, len(words) + 1) for item, held in items
                if f" {' '.join(words[start:end])} " in f" {held} "]
        return (-min(runs)[0], *min(runs)[1:]) if runs else (0, None, None)

    docs = spark.createDataFrame(list(enumerate(quotes)), "doc_id int, text string").coalesce(1)
    matched = decontamination.with_benchmark_matches(docs, spark.createDataFrame(items, "item_id string, text string"), "m")
    found = {r.doc_id: (r.m.longest, r.m.longest_at, r.m.longest_item) for r in matched.collect()}
    assert found == {i: longest(text) for i, text in enumerate(quotes)}
    assert found[0][0] == found[1][0] > 13


def test_tasks_receive_one_block_of_the_benchmark(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 20)
    sent = []
    monkeypatch.setattr(decontamination, "_matcher", lambda items, make=decontamination._matcher: sent.append(items) or make(items))
    items = spark.createDataFrame([(i, f"word{i} word{i + 1}") for i in range(12)], "item_id int, text string")
    matched = decontamination.with_benchmark_matches(docs, items, "m")
    assert len(sent) > 3 and matched._jdf.queryExecution().optimizedPlan().toString().count("match(") == 1
    assert {r.doc_id: len(r.m["items"]) for r in matched.collect()}[1] == 12


def test_repeated_lines_stay_once(docs):
    found = {r.doc_id: r.clean for r in line_dedup.without_repeated_lines(docs, "clean").collect()}
    assert found[8].text == "own text of eight" and found[9].text == "own text of nine"
    assert found[10].text == f"x\n{LINE}" and found[10].n_dropped == 0
    assert (found[4].text, found[4].n_lines) == ("", 1)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small") for i in range(900)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    report = source_mix.mix_report(docs).toPandas()
    assert (report.taken <= 3 * report["size"]).all()
    by_source = report.dropna(subset="source").groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by_source.taken - by_source.target).abs() <= 7).all()
    assert report.target[report.source.notna()].groupby(report.source).first().sum() == pytest.approx(report["size"].sum())
    mixed = source_mix.mix_sources(docs)
    assert mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == report.taken.sum()


def test_mix_follows_the_preference(spark):
    rows = [(i, "one two three", "small" if i % 4 else "big", 1.0 + i // 4 % 2) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, liked double")
    report = source_mix.mix_report(docs, preference=F.col("liked")).toPandas()
    drawn = report[report.source == "small"]
    taken = drawn.taken.groupby(drawn.doc_id // 4 % 2).sum()
    assert taken[1] / taken[0] == pytest.approx(2, rel=0.15)


def test_license_places_and_notices(spark):
    notice = next(t.text for t in license_scan.NOTICES if t.label == "bsd")
    docs = spark.createDataFrame([(1, "The MIT-License, the mit license"), (2, None), (3, notice.replace("source and", "source, or"))],
                                 "doc_id int, text string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert [tuple(p) for p in found[1].phrases] == [(1, "mit"), (4, "mit")] and found[1].n_words == 6
    assert found[2].n_words == 0 and not found[2].phrases
    assert [n.label for n in found[3].notices] == ["bsd"]


def test_related_licenses_are_told_apart(spark):
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
           "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = [
        ("gpl", gnu.format("program", "General")), ("gpl", gnu.format("library", "General")), ("lgpl", gnu.format("library", "Lesser General")),
        ("lgpl", gnu.format("program", "Lesser General")), ("agpl", gnu.format("program", "Affero General")),
        ("cc-by", cc.format("")), ("cc-by-nc", cc.format("-NonCommercial")), ("cc-by-sa", cc.format("-Share Alike")),
        ("cc-by-nd", cc.format("-NoDerivatives")), ("cc-by-nc-sa", cc.format("-NonCommercial-ShareAlike")),
        ("cc-by-nc-nd", cc.format("-Non-Commercial-NoDerivs")), ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
        ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0."), ("agpl,cc-by-sa", gnu.format("program", "Affero General") + cc.format("-ShareAlike")),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: ",".join(n.label for n in r.notices) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: labels for i, (labels, _) in enumerate(texts)}


def test_secret_spans(spark):
    # Invented credentials.
    text = 'é token: "abcdef123" AKIA' + "A1" * 8 + " secret=abc " + "0f" * 12
    found = secret_scan.scan_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).collect()
    spans = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in found}
    assert spans == {1: [("assign", 'token: "abcdef123'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)], 2: []}


def test_random_keys_of_every_encoding(spark):
    random = np.random.default_rng(5)
    lower = "abcdefghijklmnopqrstuvwxyz"
    alphabets = {"0123456789ABCDEF": 32, lower.upper() + "234567": 32, "0123456789" + lower: 24, "0123456789" + lower.upper(): 32,
                 "0123456789+/" + lower + lower.upper(): 20}
    # Invented keys, drawn at random for this test.
    keys = ["".join(random.choice(list(alphabet), length)) for alphabet, length in alphabets.items()]
    ordinary = ["summerholidayphotos2024", "THEQUARTERLYREPORTOF2023", "20240131235959000000", "-" * 40, "usr/share/doc/packages/readme"]
    rows = list(enumerate(keys + ordinary + ["-" * 30] * 3000))
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id int, text string")).where("size(spans) > 0").collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found} == {i: [("random", 0, len(key))] for i, key in enumerate(keys)}


def test_longest_url_rule_wins(spark):
    rules = [url_reputation.Rule("allow", "org", "/"), url_reputation.Rule("block", "a.org", "/x")]
    pages = spark.createDataFrame([(1, "http://B.A.org/x1?q"), (2, "http://a.org/y"), (3, None), (4, "http://aa.org")], "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, rules).collect()}
    assert found[1] == ("b.a.org", "/x1", "a.org/x", "block") and found[2] == ("a.org", "/y", "org/", "allow")
    assert found[3][:3] == ("", "", None) and found[4][2] is None


def test_quality_model_separates_new_texts():
    good = [f"The plan of day {i} was clear, and we went on with it." for i in range(150)]
    bad = [f"BUY!! NOW!! {i}!! BUY!! NOW!! BUY!!" for i in range(150)]
    model = quality_model.fit(pa.array(good[:100] + bad[:100]), np.repeat([1.0, 0.0], 100))
    scores = quality_model.score_texts(model, pa.array(good[100:] + bad[100:] + [""]))
    assert scores[:50].min() > scores[50:100].max() and 0 <= scores[100] <= 1
