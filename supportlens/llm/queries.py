"""The corpus operators over whole tables, as ``(spark, root) -> DataFrame`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm import (decontamination, exact_dedup, importance_sampling, license_scan, line_dedup, minhash_dedup, ngram_join,
                             quality_model, secret_scan, source_mix, token_counts, url_reputation, whitening)

#: Longer documents are reported as over the limit.
TOKEN_LIMIT = 2048
URL_RULES = (
    url_reputation.Rule("allow", "org", "/"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, which copy stays, and the digest of every normalised text."""
    return exact_dedup.duplicate_report(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_matches(docs, _table(spark, root, "benchmark"), "match")
    return found.select(
        "doc_id", "match.n_words", "match.n_hit", F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated("match").alias("contaminated"),
        "match.longest", "match.longest_at", "match.longest_item")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document; the tokenizer defaults to word_bpe_49k.json in TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, root, "documents")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, token_counts.token_count(F.col("text"), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learnt from labelled documents that are not held out."""
    docs = _table(spark, root, "documents")
    model = quality_model.train_quality_model(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", quality_model.is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_model.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return source_mix.mix_report(_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many of them repeat elsewhere, and the digest of the text that stays."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    clean = line_dedup.without_repeated_lines(docs, "clean")
    return clean.select("doc_id", "clean.n_lines", "clean.n_dropped", F.sha2("clean.text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to allow or block, by rule or by the reputation of their host."""
    return url_reputation.judge_urls(_table(spark, root, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences, directly or through others."""
    return ngram_join.similarity_groups(_table(spark, root, "documents"), n=4, percent=85)


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names or quotes, and where."""
    found = license_scan.scan_licenses(_table(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p["word"])
    names = F.transform("phrases", lambda p: p["label"])
    every = F.concat(names, F.transform("notices", lambda n: n["label"]))
    best = F.array_max(F.transform("notices", lambda n: n["score"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and random-looking strings in each document."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    kinds = [kind.name for kind in secret_scan.KINDS]
    known = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(number_of, kinds), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn with preference for those whose words resemble the benchmark's."""
    return importance_sampling.importance_sample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=10, longest=1)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' 16 main components, each scaled to variance 1: one row per vector and component."""
    found = whitening.whitened_vectors(_table(spark, root, "embeddings"), components=16)
    return found.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("at")).alias("explained"),
        "identity_error")


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups found by MinHash: documents that share at least 85 % of their three-word sequences, directly or through others."""
    return minhash_dedup.near_duplicates(_table(spark, root, "documents"), n=3, percent=85)
