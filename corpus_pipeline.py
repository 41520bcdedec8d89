"""From raw documents to a training mix: five stages, each written to the shared folder before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.llm import decontamination, exact_dedup, ngram_join, quality_model, source_mix
from supportlens.llm.shared import Workspace


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. It learns from the labelled ones among ``docs``."""
    return quality_model.drop_low_quality(docs, quality_model.train_quality_model(docs, _table(spark, sf_dir, "labels")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of exact copies."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word sequences."""
    return ngram_join.drop_near_duplicates(docs, n=5, percent=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return decontamination.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, with the number of the copy."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark texts", remove_benchmark_texts),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the mix."""
    work, docs = Workspace(spark, "corpus-pipeline"), _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
