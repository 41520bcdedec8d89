"""Best and worst customers: two tiers that never overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.operators.positions import small_position


def tiered_ranking(df: DataFrame, best_first: list[Column], worst_first: list[Column], n: int = 3,
                   key: str = "customer") -> DataFrame:
    """The first ``min(n, m)`` rows of ``best_first`` as tier ``top`` and the last
    ``min(n, m - top)`` as tier ``bottom`` (worst first).

    Both tiers are top-k sorts (a per-partition top-k, then a merge of at most
    ``n`` rows per partition); the bottom candidates lose any row already in the
    top tier, which leaves exactly the rows the tier rule asks for.
    """
    top = df.orderBy(*best_first).limit(n)
    bottom = df.orderBy(*worst_first).limit(n).join(top.select(key), key, "left_anti")
    top = small_position(top, best_first).withColumn("tier", F.lit("top"))
    bottom = small_position(bottom, worst_first).withColumn("tier", F.lit("bottom"))
    return top.unionByName(bottom).withColumn("position", F.col("position").cast("int"))


def sentiment_ranking(customers: DataFrame, n: int = 3) -> DataFrame:
    best = [F.col("avg_sentiment").desc(), F.col("customer").asc()]
    worst = [F.col("avg_sentiment").asc(), F.col("customer").desc()]
    breakdown = F.format_string("✅ %d  ➖ %d  ❌ %d", "positive", "neutral", "negative")
    ranked = tiered_ranking(customers, best, worst, n)
    return ranked.select("tier", "position", "customer", "tickets", "avg_sentiment", "label", breakdown.alias("breakdown"))


def speed_ranking(customers: DataFrame, n: int = 3) -> DataFrame:
    best = [F.col("avg_percentile").asc(), F.col("customer").asc()]
    worst = [F.col("avg_percentile").desc(), F.col("customer").desc()]
    ranked = tiered_ranking(customers, best, worst, n)
    return ranked.select("tier", "position", "customer", "tickets", "avg_percentile", "speed")
