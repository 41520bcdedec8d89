"""Support analytics queries over the enriched ticket view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators import rankings, reports
from supportlens.plans.ticket_queries import labels, view
from supportlens.sources.tables import read_table


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and feature requests of the enriched table."""
    return reports.run_summary(labels(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count of each label value per label column."""
    return reports.label_distribution(labels(spark, root))


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the enriched tickets."""
    return reports.kpi_totals(view(spark, root, with_percentile=False))


def sentiment_index(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide sentiment gauge."""
    return reports.sentiment_index(view(spark, root, with_percentile=False))


def avg_time_to_close(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide mean time to close in hours."""
    return reports.avg_time_to_close(view(spark, root, with_percentile=False))


def weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The four headline counts per creation week."""
    return reports.weekly_kpis(view(spark, root, with_percentile=False))


def weekly_product_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weekly product quality label counts."""
    return reports.weekly_product_quality(view(spark, root, with_percentile=False))


def weekly_experience_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weekly client experience label counts."""
    return reports.weekly_experience_quality(view(spark, root, with_percentile=False))


def weekly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Weekly customer sentiment counts."""
    return reports.weekly_sentiment(view(spark, root, with_percentile=False))


def customer_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer sentiment mean, breakdown and band."""
    return reports.customer_sentiment(view(spark, root, with_percentile=False))


def customer_weekly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and week: rated tickets and mean sentiment."""
    return reports.customer_weekly_sentiment(view(spark, root, with_percentile=False))


def customer_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer mean speed percentile and band."""
    return reports.customer_speed(view(spark, root))


def customer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer for account reviews."""
    return reports.customer_scorecard(view(spark, root))


def sentiment_ranking(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Best and worst customers by mean sentiment."""
    return rankings.sentiment_ranking(reports.customer_sentiment(view(spark, root, with_percentile=False)), n)


def speed_ranking(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Fastest and slowest customers by mean speed percentile."""
    return rankings.speed_ranking(reports.customer_speed(view(spark, root)), n)


def feature_requests(spark: SparkSession, root: str, contains: str | None = None) -> DataFrame:
    """Flagged tickets, oldest first, optionally filtered by text."""
    return reports.feature_requests(view(spark, root, with_percentile=False), contains)


def company_meeting_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ticket trouble next to meeting follow-ups, per customer."""
    return reports.company_meeting_coverage(view(spark, root, with_percentile=False), read_table(spark, root, "meeting_log", missing_ok=True))
