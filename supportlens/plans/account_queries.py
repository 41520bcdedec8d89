"""Questions that join tickets with products, wishes, meetings and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators import briefs, deliveries, product_mentions, request_groups
from supportlens.operators import tickets as tk
from supportlens.plans import meeting_queries as mq
from supportlens.plans import ticket_queries as tq
from supportlens.plans.enrichment_queries import merged_labels
from supportlens.sources.meetings import contact_email_index
from supportlens.sources.tables import read_table


def product_issues(spark: SparkSession, root: str) -> DataFrame:
    """Which products cause trouble: per product, the tickets that name it."""
    scan = tq.scan(spark, root)
    return product_mentions.product_issues(scan, tq.product_catalogue(spark, root), tq.view(spark, root, with_percentile=False), tk.ticket_customer(scan))


def feature_request_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which wishes most tickets and customers share."""
    scan = tq.scan(spark, root)
    return request_groups.feature_request_groups(merged_labels(spark, root), tk.ticket_customer(scan), tk.ticket_weeks(scan))


def customer_meeting_briefs(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """What to know before each customer meeting on the calendar."""
    scan = tq.scan(spark, root)
    labelled = tq.view(spark, root, with_percentile=False).select("ticket_id", "client_experience_quality_score", "feature_request", "sentiment_num")
    tickets = tk.ticket_customer(scan).join(tk.ticket_weeks(scan), "ticket_id").join(labelled, "ticket_id", "left")
    meetings = briefs.customer_meetings(mq.events(spark, root), contact_email_index(read_table(spark, root, "contacts")))
    return briefs.customer_meeting_briefs(meetings, tickets, mq.log(spark, root), days)


def follow_up_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Which calls and drafts of follow-ups never arrived."""
    return deliveries.follow_up_delivery_status(mq.log(spark, root), read_table(spark, root, "delivery_log", missing_ok=True))
