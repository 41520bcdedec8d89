"""Ticket-side queries: scans, per-ticket derivations, labels and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators import percentile, tickets as tk
from supportlens.sources.labels import current_labels as _current_labels
from supportlens.sources.tables import read_table, read_tickets_raw
from supportlens.sources.tickets import product_catalogue as _product_catalogue, ticket_scan as _ticket_scan


def scan(spark: SparkSession, root: str) -> DataFrame:
    return _ticket_scan(read_tickets_raw(spark, root))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return _current_labels(read_table(spark, root, "ticket_labels", missing_ok=True))


def view(spark: SparkSession, root: str, with_percentile: bool = True) -> DataFrame:
    """The analytics view; reports that never read the percentile skip its ranking pass."""
    return tk.enriched_tickets(scan(spark, root), labels(spark, root), with_percentile)


def ticket_scan(spark: SparkSession, root: str) -> DataFrame:
    """The working ticket table: one row per ticket, NA tokens as null, extra columns kept."""
    return scan(spark, root)


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Named catalogue products in file order."""
    return _product_catalogue(read_table(spark, root, "products", missing_ok=True))


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    """The latest label row per ticket as earlier runs left it."""
    return labels(spark, root)


def enriched_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The analytics view every report reads."""
    return view(spark, root)


def ttc_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Time to close of each ticket in whole seconds."""
    return tk.ttc_seconds(scan(spark, root))


def speed_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Exact speed percentile of every ticket, ranked over all tickets."""
    return percentile.speed_percentile(tk.ttc_seconds(scan(spark, root)))


def approx_speed_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Speed percentile from a quantile sketch, within a stated error."""
    return percentile.approx_speed_percentile(tk.ttc_seconds(scan(spark, root)))


def approx_ttc_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile time to close per creation week."""
    from supportlens.functions import week_start, with_created_ts, with_ttc_seconds
    timed = with_ttc_seconds(with_created_ts(scan(spark, root).select("ttc", "created")))
    return percentile.approx_ttc_quantiles(timed.select(week_start("created_ts").alias("week"), "ttc_seconds"))


def ticket_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Creation time and Monday-to-Sunday week of each ticket."""
    return tk.ticket_weeks(scan(spark, root))


def ticket_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer name of each ticket."""
    return tk.ticket_customer(scan(spark, root))


def label_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Typed feature-request flag and sentiment number per label row."""
    return tk.label_normalize(labels(spark, root))


def transcript_filter(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with a usable transcript, stripped."""
    return tk.transcript_filter(scan(spark, root))


def ticket_data_issues(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of the ticket export."""
    raw = read_tickets_raw(spark, root)
    return tk.ticket_data_issues(raw, _ticket_scan(raw))
