"""Audit of relabelling: how each ticket's labels moved across enrichment runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions import is_blank, na_to_null
from supportlens.operators.tickets import feature_flag_expr

# Label fields compared between a ticket's latest run and the run before it.
COMPARED = ["feature_request", "product_quality_score", "client_experience_quality_score", "sentiment_score"]


def label_history(ticket_labels: DataFrame) -> DataFrame:
    """Per ticket: runs, failed runs, first, previous and last run time, and which labels changed last.

    Runs are distinct ``labeled_at`` values (repeated rows of a run are copies).
    Both the latest and the previous run come from partial aggregates, so a
    ticket labelled very often is reduced map-side; the previous run is found
    by joining each row to its ticket's latest time and aggregating again.
    """
    rows = ticket_labels.dropDuplicates(["ticket_id", "labeled_at"]).select(
        "ticket_id", "labeled_at",
        feature_flag_expr().alias("feature_request"),
        *[na_to_null(F.col(c)).alias(c) for c in COMPARED[1:]],
        is_blank(na_to_null(F.col("client_experience_quality_score"))).alias("_failed"),
    )
    labels = F.struct(*[F.col(c) for c in COMPARED])
    latest = rows.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("_failed").alias("failed_runs"),
        F.min("labeled_at").alias("first_labeled_at"), F.max("labeled_at").alias("last_labeled_at"),
        F.max_by(labels, "labeled_at").alias("_last"))
    earlier = rows.join(latest.select("ticket_id", "last_labeled_at"), "ticket_id").where(F.col("labeled_at") < F.col("last_labeled_at"))
    previous = earlier.groupBy("ticket_id").agg(
        F.max("labeled_at").alias("previous_labeled_at"), F.max_by(labels, "labeled_at").alias("_prev"))
    joined = latest.join(previous, "ticket_id", "left")
    changed = F.filter(F.array(*[
        F.when(F.col("_prev").isNotNull() & ~F.col(f"_last.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in COMPARED
    ]), lambda x: x.isNotNull())
    return joined.select(
        "ticket_id", "runs", "failed_runs", "first_labeled_at", "previous_labeled_at", "last_labeled_at",
        changed.alias("changed_fields"), (F.size(changed) > 0).alias("changed"))


