"""What became of the calls and drafts that follow-ups put into the outboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_up_delivery_status(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per log entry and outbox item: how often it was reported on, and whether it arrived.

    An item that was delivered once counts as delivered, whatever was reported
    later. Reports are summed up per item before the join, so an item reported
    on very often costs no more than others.
    """
    items = log.select("log_seq", "source_doc", F.explode(F.array(
        *[F.struct(F.lit(kind).alias("outbox"), F.col(f"{kind}_id").alias("item_id")) for kind in ("call", "draft")])).alias("_i"))
    items = items.select("log_seq", "_i.outbox", "_i.item_id", "source_doc").where(F.col("item_id").isNotNull())
    about = F.when(F.col("call_id").isNotNull(), F.struct(F.lit("call").alias("outbox"), F.col("call_id").alias("item_id"))).otherwise(
        F.struct(F.lit("draft").alias("outbox"), F.col("draft_id").alias("item_id")))
    reports = deliveries.dropDuplicates(["delivery_id"]).withColumn("_a", about)
    arrived = F.col("status") == "delivered"
    state = reports.groupBy("_a.outbox", "_a.item_id").agg(
        F.count("*").alias("reports"), F.count_if(arrived).alias("_arrived"), F.min(F.when(arrived, F.col("delivered_at"))).alias("delivered_at"),
        F.max_by("error", F.struct("reported_at", "delivery_id")).alias("_error"))
    return items.join(state, ["outbox", "item_id"], "left").select(
        "log_seq", "outbox", "item_id", "source_doc", F.coalesce("reports", F.lit(0)).alias("reports"),
        F.when(F.col("reports").isNull(), "missing").when(F.col("_arrived") > 0, "delivered").otherwise("undelivered").alias("state"),
        "delivered_at", F.when(F.col("_arrived") == 0, F.col("_error")).alias("last_error"))
