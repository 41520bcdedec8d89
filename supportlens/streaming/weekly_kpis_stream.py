"""Weekly headline counts kept current while label rows arrive as a stream.

A streaming aggregate keeps each ticket's latest label (by ``labeled_at``) in
Spark's state store; an older or repeated row leaves it unchanged. Each
micro-batch writes the flags of the tickets it touched under ``batch_id=N``, and
a ticket counts with those of its latest batch, so a re-label moves its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators.tickets import feature_flag_expr, ticket_weeks
from supportlens.sources.labels import latest_per_key
from supportlens.streaming.common import read_batches, run_available, stream_table, table_glob

_EPOCH = "1970-01-01 00:00:00"
_FLAGS = ["feature_request", "low_product_quality", "low_experience"]
TICKET_FLAGS = schemas.struct_of(("ticket_id", schemas.S), *[(flag, schemas.T.BooleanType()) for flag in _FLAGS])


def label_flags(labels: DataFrame) -> DataFrame:
    return labels.select(
        "ticket_id", F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("labeled_at")).alias("at"),
        feature_flag_expr().alias("feature_request"),
        F.coalesce(F.col("product_quality_score") == "Low", F.lit(False)).alias("low_product_quality"),
        F.coalesce(F.col("client_experience_quality_score") == "Low", F.lit(False)).alias("low_experience"))


def run_weekly_kpis_stream(spark: SparkSession, labels_source: str, ticket_scan: DataFrame, work: str,
                           batch_bytes: int = 1 << 30) -> DataFrame:
    """Consume the label stream at ``labels_source`` to its current end; the weekly counts.

    ``work`` keeps the stream checkpoint and the tickets' flags; rerunning with
    the same ``work`` continues where the last run stopped.
    """
    stream = stream_table(spark, labels_source, schemas.TICKET_LABELS, batch_bytes)
    latest = label_flags(stream).groupBy("ticket_id").agg(F.max(F.struct("at", *_FLAGS)).alias("_label"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        flags = batch.select("ticket_id", *[F.col(f"_label.{c}").alias(c) for c in _FLAGS])
        flags.write.mode("overwrite").parquet(f"{work}/ticket_flags/batch_id={batch_id}")

    run_available(latest.writeStream.outputMode("update").foreachBatch(apply_batch), f"{work}/checkpoint")
    current = latest_per_key(read_batches(spark, f"{work}/ticket_flags", TICKET_FLAGS), "ticket_id", ["batch_id"], _FLAGS)
    weeks = ticket_weeks(ticket_scan).where(F.col("week").isNotNull()).select("ticket_id", "week")
    return current.join(weeks, "ticket_id").groupBy("week").agg(
        F.count(F.lit(1)).alias("total_tickets"), F.count_if("feature_request").alias("feature_requests"),
        F.count_if("low_product_quality").alias("low_product_quality"), F.count_if("low_experience").alias("low_experience"))


def weekly_kpis_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The weekly headline counts after streaming the whole label table."""
    from supportlens.plans.ticket_queries import scan
    from supportlens.session import scratch_folder
    return run_weekly_kpis_stream(spark, table_glob(root, "ticket_labels"), scan(spark, root), work or scratch_folder(spark, "weekly-kpis"))
