"""The enriched table kept merged while model replies arrive as a stream.

A streaming aggregate keeps, per ticket, the final call seen so far (highest
attempt, then latest, then highest reply id) in Spark's state store; a late call
with a lower attempt or a repeated delivery leaves it unchanged. Each
micro-batch turns the updated final calls into enriched rows and writes them
under ``batch_id=N``; the table is the starting labels with, per ticket, the row
of its latest batch merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators import enrichment as en
from supportlens.streaming.common import read_batches, run_available, stream_table, table_glob

BATCH_ROWS = schemas.struct_of(*[(c, schemas.TS if c == "labeled_at" else (schemas.T.DoubleType() if c == "speed_percentile_score" else schemas.S))
                               for c in schemas.ENRICHED_LABEL_COLUMNS])


def run_reply_merge_stream(spark: SparkSession, replies_source: str, start_labels: DataFrame, percentiles: DataFrame,
                           work: str,
                           batch_bytes: int = 1 << 30) -> DataFrame:
    """Consume the reply stream to its current end; the merged enriched table."""
    # The percentile table is fixed once per run instead of being re-ranked in every micro-batch.
    percentiles = percentiles.select("ticket_id", "speed_percentile_score").checkpoint(eager=True)
    stream = stream_table(spark, replies_source, schemas.REPLY_LOG, batch_bytes)
    finals = stream.groupBy("ticket_id").agg(
        F.max_by(F.struct("reply_id", "requested_at", "reply", "error"), F.struct("attempt", "requested_at", "reply_id")).alias("_f"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        calls = batch.select("ticket_id", F.col("_f.requested_at").alias("final_at"), F.col("_f.reply").alias("reply"), F.col("_f.error").alias("error"))
        rows = en.assemble_enriched(en.with_reply_labels(calls), percentiles)
        rows.select(*schemas.ENRICHED_LABEL_COLUMNS).write.mode("overwrite").parquet(f"{work}/batches/batch_id={batch_id}")

    run_available(finals.writeStream.outputMode("update").foreachBatch(apply_batch), f"{work}/checkpoint")
    changes = read_batches(spark, f"{work}/batches", BATCH_ROWS)
    latest = changes.groupBy("ticket_id").agg(F.max_by(F.struct(*schemas.ENRICHED_LABEL_COLUMNS[1:]), F.col("batch_id")).alias("_r")).select(
        "ticket_id", *[F.col(f"_r.{c}").alias(c) for c in schemas.ENRICHED_LABEL_COLUMNS[1:]])
    return en.upsert_results(start_labels, latest)


def reply_merge_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The enriched table after streaming the whole reply table over the earlier labels."""
    from supportlens.operators import tickets as tk
    from supportlens.operators.percentile import speed_percentile
    from supportlens.plans.ticket_queries import labels, scan
    from supportlens.session import scratch_folder
    pct = speed_percentile(tk.ttc_seconds(scan(spark, root)))
    return run_reply_merge_stream(spark, table_glob(root, "ticket_replies"), labels(spark, root), pct,
                                  work or scratch_folder(spark, "reply-merge"))
