"""Enrichment queries: backlog, prompts, the model stage, reply parsing and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions import is_blank, with_ttc_seconds
from supportlens.models import keyword_ticket_model
from supportlens.operators import enrichment as en
from supportlens.operators import tickets as tk
from supportlens.operators.model_stage import ModelFactory, call_in_waves
from supportlens.operators.percentile import attach_speed_percentile, speed_percentile as _speed_percentile
from supportlens.plans.ticket_queries import labels, product_catalogue, scan
from supportlens.session import scratch_folder
from supportlens.sources.sinks import read_or_empty
from supportlens.sources.tables import read_table


def _pending(spark: SparkSession, root: str, resume: bool = True) -> DataFrame:
    return en.pending_tickets(scan(spark, root), labels(spark, root), resume)


def pending_tickets(spark: SparkSession, root: str, resume: bool = True) -> DataFrame:
    """Tickets that still need labelling."""
    return _pending(spark, root, resume)


def limit_pending(spark: SparkSession, root: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` pending tickets, for trial runs."""
    return en.limit_pending(_pending(spark, root), n)


def enrichment_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Pending work split into new, retry and no-transcript tickets."""
    s = scan(spark, root)
    return en.enrichment_backlog(en.pending_tickets(s, labels(spark, root)), tk.transcript_filter(s), tk.ticket_weeks(s))


def catalogue_block(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue text given to every ticket prompt."""
    return en.catalogue_block(product_catalogue(spark, root))


def tickets_to_label(s: DataFrame, pending: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Pending tickets with a usable transcript, their raw transcript and fresh speed percentile.

    The percentile ranks over all tickets of ``s``, or over ``counts``
    (duration counts) when given.
    """
    usable = s.select("ticket_id", "transcript", "ttc").where(~is_blank("transcript"))
    rows = with_ttc_seconds(usable.join(pending.select("ticket_id"), "ticket_id"))
    population = None if counts is not None else with_ttc_seconds(s.select("ttc")).select("ttc_seconds")
    return attach_speed_percentile(rows, population, counts=counts).select("ticket_id", "transcript", "speed_percentile_score")


def _prompts(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    s = scan(spark, root)
    pending = en.pending_tickets(s, labels(spark, root))
    if limit is not None:
        pending = en.limit_pending(pending, limit)
    return en.ticket_prompts(tickets_to_label(s, pending), catalogue_block(spark, root))


def ticket_prompts(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    """One model request per ticket to label."""
    return _prompts(spark, root, limit)


def classify(prompts: DataFrame, model_factory: ModelFactory, store: str, **settings) -> DataFrame:
    """Call the model per prompt, storing the calls of each wave in ``store``, then read the final reply of each ticket."""
    spark = prompts.sparkSession
    for _ in call_in_waves(prompts, model_factory, f"{store}/prompts", f"{store}/replies", "ticket_id", system=en.TICKET_SYSTEM_PROMPT, **settings):
        pass
    return en.with_reply_labels(en.final_calls(read_or_empty(spark, f"{store}/replies", schemas.REPLY_LOG)))


def classify_tickets(spark: SparkSession, root: str, model_factory: ModelFactory = keyword_ticket_model, **settings) -> DataFrame:
    """Labels from the model for every ticket prompt, failures kept as data (from the offline model if none is given)."""
    out = classify(_prompts(spark, root), model_factory, scratch_folder(spark, "classify"), **settings)
    return out.select("ticket_id", F.col("attempts").cast("int").alias("attempts"), "reply", "error", *schemas.LABEL_FIELDS)


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_replies")


def parse_ticket_replies(spark: SparkSession, root: str) -> DataFrame:
    """Recorded replies read into the seven label fields."""
    return en.parse_ticket_replies(_replies(spark, root))


def reply_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket of the newest run: attempts, API errors, final call and outcome."""
    return en.reply_outcomes(_replies(spark, root))


def _batch(spark: SparkSession, root: str) -> DataFrame:
    s = scan(spark, root)
    pct = _speed_percentile(tk.ttc_seconds(s))
    return en.assemble_enriched(en.with_reply_labels(en.final_calls(_replies(spark, root))), pct)


def assemble_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows from the newest run's final replies."""
    return _batch(spark, root)


def merged_labels(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table with the newest run merged in."""
    return en.upsert_results(labels(spark, root), _batch(spark, root))


def upsert_results(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The enriched table with the newest run merged in, written as a new version and read back.

    The merged table goes to a new version of ``folder`` (a new folder below the
    checkpoint folder when not given); the previous version stays readable until
    the new one is committed.
    """
    from supportlens.sources.versioned import read_latest, write_version
    merged = merged_labels(spark, root)
    folder = folder or scratch_folder(spark, "enriched")
    write_version(merged, folder)
    return read_latest(spark, folder, merged.schema)


def failed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose current label row failed."""
    return en.failed_labels(labels(spark, root))


def model_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily calls, tickets and API errors of the model stage."""
    return en.model_error_rates(_replies(spark, root))


def write_enriched(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the labelled tickets as a CSV folder and return what reads back from it."""
    from supportlens.sources.enriched_csv import read_enriched_csv, write_enriched_csv
    table = scan(spark, root).join(labels(spark, root), "ticket_id")
    cols = schemas.TICKET_COLUMNS + [c for c in table.columns if c not in schemas.TICKET_COLUMNS]
    table = table.select(*cols)
    folder = folder or scratch_folder(spark, "enriched-csv")
    write_enriched_csv(table, folder)
    return read_enriched_csv(spark, folder, cols)


def label_history(spark: SparkSession, root: str) -> DataFrame:
    """How each ticket's labels moved across enrichment runs."""
    from supportlens.operators.label_audit import label_history as _label_history
    return _label_history(read_table(spark, root, "ticket_labels"))
