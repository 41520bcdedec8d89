"""Ticket enrichment: what to label, the prompts, reading replies and merging results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions import digits_order, is_blank, parse_error_reason, reply_field, with_parsed_reply
from supportlens.operators.positions import small_position, with_position
from supportlens.operators.reports import SPEED_AVERAGE, SPEED_FAST

API_ERROR = "API_ERROR"
#: A longer head of the pending tickets is numbered by many tasks.
ONE_TASK_ROWS = 100_000


def finished_expr() -> Column:
    """A label row is finished when its experience score is set and not blank."""
    return ~is_blank("client_experience_quality_score")


def pending_tickets(scan: DataFrame, labels: DataFrame, resume: bool = True) -> DataFrame:
    """Tickets without a finished label row; ``relabel`` marks those that have a (failed) row."""
    state = labels.select("ticket_id", finished_expr().alias("_finished"), F.lit(True).alias("_has_row"))
    joined = scan.select("ticket_id").join(state, "ticket_id", "left")
    if resume:
        joined = joined.where(~F.coalesce(F.col("_finished"), F.lit(False)))
    return joined.select("ticket_id", F.coalesce(F.col("_has_row"), F.lit(False)).alias("relabel"))


def pending_order() -> list[Column]:
    return digits_order("ticket_id")


def limit_pending(pending: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` pending tickets by numeric ticket id (all for None, none for 0)."""
    order = pending_order()
    if n is None or n > ONE_TASK_ROWS:
        ranked = with_position(pending.select("ticket_id"), order)
        return ranked if n is None else ranked.where(F.col("position") <= n)
    return small_position(pending.select("ticket_id").orderBy(*order).limit(max(int(n), 0)), order).withColumn(
        "position", F.col("position").cast("long"))


def enrichment_backlog(pending: DataFrame, transcripts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Pending tickets split into new, retry and no-transcript cases, with the oldest creation time."""
    usable = transcripts.select("ticket_id", F.lit(True).alias("_usable"))
    rows = pending.join(usable, "ticket_id", "left").join(weeks.select("ticket_id", "created_ts"), "ticket_id", "left")
    reason = F.when(F.col("_usable").isNull(), "no_transcript").when(F.col("relabel"), "retry").otherwise("new")
    return rows.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("tickets"), F.min("created_ts").alias("oldest_created"))


def catalogue_block(catalogue: DataFrame) -> DataFrame:
    """The catalogue folded into one text block, in ``pos`` order (null when empty).

    The catalogue is a dimension table whose whole text goes into every prompt,
    so gathering it into one row is bounded by what a prompt can carry.
    """
    line = F.concat(F.lit("  - "), F.col("product_name"),
                    F.when(F.col("category").isNotNull(), F.concat(F.lit(" ("), F.col("category"), F.lit(")"))).otherwise(F.lit("")))
    lines = F.array_sort(F.collect_list(F.struct(F.col("pos"), line.alias("line"))))
    return catalogue.agg(lines.alias("_lines"), F.count(F.lit(1)).alias("products")).select(
        F.when(F.col("products") > 0, F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")).alias("catalogue_text"),
        "products",
    )


#: Sent with every ticket prompt.
TICKET_SYSTEM_PROMPT = (
    "You rate customer-support conversations for a support team. You answer with a single valid JSON object, "
    "without any text around it."
)
# Prompt text for ticket labelling; the meaning of each field follows the labelling rubric.
PROMPT_INTRO = (
    "You are reviewing one customer-support conversation between a customer and a support agent. "
    "Assess it and answer with labels only.\n\n"
)
PROMPT_SPEED_KNOWN = (
    "Resolution speed: this ticket has speed percentile %.1f (%s). The percentile is the share of all tickets that "
    "closed in the same time or less, so a lower number means a faster close (below 33 fast, below 66 average, "
    "otherwise slow).\n\n"
)
PROMPT_SPEED_UNKNOWN = "Resolution speed: unavailable for this ticket.\n\n"
PROMPT_CATALOGUE = "Products in our catalogue:\n%s\n\n"
PROMPT_RUBRIC = (
    "Decide these fields:\n"
    "- feature_request_flag: true if the customer (not the agent) asks for something new or changed; a bug report "
    "counts only with an explicit ask; otherwise false.\n"
    "- feature_request_description: a short description of the request, or null when there is none.\n"
    "- product_quality_score: High (working well), Medium (minor or resolved trouble) or Low (serious problem); "
    "use \"Null\" when no catalogue product is involved or the question is general, onboarding or billing.\n"
    "- product_quality_reason: one sentence explaining the product quality score.\n"
    "- client_experience_quality_score: High, Medium or Low, weighing the customer's sentiment, whether and how "
    "completely the issue was resolved, the agent's professionalism and the speed.\n"
    "- client_experience_quality_reason: one sentence explaining the experience score.\n"
    "- sentiment_score: positive, neutral or negative, judged from the customer's messages and the outcome.\n\n"
    "Reply with one JSON object and nothing else, with exactly these keys: feature_request_flag, "
    "feature_request_description, product_quality_score, product_quality_reason, client_experience_quality_score, "
    "client_experience_quality_reason, sentiment_score.\n\n"
    "Transcript:\n"
)


def speed_context(score: Column) -> Column:
    band = F.when(score < SPEED_FAST, "fast").when(score < SPEED_AVERAGE, "average").otherwise("slow")
    return F.when(score.isNull(), F.lit(PROMPT_SPEED_UNKNOWN)).otherwise(F.format_string(PROMPT_SPEED_KNOWN, score, band))


def ticket_prompts(to_label: DataFrame, block: DataFrame) -> DataFrame:
    """One request per ticket: speed context, catalogue (when there is one), rubric and full transcript.

    ``to_label`` holds ``ticket_id, transcript, speed_percentile_score``; the
    catalogue text of the one-row block is a scalar subquery, computed once.
    """
    catalogue = F.when(F.col("_catalogue").isNotNull(), F.format_string(PROMPT_CATALOGUE, F.col("_catalogue"))).otherwise(F.lit(""))
    prompt = F.concat(F.lit(PROMPT_INTRO), speed_context(F.col("speed_percentile_score")), catalogue, F.lit(PROMPT_RUBRIC), F.col("transcript"))
    return to_label.withColumn("_catalogue", block.select("catalogue_text").scalar()).select("ticket_id", prompt.alias("prompt"))


def _label_columns() -> dict[str, Column]:
    """The seven label fields read from a row staged by :func:`with_parsed_reply`."""
    is_obj, v = F.col("_is_object"), F.col("_json")
    reason = parse_error_reason("_cleaned")
    out = {}
    for f in schemas.LABEL_FIELDS:
        if f.endswith("_reason"):
            out[f] = F.when(is_obj, reply_field(v, f)).otherwise(reason)
        else:
            out[f] = F.when(is_obj, reply_field(v, f))
    return out


def parse_ticket_replies(replies: DataFrame) -> DataFrame:
    """Each recorded reply read into the seven label fields, or marked as a parse error."""
    rows = with_parsed_reply(replies.dropDuplicates(["reply_id"]).where(F.col("reply").isNotNull()))
    p = _label_columns()
    return rows.select("reply_id", "ticket_id", "attempt", *[p[f].alias(f) for f in schemas.LABEL_FIELDS], (~F.col("_is_object")).alias("parse_error"))


def final_calls(replies: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Per key: attempts used, API errors and the final call (highest attempt, then latest, then highest id).

    ``max_by`` is a partial aggregate, so a key with many calls is reduced map-side.
    """
    rows = replies.dropDuplicates(["reply_id"])
    final = F.max_by(F.struct("reply_id", "requested_at", "reply", "error"), F.struct("attempt", "requested_at", "reply_id"))
    return rows.groupBy(key).agg(
        F.max("attempt").alias("attempts"),
        F.count_if(F.col("error").isNotNull()).alias("api_errors"),
        final.alias("_final"),
    ).select(key, "attempts", "api_errors", F.col("_final.reply_id").alias("final_reply_id"),
             F.col("_final.requested_at").alias("final_at"), F.col("_final.reply").alias("reply"), F.col("_final.error").alias("error"))


def with_reply_labels(calls: DataFrame) -> DataFrame:
    """Add ``outcome`` and the seven label fields read from each row's final reply."""
    staged = with_parsed_reply(calls)
    p = _label_columns()
    failed = F.col("reply").isNull()
    outcome = F.when(failed, "api_error").when(F.col("_is_object"), "ok").otherwise("parse_error")
    cols = [F.when(failed, F.lit(API_ERROR) if f.endswith("_reason") else F.lit(None).cast("string")).otherwise(p[f]).alias(f)
            for f in schemas.LABEL_FIELDS]
    return staged.select(*calls.columns, outcome.alias("outcome"), *cols)


def reply_outcomes(replies: DataFrame) -> DataFrame:
    return with_reply_labels(final_calls(replies)).select(
        "ticket_id", "attempts", "api_errors", "final_reply_id", "final_at", "outcome")


def assemble_enriched(outcomes: DataFrame, percentiles: DataFrame, labeled_at: Column | None = None) -> DataFrame:
    """Enriched label rows from final calls; the percentile comes from ``percentiles``, never the reply.

    ``outcomes`` is the output of :func:`with_reply_labels`; ``percentiles`` has
    ``ticket_id, speed_percentile_score`` for the tickets of the export, and
    only tickets present there are kept.
    """
    at = labeled_at if labeled_at is not None else F.col("final_at")
    return outcomes.join(percentiles.select("ticket_id", "speed_percentile_score"), "ticket_id").select(
        "ticket_id", at.cast("timestamp_ntz").alias("labeled_at"), *[F.col(c) for c in schemas.ENRICHED_LABEL_COLUMNS[2:]])


def upsert_results(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Old rows whose ticket is not in the batch, then every batch row; one row per ticket."""
    cols = schemas.ENRICHED_LABEL_COLUMNS
    earlier = old.join(batch.select("ticket_id"), "ticket_id", "left_anti")
    if "speed_percentile_score" not in earlier.columns:
        earlier = earlier.withColumn("speed_percentile_score", F.lit(None).cast("double"))
    return earlier.select(*cols, F.lit("earlier").alias("source")).unionByName(batch.select(*cols, F.lit("batch").alias("source")))


def failed_labels(labels: DataFrame) -> DataFrame:
    reason = F.col("client_experience_quality_reason")
    failure = F.when(reason == API_ERROR, "api_error").when(reason.startswith("PARSE_ERROR: "), "parse_error").otherwise("other")
    return labels.where(~finished_expr()).select("ticket_id", "labeled_at", failure.alias("failure"), "client_experience_quality_reason")


def model_error_rates(replies: DataFrame) -> DataFrame:
    rows = replies.dropDuplicates(["reply_id"])
    return rows.groupBy(F.to_date("requested_at").alias("day"), F.coalesce(F.col("error"), F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("ticket_id").alias("tickets"))
