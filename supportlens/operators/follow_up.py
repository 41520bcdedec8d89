"""Meeting follow-up: picking documents, prompts, draft replies, records, outboxes and the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions import mime_raw, py_strip, reply_field, stable_id, with_parsed_reply
from supportlens.operators.enrichment import final_calls
from supportlens.operators.positions import small_position, with_position

NOTES_IN_PROMPT = 6000
SUMMARY_CHARS = 200
VIEW_SUMMARY_CHARS = 120
CALL_DIRECTION, CALL_STATUS = "INBOUND", "COMPLETED"
# Built-in association category and the call-to-contact association type of the CRM.
ASSOCIATION_CATEGORY, ASSOCIATION_TYPE_ID = "CRM_DEFINED", 194
DEFAULT_SUBJECT_PREFIX = "Follow-up: Meeting with "


def _newest_first() -> list[Column]:
    return [F.col("modified_time").desc(), F.col("doc_id").asc()]


def recent_docs(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently modified documents, newest first (a top-k, not a full sort)."""
    top = docs.select("doc_id", "name", "modified_time").orderBy(*_newest_first()).limit(max(int(k), 0))
    ranked = small_position(top, _newest_first()).withColumn("position", F.col("position").cast("int"))
    return ranked.select("position", "doc_id", "name", "modified_time")


def find_doc(docs: DataFrame, q: str) -> DataFrame:
    """The newest document whose title contains ``q``, ignoring case; at most one row."""
    hits = docs.where(F.lower(F.col("name")).contains(F.lit(q.lower())))
    return hits.select("doc_id", "name", "modified_time").orderBy(*_newest_first()).limit(1)


def new_meeting_docs(docs: DataFrame, log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest documents minus those whose title is already logged (the limit comes first)."""
    logged = log.select(F.col("source_doc").alias("name")).where(F.col("name").isNotNull())
    return recent_docs(docs, k).join(logged, "name", "left_anti").select("position", "doc_id", "name", "modified_time")


def unlogged_docs(docs: DataFrame, log: DataFrame) -> DataFrame:
    """Every document whose title is not a logged ``source_doc``."""
    logged = log.select(F.col("source_doc").alias("name")).where(F.col("name").isNotNull())
    return docs.join(logged, "name", "left_anti")


#: Sent with every follow-up prompt.
FOLLOW_UP_SYSTEM_PROMPT = (
    "You write follow-up e-mails for a customer-success team. You answer with a single valid JSON object, without any "
    "text around it."
)
# Prompt text for follow-up e-mails.
FOLLOW_UP_INTRO = (
    "Write a follow-up e-mail after a customer meeting. Keep it short and warm: thank the participants for "
    "their time and list the actions agreed in the meeting.\n\n"
)
FOLLOW_UP_REPLY = (
    "\n\nReply with one JSON object and nothing else, with exactly two keys: \"subject\" (the e-mail subject) "
    "and \"body\" (the plain-text e-mail body)."
)


def follow_up_prompts(docs: DataFrame, participants: DataFrame) -> DataFrame:
    """One request per document: participants, company and the first 6,000 characters of the notes."""
    rows = docs.join(participants, "doc_id")
    prompt = F.concat(
        F.lit(FOLLOW_UP_INTRO), F.lit("Participants: "), F.col("participant"), F.lit("\nCompany: "), F.col("company"),
        F.lit("\n\nMeeting notes:\n"), F.substring(F.col("text"), 1, NOTES_IN_PROMPT), F.lit(FOLLOW_UP_REPLY))
    return rows.select("doc_id", prompt.alias("prompt"))


def _draft_fields() -> tuple[Column, Column, Column]:
    ok, v = F.col("_is_object"), F.col("_json")
    return ok, F.when(ok, reply_field(v, "subject")), F.when(ok, reply_field(v, "body"))


def parse_follow_up_replies(replies: DataFrame) -> DataFrame:
    rows = with_parsed_reply(replies.dropDuplicates(["reply_id"]).where(F.col("reply").isNotNull()))
    ok, subject, body = _draft_fields()
    return rows.select("reply_id", "doc_id", "attempt", subject.alias("subject"), body.alias("body"), ok.alias("ok"))


def draft_follow_ups(prompts: DataFrame, replies: DataFrame) -> DataFrame:
    """Per prompt: attempts used and the final reply's subject and body; ``ok`` only for a JSON object.

    ``replies`` is the reply log of the model stage (one row per call); a
    document without calls has zero attempts and is not ok.
    """
    calls = with_parsed_reply(final_calls(replies, key="doc_id"))
    ok, subject, body = _draft_fields()
    read = calls.select("doc_id", "attempts", subject.alias("subject"), body.alias("body"), (F.col("reply").isNotNull() & ok).alias("ok"))
    return prompts.select("doc_id").join(read, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"), "subject", "body",
        F.coalesce(F.col("ok"), F.lit(False)).alias("ok"))


def meeting_records(docs: DataFrame, drafts: DataFrame, times: DataFrame, participants: DataFrame,
                    portal_id: str | None) -> DataFrame:
    """The log record of every document whose draft succeeded."""
    done = drafts.where(F.col("ok")).select("doc_id")
    summary = F.substring(F.translate(py_strip(F.col("text")), "\n", " "), 1, SUMMARY_CHARS)
    return done.join(docs, "doc_id").join(times, "doc_id").join(participants, "doc_id").select(
        "doc_id", F.to_date("meeting_time").alias("date"), "participant", "participant_emails", "company",
        summary.alias("summary"), F.lit(False).alias("follow_up_done"), stable_id("call", F.col("doc_id")).alias("call_id"),
        F.lit(portal_id).cast("string").alias("portal_id"), stable_id("draft", F.col("doc_id")).alias("draft_id"),
        F.col("name").alias("source_doc"))


def epoch_millis(run_time: dt.datetime) -> int:
    """Epoch milliseconds of a wall-clock run time read as UTC."""
    return int(run_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def call_outbox(records: DataFrame, docs: DataFrame, run_time: dt.datetime) -> DataFrame:
    return records.select("doc_id", "call_id").join(docs, "doc_id").select(
        "call_id", "doc_id", F.lit(epoch_millis(run_time)).cast("long").alias("timestamp_ms"), F.col("name").alias("title"),
        F.col("text").alias("body"), F.lit(CALL_DIRECTION).alias("direction"), F.lit(CALL_STATUS).alias("status"))


def call_associations(records: DataFrame, matches: DataFrame) -> DataFrame:
    return records.select("doc_id", "call_id").join(matches.where(F.col("matched")), "doc_id").select(
        "call_id", "position", "contact_id", F.lit(ASSOCIATION_CATEGORY).alias("category"),
        F.lit(ASSOCIATION_TYPE_ID).cast("int").alias("type_id"))


def draft_outbox(records: DataFrame, drafts: DataFrame) -> DataFrame:
    rows = records.select("doc_id", "draft_id", "participant", "participant_emails").join(drafts.select("doc_id", "subject", "body"), "doc_id")
    recipients = F.when(F.size("participant_emails") > 0, F.array_join("participant_emails", ", "))
    subject = F.coalesce(F.col("subject"), F.concat(F.lit(DEFAULT_SUBJECT_PREFIX), F.col("participant")))
    body = F.coalesce(F.col("body"), F.lit(""))
    out = rows.select("draft_id", "doc_id", recipients.alias("recipients"), subject.alias("subject"), body.alias("body"))
    return out.withColumn("raw", mime_raw(F.col("recipients"), F.col("subject"), F.col("body")))


def new_log_rows(log: DataFrame, records: DataFrame, docs: DataFrame, log_columns: list[str]) -> DataFrame:
    """New log rows in processing order (newest document first) numbered after the current maximum.

    The current maximum is a scalar subquery over the log.
    """
    ordered = records.join(docs.select("doc_id", "modified_time"), "doc_id")
    ranked = with_position(ordered, _newest_first(), "_n")
    top = log.agg(F.coalesce(F.max("log_seq"), F.lit(0))).scalar()
    return ranked.withColumn("log_seq", (top + F.col("_n")).cast("long")).select(*log_columns)


def meeting_log_view(log: DataFrame, call_url_template: str | None = "https://crm.example/{portal_id}/calls",
                     draft_url: str | None = "https://mail.example/drafts") -> DataFrame:
    """The dashboard's meeting table: newest first, with fallbacks, status and links."""
    dash = F.lit("—")
    summary = F.when(F.col("summary").isNull() | (F.col("summary") == ""), dash).otherwise(F.substring("summary", 1, VIEW_SUMMARY_CHARS))
    if call_url_template:
        head, _, tail = call_url_template.partition("{portal_id}")
        call_link = F.when(F.col("portal_id").isNotNull(), F.concat(F.lit(head), F.col("portal_id"), F.lit(tail)))
    else:
        call_link = F.lit(None).cast("string")
    draft_link = F.when(F.col("draft_id").isNotNull(), F.lit(draft_url)) if draft_url else F.lit(None).cast("string")
    ranked = with_position(log, [F.col("log_seq").desc()])
    return ranked.select(
        "position", "log_seq", F.coalesce(F.date_format("date", "yyyy-MM-dd"), dash).alias("date"),
        F.coalesce(F.col("participant"), dash).alias("participant"), F.coalesce(F.col("company"), dash).alias("company"),
        summary.alias("summary"), F.when(F.col("follow_up_done"), "Done").otherwise("Pending").alias("status"),
        call_link.cast("string").alias("call_link"), draft_link.cast("string").alias("draft_link"))


def duplicate_follow_ups(log: DataFrame) -> DataFrame:
    """Titles followed up more than once, with their call and draft ids in log order."""
    entries = F.array_sort(F.collect_list(F.struct("log_seq", "call_id", "draft_id")))
    return log.groupBy("source_doc").agg(F.count(F.lit(1)).alias("entries"), entries.alias("_e"), F.min("log_seq").alias("first_seq")).where(
        F.col("entries") > 1).select(
        "source_doc", "entries", F.transform("_e", lambda x: x["call_id"]).alias("call_ids"),
        F.transform("_e", lambda x: x["draft_id"]).alias("draft_ids"), "first_seq")


def meeting_counts(log: DataFrame, new_docs: DataFrame, processed: DataFrame) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1))).scalar() for df in (log, new_docs, processed)]
    row = log.sparkSession.range(1).select(counts[0].alias("meetings_logged"), counts[1].alias("docs_new"), counts[2].alias("docs_processed"))
    return row.withColumn("docs_failed", F.col("docs_new") - F.col("docs_processed"))
