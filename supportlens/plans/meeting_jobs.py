"""The meeting follow-up job: process documents, write outboxes, append the log.

A store folder holds the job's tables: ``call_outbox``, ``call_associations``,
``draft_outbox``, ``meeting_log`` (rows appended by this job; the log given as
input stays untouched), ``failures`` and, for refreshes, ``refresh_counts``. What
a run adds to them is committed at once (see :mod:`supportlens.sources.batch_store`),
so a stopped run leaves neither a call without a log row nor one of them twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions import ntz_literal
from supportlens.models import template_draft_model
from supportlens.operators import follow_up as fu
from supportlens.operators.enrichment import final_calls
from supportlens.operators.model_stage import ModelFactory, call_in_waves
from supportlens.plans import meeting_queries as mq
from supportlens.session import scratch_folder
from supportlens.sources.batch_store import BatchStore
from supportlens.sources.sinks import append_rows, read_or_empty
from supportlens.sources.tables import read_table

FAILURES = schemas.struct_of(("doc_id", schemas.S), ("name", schemas.S), ("reason", schemas.S), ("run_time", schemas.TS))


@dataclass
class FollowUpRun:
    """What one run added to the store's tables."""

    new_log_rows: DataFrame
    failures: DataFrame
    documents: DataFrame
    calls: DataFrame
    associations: DataFrame
    drafts: DataFrame


def job_log(spark: SparkSession, initial_log: DataFrame, store: str) -> DataFrame:
    """The meeting log as the job sees it: the given log and the rows this job appended."""
    return initial_log.unionByName(BatchStore(spark, store).read("meeting_log", schemas.MEETING_LOG))


def not_followed_up(docs: DataFrame, initial_log: DataFrame, store: str) -> DataFrame:
    """Documents whose title is not in the initial log and that this job has not logged yet.

    Titles are checked against the log as it stood before the job, as a single
    batch run does; documents are then de-duplicated by id against the rows the
    job itself appended, so no document is ever logged twice.
    """
    fresh = fu.unlogged_docs(docs, initial_log)
    done = BatchStore(docs.sparkSession, store).read("meeting_log", schemas.MEETING_LOG).select(F.col("call_id").alias("_call_id"))
    return fresh.withColumn("_call_id", fu.stable_id("call", F.col("doc_id"))).join(done, "_call_id", "left_anti").drop("_call_id")


def draft_failures(prompts: DataFrame, replies: DataFrame, drafts: DataFrame) -> DataFrame:
    """Why each document without a usable draft failed: no reply, API error or unreadable reply."""
    calls = final_calls(replies, key="doc_id").select("doc_id", "reply", "error")
    failed = drafts.where(~F.col("ok")).select("doc_id").join(calls, "doc_id", "left")
    reason = F.when(F.col("reply").isNull() & F.col("error").isNull(), "no_reply").when(F.col("reply").isNull(), F.concat(F.lit("api_error: "), F.col("error"))).otherwise("parse_error")
    return failed.select("doc_id", reason.alias("reason"))


def call_draft_model(prompts: DataFrame, model_factory: ModelFactory, store: str, **settings) -> DataFrame:
    """Call the model for each follow-up prompt; its reply log, one row per call, as stored below ``store``."""
    folder = f"{store}/draft_calls/{uuid.uuid4().hex}"
    for _ in call_in_waves(prompts, model_factory, f"{store}/draft_prompts", folder, "doc_id",
                           **{"system": fu.FOLLOW_UP_SYSTEM_PROMPT, "max_tokens": 2048} | settings):
        pass
    return read_or_empty(prompts.sparkSession, folder, schemas.DRAFT_REPLY_LOG)


def run_follow_up(spark: SparkSession, to_process: DataFrame, events: DataFrame, contacts: DataFrame,
                  replies: DataFrame | ModelFactory, initial_log: DataFrame, store: str, portal_id: str | None = mq.PORTAL_ID,
                  run_time: dt.datetime | None = None, check_log: bool = True, **settings) -> FollowUpRun:
    """Follow up ``to_process`` (notes documents) and record the results in ``store``.

    ``replies`` are recorded replies for the documents, or a model to call for
    them (with the ``settings`` of the model stage). With ``check_log`` documents
    whose title is already logged are skipped. Documents that are in the
    outboxes already get no second call or draft.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    tables, log = BatchStore(spark, store), job_log(spark, initial_log, store)
    docs = fu.unlogged_docs(to_process, log) if check_log else to_process
    docs = docs.checkpoint(eager=True)
    f = mq.FollowUp(docs, events, contacts, None, portal_id, fixed=True)
    if callable(replies):
        replies = call_draft_model(f.prompts, replies, store, **settings)
    f.use_replies(replies)
    records = f.records.checkpoint(eager=True)
    sent = tables.read("call_outbox", schemas.CALL_OUTBOX).select("doc_id")
    unsent = records.join(sent, "doc_id", "left_anti")
    failures = draft_failures(f.prompts, replies, f.drafts).join(docs.select("doc_id", "name"), "doc_id").select(
        "doc_id", "name", "reason", ntz_literal(run_time).alias("run_time"))
    added = tables.commit({
        "call_outbox": fu.call_outbox(unsent, docs, run_time),
        "call_associations": fu.call_associations(unsent, f.matches),
        "draft_outbox": fu.draft_outbox(unsent, f.drafts),
        "meeting_log": fu.new_log_rows(log, records, docs, schemas.MEETING_LOG_COLUMNS),
        "failures": failures,
    })
    return FollowUpRun(added["meeting_log"], added["failures"], docs, added["call_outbox"], added["call_associations"], added["draft_outbox"])


def _inputs(spark: SparkSession, root: str):
    return (mq.events(spark, root), read_table(spark, root, "contacts"), read_table(spark, root, "draft_replies"), mq.log(spark, root))


def _run(spark: SparkSession, root: str, to_process: DataFrame, check_log: bool, store: str | None, run_time) -> FollowUpRun:
    events, contacts, replies, log = _inputs(spark, root)
    return run_follow_up(spark, to_process, events, contacts, replies, log, store or scratch_folder(spark, "meetings"),
                         run_time=run_time, check_log=check_log)


def _follow_up_all(spark: SparkSession, root: str, store: str | None, run_time: dt.datetime | None) -> FollowUpRun:
    return _run(spark, root, mq.docs(spark, root), True, store, run_time)


def meeting_follow_up(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up every unlogged notes document; the new log rows."""
    return _follow_up_all(spark, root, store, run_time).new_log_rows


def call_outbox(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up every unlogged notes document; the call records this added to the outbox."""
    return _follow_up_all(spark, root, store, run_time).calls


def call_associations(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up every unlogged notes document; the call-to-contact links this added."""
    return _follow_up_all(spark, root, store, run_time).associations


def draft_outbox(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up every unlogged notes document; the e-mail drafts this added to the outbox."""
    return _follow_up_all(spark, root, store, run_time).drafts


def append_meeting_log(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up every unlogged notes document; the whole meeting log afterwards."""
    store = store or scratch_folder(spark, "meetings")
    _follow_up_all(spark, root, store, run_time)
    return job_log(spark, mq.log(spark, root), store)


def draft_follow_ups(spark: SparkSession, root: str, model_factory: ModelFactory = template_draft_model, store: str | None = None,
                     **settings) -> DataFrame:
    """Have the model write a follow-up e-mail for every unlogged notes document (the offline one if none is given)."""
    f = mq.unlogged(spark, root)
    prompts = f.prompts.checkpoint(eager=True)
    return fu.draft_follow_ups(prompts, call_draft_model(prompts, model_factory, store or scratch_folder(spark, "drafts"), **settings))


def meeting_refresh(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up the unlogged documents among the twenty newest; the new log rows."""
    events, contacts, replies, log = _inputs(spark, root)
    store = store or scratch_folder(spark, "meetings")
    before = job_log(spark, log, store).checkpoint(eager=True)
    newest = fu.new_meeting_docs(mq.docs(spark, root), before, 20).checkpoint(eager=True)
    picked = mq.docs(spark, root).join(newest.select("doc_id"), "doc_id", "left_semi")
    run = run_follow_up(spark, picked, events, contacts, replies, log, store, run_time=run_time)
    # The refresh's figures for the dashboard: meetings logged before it, documents new, processed and failed.
    append_rows(fu.meeting_counts(before, newest, run.new_log_rows), f"{store}/refresh_counts")
    return run.new_log_rows.orderBy("log_seq")


def follow_up_latest_doc(spark: SparkSession, root: str, store: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up the newest notes document, logged before or not."""
    latest = fu.recent_docs(mq.docs(spark, root), 1).select("doc_id")
    return _run(spark, root, mq.docs(spark, root).join(latest, "doc_id", "left_semi"), False, store, run_time).new_log_rows


def follow_up_named_doc(spark: SparkSession, root: str, q: str = mq.SEARCH_TEXT, store: str | None = None,
                        run_time: dt.datetime | None = None) -> DataFrame:
    """Follow up the newest notes document whose title contains ``q``, logged before or not."""
    named = fu.find_doc(mq.docs(spark, root), q).select("doc_id")
    return _run(spark, root, mq.docs(spark, root).join(named, "doc_id", "left_semi"), False, store, run_time).new_log_rows
