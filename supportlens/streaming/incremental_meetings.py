"""The meeting job as a restartable stream over arriving notes documents.

Each micro-batch appends its documents to ``landed`` and follows up those of
them whose title was not logged before the job and which the job has not
logged itself, through the same job as the batch run (outboxes skip
documents already present, the log is appended last). A batch whose follow-up
finished is marked done under ``done/batch_id=N`` and skipped on replay. Each
run starts with a batch pass over landed documents that are still unlogged,
which retries the failures of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens import schemas
from supportlens.plans import meeting_jobs as mj
from supportlens.sources import meetings as ms
from supportlens.sources.batch_store import BatchStore
from supportlens.sources.sinks import read_or_empty
from supportlens.streaming.common import batch_done, read_batches, run_available, stream_table, table_glob


class IncrementalMeetings:
    def __init__(self, spark: SparkSession, work: str, events: DataFrame, contacts: DataFrame, replies: DataFrame,
                 initial_log: DataFrame, portal_id: str | None = "7302915"):
        self.spark, self.work = spark, work
        self.events, self.contacts, self.replies, self.initial_log, self.portal_id = events, contacts, replies, initial_log, portal_id

    @property
    def store(self) -> str:
        return f"{self.work}/store"

    def landed(self) -> DataFrame:
        return ms.meeting_doc_scan(read_batches(self.spark, f"{self.work}/landed", schemas.MEETING_DOCS).drop("batch_id")).dropDuplicates(["doc_id"])

    def follow_up(self, docs: DataFrame) -> None:
        todo = mj.not_followed_up(docs, self.initial_log, self.store)
        mj.run_follow_up(self.spark, todo, self.events, self.contacts, self.replies, self.initial_log, self.store, self.portal_id,
                         check_log=False)

    def retry_unlogged(self) -> None:
        landed = self.landed()
        if not landed.isEmpty():
            self.follow_up(landed)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        done = f"{self.work}/done/batch_id={batch_id}"
        if batch_done(self.spark, done):
            return
        landed_dir = f"{self.work}/landed/batch_id={batch_id}"
        if not batch_done(self.spark, landed_dir):
            batch.write.mode("overwrite").parquet(landed_dir)
        self.follow_up(ms.meeting_doc_scan(read_or_empty(self.spark, landed_dir, schemas.MEETING_DOCS)).dropDuplicates(["doc_id"]))
        self.spark.range(1).write.mode("overwrite").parquet(done)

    def new_log_rows(self) -> DataFrame:
        return BatchStore(self.spark, self.store).read("meeting_log", schemas.MEETING_LOG)


def run_incremental_meetings(spark: SparkSession, docs_source: str, job: IncrementalMeetings,
                             batch_bytes: int = 1 << 30) -> DataFrame:
    """Retry unlogged landed documents, then consume the document stream; all log rows this job added.

    Each micro-batch reads the whole calendar, contacts and log, so small ones would mostly repeat that.
    """
    job.retry_unlogged()
    stream = stream_table(spark, docs_source, schemas.MEETING_DOCS, batch_bytes)
    run_available(stream.writeStream.foreachBatch(job.apply_batch), f"{job.work}/checkpoint")
    return job.new_log_rows()


def incremental_meetings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The new log rows after streaming the whole document table through the meeting job."""
    from supportlens.plans import meeting_queries as mq
    from supportlens.session import scratch_folder
    from supportlens.sources.tables import read_table
    job = IncrementalMeetings(spark, work or scratch_folder(spark, "incremental-meetings"), mq.events(spark, root),
                              read_table(spark, root, "contacts"), read_table(spark, root, "draft_replies"), mq.log(spark, root))
    return run_incremental_meetings(spark, table_glob(root, "meeting_docs"), job)
