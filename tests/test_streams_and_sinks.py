"""Restartable streams and rerunnable sinks: results equal the batch jobs, nothing is stored twice."""

import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators import enrichment as en
from supportlens.operators import reports
from supportlens.operators import tickets as tk
from supportlens.operators.percentile import speed_percentile
from supportlens.plans import meeting_jobs as mj
from supportlens.plans import meeting_queries as mq
from supportlens.plans.ticket_queries import labels, scan
from supportlens.sources import batch_store
from supportlens.sources.batch_store import BatchStore
from supportlens.sources.enriched_csv import read_enriched_csv, write_enriched_csv
from supportlens.sources.tables import read_table
from supportlens.streaming import incremental_meetings as im
from supportlens.streaming import reply_merge_stream as rms
from supportlens.streaming import weekly_kpis_stream as wks

FOLLOW_UP_TABLES = {"call_outbox": schemas.CALL_OUTBOX, "call_associations": schemas.CALL_ASSOCIATIONS, "draft_outbox": schemas.DRAFT_OUTBOX,
                    "meeting_log": schemas.MEETING_LOG}


def _land(df, landing, name):
    """Write ``df`` as one Parquet file named ``name`` in the landing folder."""
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
    part = glob.glob(f"{tmp}/out/part-*.parquet")[0]
    shutil.copy(part, f"{landing}/{name}.parquet")


def _parts(df, n, key):
    h = F.pmod(F.xxhash64(key), F.lit(n))
    return [df.where(h == i) for i in range(n)]


def _sorted(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_weekly_stream_restarts_with_late_and_repeated_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    raw = read_table(spark, root, "ticket_labels")
    landing = f"{scratch}/landing"
    shutil.os.makedirs(landing)
    newer, older = raw.where(F.col("labeled_at") >= "2024-07-01"), raw.where(F.col("labeled_at") < "2024-07-01")
    work = f"{scratch}/work"
    _land(newer, landing, "a")
    wks.run_weekly_kpis_stream(spark, landing, scan(spark, root), work)
    _land(older, landing, "b")           # older rows arrive late
    _land(newer, landing, "c")           # repeated delivery
    got = wks.run_weekly_kpis_stream(spark, landing, scan(spark, root), work)
    again = wks.run_weekly_kpis_stream(spark, landing, scan(spark, root), work)
    expected = reports.weekly_kpis(tk.enriched_tickets(scan(spark, root), labels(spark, root)))
    assert _sorted(got) == _sorted(expected) == _sorted(again)


def test_reply_merge_stream_restarts(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    replies = read_table(spark, root, "ticket_replies")
    landing = f"{scratch}/landing"
    shutil.os.makedirs(landing)
    pct = speed_percentile(tk.ttc_seconds(scan(spark, root)))
    work = f"{scratch}/work"
    later, first = replies.where(F.col("attempt") > 1), replies.where(F.col("attempt") == 1)
    _land(later, landing, "a")           # later attempts first, first attempts late
    rms.run_reply_merge_stream(spark, landing, labels(spark, root), pct, work)
    _land(first, landing, "b")
    _land(later, landing, "c")
    got = rms.run_reply_merge_stream(spark, landing, labels(spark, root), pct, work)
    batch = en.assemble_enriched(en.with_reply_labels(en.final_calls(replies)), pct)
    expected = en.upsert_results(labels(spark, root), batch)
    assert _sorted(got.select(*expected.columns)) == _sorted(expected)


def test_meeting_job_rerun_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = f"{scratch}/store"
    first = mj.meeting_follow_up(spark, root, store=store).count()
    outbox = spark.read.parquet(f"{store}/call_outbox").count()
    drafts = spark.read.parquet(f"{store}/draft_outbox").count()
    assert first > 0 and outbox == first == drafts
    assert mj.meeting_follow_up(spark, root, store=store).count() == 0
    assert spark.read.parquet(f"{store}/call_outbox").count() == outbox
    assert spark.read.parquet(f"{store}/meeting_log").count() == first
    once = mj.follow_up_latest_doc(spark, root, store=store).count()
    calls = spark.read.parquet(f"{store}/call_outbox").count()
    twice = mj.follow_up_latest_doc(spark, root, store=store).count()
    assert once == twice <= 1
    assert spark.read.parquet(f"{store}/call_outbox").count() == calls
    failures = spark.read.parquet(f"{store}/failures")
    assert set(failures.columns) >= {"doc_id", "reason"}


@pytest.mark.parametrize("table", ["call_outbox", "call_associations", "draft_outbox", "append_meeting_log"])
def test_follow_up_tables_grow_together_and_once(spark, data_dir, scratch, table):
    root, store = f"{data_dir}/odd", f"{scratch}/store"
    first = getattr(mj, table)(spark, root, store=store).count()
    sizes = {t: BatchStore(spark, store).read(t, s).count() for t, s in FOLLOW_UP_TABLES.items()}
    assert 0 < sizes["call_outbox"] == sizes["draft_outbox"] == sizes["meeting_log"] and sizes["call_associations"] > 0
    again = getattr(mj, table)(spark, root, store=store).count()
    assert again == (first if table == "append_meeting_log" else 0)
    assert sizes == {t: BatchStore(spark, store).read(t, s).count() for t, s in FOLLOW_UP_TABLES.items()}


def test_stopped_follow_up_leaves_nothing_visible(spark, data_dir, scratch, monkeypatch):
    root, store = f"{data_dir}/odd", f"{scratch}/store"

    def stops(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(batch_store, "append_rows", stops)  # everything is written, nothing committed
    with pytest.raises(KeyboardInterrupt):
        mj.meeting_follow_up(spark, root, store=store)
    assert spark.read.parquet(f"{store}/call_outbox").count() > 0
    assert all(BatchStore(spark, store).read(t, s).isEmpty() for t, s in FOLLOW_UP_TABLES.items())
    monkeypatch.undo()
    rows = mj.meeting_follow_up(spark, root, store=store).count()
    assert rows == BatchStore(spark, store).read("call_outbox", schemas.CALL_OUTBOX).count() > 0


def test_incremental_meetings_restart_matches_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    docs = read_table(spark, root, "meeting_docs")
    landing = f"{scratch}/landing"
    shutil.os.makedirs(landing)
    a, b = _parts(docs, 2, "doc_id")
    work = f"{scratch}/work"

    def job():
        return im.IncrementalMeetings(spark, work, mq.events(spark, root), read_table(spark, root, "contacts"),
                                      read_table(spark, root, "draft_replies"), mq.log(spark, root))

    _land(a, landing, "a")
    im.run_incremental_meetings(spark, landing, job())
    _land(b, landing, "b")
    _land(a, landing, "c")
    got = im.run_incremental_meetings(spark, landing, job())
    expected = mj.meeting_follow_up(spark, root, store=f"{scratch}/batch")
    cols = [c for c in expected.columns if c != "log_seq"]
    assert _sorted(got.select(*cols)) == _sorted(expected.select(*cols))
    assert got.select("log_seq").distinct().count() == got.count()
    assert spark.read.parquet(f"{work}/store/call_outbox").count() == got.count()


def test_csv_round_trip_of_awkward_values(spark, scratch):
    # Made-up cells with the characters a CSV export has to survive.
    rows = [("1", 'say "hi", then\nleave', "  padded  ", "a\r\nb", "Null", "é ✅ 中文", None),
            ("2", ",", '"', "\\", "", "#", "x")]
    df = spark.createDataFrame(rows, "ticket_id string, a string, b string, c string, d string, e string, f string").where(F.col("d") != "")
    df = df.unionByName(spark.createDataFrame([("3", None, None, None, None, None, None)], df.schema))
    folder = f"{scratch}/csv"
    write_enriched_csv(df, folder)
    back = read_enriched_csv(spark, folder, df.columns)
    assert _sorted(back) == _sorted(df)
    write_enriched_csv(df.where(F.col("ticket_id") == "1"), folder)
    assert read_enriched_csv(spark, folder, df.columns).count() == 1


def test_refresh_reports_its_counts(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = f"{scratch}/store"
    rows = mj.meeting_refresh(spark, root, store=store).count()
    counts = spark.read.parquet(f"{store}/refresh_counts").first()
    assert counts["docs_processed"] == rows and counts["docs_new"] - counts["docs_failed"] == rows
    assert counts["meetings_logged"] == read_table(spark, root, "meeting_log").count()


def test_labels_that_arrive_before_their_ticket_count_once_it_is_exported(spark, scratch):
    # Tickets and labels made up for the test.
    tickets = spark.createDataFrame([("1", "01/01/2024 10:00"), ("2", "02/01/2024 10:00")], "ticket_id string, created string")
    label = {c: None for c in schemas.TICKET_LABELS.names} | {"labeled_at": dt.datetime(2024, 1, 5)}
    landing = f"{scratch}/landing"
    shutil.os.makedirs(landing)
    _land(spark.createDataFrame([label | {"ticket_id": t} for t in "12"], schemas.TICKET_LABELS), landing, "a")
    early = wks.run_weekly_kpis_stream(spark, landing, tickets.where("ticket_id = '1'"), f"{scratch}/work")
    assert [r["total_tickets"] for r in early.collect()] == [1]
    later = wks.run_weekly_kpis_stream(spark, landing, tickets, f"{scratch}/work")
    assert [r["total_tickets"] for r in later.collect()] == [2]


def test_first_meeting_run_has_nothing_to_retry(spark, scratch, monkeypatch):
    job = im.IncrementalMeetings(spark, f"{scratch}/work", None, None, None, None)
    followed = []
    monkeypatch.setattr(job, "follow_up", followed.append)
    job.retry_unlogged()
    assert followed == []
