"""Meeting-side sources: notes documents, the meeting log, calendar versions and CRM contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens import schemas

from supportlens.functions import py_strip
from supportlens.operators.positions import with_position
from supportlens.sources.labels import latest_per_key

NOTES_MIME_TYPE = "application/x-meeting-notes"


def read_exported_docs(spark: SparkSession, folder: str, glob: str = "*.txt", mime_type: str = NOTES_MIME_TYPE) -> DataFrame:
    """Exported notes files of a folder as a ``meeting_docs`` table.

    Each file becomes one document: ``doc_id`` is its path, ``name`` its file
    name without the extension, ``modified_time`` the file's modification time
    (wall clock of the session zone) and ``text`` its content decoded as UTF-8.
    Files are read whole by Spark's binary file source, in parallel. File
    systems reached through Hadoop paths cannot hold ``:`` in a file name, so an
    export whose titles carry times like ``15:56`` should keep titles in a side
    table joined on the path.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    base = F.url_decode(F.element_at(F.split(F.col("path"), "/"), -1))
    return files.select(
        F.col("path").alias("doc_id"), F.regexp_replace(base, r"\.[^.]*$", "").alias("name"), F.lit(mime_type).alias("mime_type"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_time"), F.decode(F.col("content"), "UTF-8").alias("text"))


def meeting_doc_scan(docs: DataFrame, mime_type: str = NOTES_MIME_TYPE) -> DataFrame:
    """Notes documents only (other exported files are left out); a null text is empty."""
    return docs.where(F.col("mime_type") == mime_type).select(
        "doc_id", "name", "modified_time", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def read_meeting_log_json(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """A meeting log stored as one JSON array of records, in append order.

    Each file is read whole and its array exploded with positions, so the
    append order becomes ``log_seq`` (1, 2, ... across files in name order). A
    missing file is an empty log. A file that is not a JSON array raises with
    ``strict`` (for jobs that append to the log) and counts as empty without
    it (for the dashboard).
    """
    from pyspark.errors import AnalysisException

    fields = T.StructType([f for f in schemas.MEETING_LOG.fields if f.name != "log_seq"])
    try:
        files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schemas.MEETING_LOG)
        raise
    parsed = files.withColumn("_records", F.from_json("value", T.ArrayType(fields), {"mode": "PERMISSIVE"}))
    if strict:
        bad = parsed.where(F.col("_records").isNull() & (F.trim("value") != "")).limit(1).count()
        if bad:
            raise ValueError(f"meeting log at {path} is not a JSON array of records")
    rows = parsed.select("_file", F.posexplode("_records").alias("_pos", "r"))
    ranked = with_position(rows, [F.col("_file"), F.col("_pos")], "log_seq")
    return ranked.select("log_seq", *[F.col(f"r.{f.name}").alias(f.name) for f in fields])


def meeting_log_scan(log: DataFrame) -> DataFrame:
    """The meeting log in append order with a 1-based position."""
    ranked = with_position(log, [F.col("log_seq").asc()])
    return ranked.select("position", *log.columns)


def current_calendar_events(events: DataFrame) -> DataFrame:
    """The latest version (greatest ``updated``) of each calendar event."""
    cols = [c for c in events.columns if c != "event_id"]
    return latest_per_key(events, "event_id", ["updated"], cols).select(*events.columns)


def email_key(c) -> F.Column:
    return F.lower(py_strip(c))


def contact_email_index(contacts: DataFrame) -> DataFrame:
    """One contact per stripped, lower-cased e-mail address: the lowest contact id."""
    keyed = contacts.select(email_key("email").alias("email_key"), "contact_id", "firstname", "lastname", "company").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return keyed.groupBy("email_key").agg(F.min(F.struct("contact_id", "firstname", "lastname", "company")).alias("_c")).select(
        "email_key", "_c.contact_id", "_c.firstname", "_c.lastname", "_c.company")
