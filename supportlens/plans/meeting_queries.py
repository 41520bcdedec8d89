"""Meeting-side queries: documents, calendar matching, contacts, drafts, records and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators import calendar as cal
from supportlens.operators import contacts as ct
from supportlens.operators import follow_up as fu
from supportlens.sources import meetings as ms
from supportlens.sources.tables import read_table

PORTAL_ID = "7302915"
SEARCH_TEXT = "weekly check-in"


def docs(spark: SparkSession, root: str) -> DataFrame:
    return ms.meeting_doc_scan(read_table(spark, root, "meeting_docs"))


def events(spark: SparkSession, root: str) -> DataFrame:
    return ms.current_calendar_events(read_table(spark, root, "calendar_events"))


def log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meeting_log", missing_ok=True)


class FollowUp:
    """The per-document follow-up steps for a set of documents, as DataFrames.

    With ``fixed`` what the calendar and the contacts say is worked out once and
    checkpointed, for jobs that use it more than once.
    """

    def __init__(self, to_process: DataFrame, events: DataFrame, contacts: DataFrame, replies: DataFrame | None = None,
                 portal_id: str | None = PORTAL_ID, fixed: bool = False):
        self.docs, self.portal_id = to_process, portal_id
        self.times = cal.meeting_time(to_process)
        self.candidates = cal.calendar_candidates(self.times, events)
        self.best = cal.best_calendar_event(to_process, self.candidates, events)
        if fixed:
            self.best = self.best.checkpoint(eager=True)
        self.attendees = cal.meeting_attendees(self.best, events)
        self.matches = ct.match_contacts(self.attendees, ms.contact_email_index(contacts))
        if fixed:
            self.matches = self.matches.checkpoint(eager=True)
        self.participants = ct.meeting_participants(to_process, cal.chosen_attendee_lists(self.best, events), self.matches)
        if fixed:
            self.participants = self.participants.checkpoint(eager=True)
        self.prompts = fu.follow_up_prompts(to_process, self.participants)
        if replies is not None:
            self.use_replies(replies)

    def use_replies(self, replies: DataFrame) -> None:
        """Read the drafts from the model's ``replies`` and make the log records of those that worked."""
        self.drafts = fu.draft_follow_ups(self.prompts, replies)
        self.records = fu.meeting_records(self.docs, self.drafts, self.times, self.participants, self.portal_id)


def follow_up_for(spark: SparkSession, root: str, to_process: DataFrame | None = None) -> FollowUp:
    d = docs(spark, root)
    return FollowUp(d if to_process is None else to_process, events(spark, root), read_table(spark, root, "contacts"),
                    read_table(spark, root, "draft_replies"))


def unlogged(spark: SparkSession, root: str) -> FollowUp:
    """The follow-up steps for the documents that are not in the log."""
    return follow_up_for(spark, root, fu.unlogged_docs(docs(spark, root), log(spark, root)))


def meeting_doc_scan(spark: SparkSession, root: str) -> DataFrame:
    """Exported notes documents."""
    return docs(spark, root)


def recent_docs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest notes documents."""
    return fu.recent_docs(docs(spark, root), k)


def find_doc(spark: SparkSession, root: str, q: str = SEARCH_TEXT) -> DataFrame:
    """The newest notes document whose title contains a text."""
    return fu.find_doc(docs(spark, root), q)


def new_meeting_docs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Documents a refresh should process."""
    return fu.new_meeting_docs(docs(spark, root), log(spark, root), k)


def meeting_time(spark: SparkSession, root: str) -> DataFrame:
    """Meeting time of each notes document."""
    return cal.meeting_time(docs(spark, root))


def current_calendar_events(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each calendar event."""
    return events(spark, root)


def calendar_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar events around each meeting time."""
    return follow_up_for(spark, root).candidates


def best_calendar_event(spark: SparkSession, root: str) -> DataFrame:
    """Each meeting's chosen calendar event."""
    return follow_up_for(spark, root).best


def meeting_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Attendees of each meeting's chosen event."""
    return follow_up_for(spark, root).attendees


def contact_email_index(spark: SparkSession, root: str) -> DataFrame:
    """One CRM contact per e-mail address."""
    return ms.contact_email_index(read_table(spark, root, "contacts"))


def match_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Attendees matched to CRM contacts."""
    return follow_up_for(spark, root).matches


def duplicate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses held by more than one contact."""
    return ct.duplicate_contacts(read_table(spark, root, "contacts"))


def meeting_participants(spark: SparkSession, root: str) -> DataFrame:
    """Participants and company of each meeting."""
    return follow_up_for(spark, root).participants


def follow_up_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One follow-up request per unlogged document."""
    return unlogged(spark, root).prompts


def parse_follow_up_replies(spark: SparkSession, root: str) -> DataFrame:
    """Recorded follow-up replies read into subject and body."""
    return fu.parse_follow_up_replies(read_table(spark, root, "draft_replies"))


def meeting_records(spark: SparkSession, root: str) -> DataFrame:
    """Log records of the documents followed up in this run."""
    return unlogged(spark, root).records


def meeting_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """The meeting log in append order."""
    return ms.meeting_log_scan(log(spark, root))


def meeting_log_view(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's meeting table."""
    return fu.meeting_log_view(log(spark, root))


def duplicate_follow_ups(spark: SparkSession, root: str) -> DataFrame:
    """Documents followed up more than once."""
    return fu.duplicate_follow_ups(log(spark, root))


def meeting_counts(spark: SparkSession, root: str) -> DataFrame:
    """Meetings logged and documents new and processed in a refresh."""
    new = new_meeting_docs(spark, root)
    f = follow_up_for(spark, root, docs(spark, root).join(new.select("doc_id"), "doc_id", "left_semi"))
    return fu.meeting_counts(log(spark, root), new, f.records)
