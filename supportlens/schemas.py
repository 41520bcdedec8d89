"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()


def struct_of(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Ticket export columns, all text; extra columns of an export pass through.
TICKET_COLUMNS = ["ticket_id", "ticket_name", "transcript", "ttc", "company", "contact", "created", "priority", "channel"]
TICKET_REQUIRED = ["ticket_id", "transcript", "ttc", "company", "contact", "created"]
# Header names of the CSV export and the names the jobs use.
TICKET_CSV_HEADERS = {
    "Ticket ID": "ticket_id",
    "Ticket name": "ticket_name",
    "query_transcript": "transcript",
    "TTC_generated": "ttc",
    "Associated Company": "company",
    "Associated Contact": "contact",
    "generated create date": "created",
}
TICKETS = struct_of(*[(c, S) for c in TICKET_COLUMNS])

PRODUCTS = struct_of(("pos", L), ("product_name", S), ("category", S))

LABEL_FIELDS = [
    "feature_request_flag", "feature_request_description", "product_quality_score", "product_quality_reason",
    "sentiment_score", "client_experience_quality_score", "client_experience_quality_reason",
]
TICKET_LABELS = struct_of(("ticket_id", S), ("labeled_at", TS), *[(c, S) for c in LABEL_FIELDS])

# One model call per row: the reply log written by the model stage.
REPLY_LOG = struct_of(("reply_id", L), ("ticket_id", S), ("attempt", I), ("requested_at", TS), ("reply", S), ("error", S))
DRAFT_REPLY_LOG = struct_of(("reply_id", L), ("doc_id", S), ("attempt", I), ("requested_at", TS), ("reply", S), ("error", S))

DELIVERY_LOG = struct_of(
    ("delivery_id", L), ("call_id", S), ("draft_id", S), ("status", S), ("reported_at", TS), ("delivered_at", TS), ("error", S))
MEETING_DOCS = struct_of(("doc_id", S), ("name", S), ("mime_type", S), ("modified_time", TS), ("text", S))

ENTRY_POINT = struct_of(("entry_point_type", S), ("uri", S))
ATTENDEE = struct_of(("email", S), ("display_name", S), ("is_self", B), ("response_status", S))
CALENDAR_EVENTS = struct_of(
    ("event_id", L), ("calendar_id", S), ("start_time", TS), ("end_time", TS), ("status", S), ("summary", S),
    ("entry_points", T.ArrayType(ENTRY_POINT)), ("attendees", T.ArrayType(ATTENDEE)), ("updated", TS),
)

CONTACTS = struct_of(("contact_id", L), ("email", S), ("firstname", S), ("lastname", S), ("company", S), ("created_at", TS))

MEETING_LOG = struct_of(
    ("log_seq", L), ("date", D), ("participant", S), ("participant_emails", T.ArrayType(S)), ("company", S),
    ("summary", S), ("follow_up_done", B), ("call_id", S), ("portal_id", S), ("draft_id", S), ("source_doc", S),
)
MEETING_LOG_COLUMNS = [f.name for f in MEETING_LOG.fields]

CALL_OUTBOX = struct_of(("call_id", S), ("doc_id", S), ("timestamp_ms", L), ("title", S), ("body", S), ("direction", S), ("status", S))
CALL_ASSOCIATIONS = struct_of(("call_id", S), ("position", I), ("contact_id", L), ("category", S), ("type_id", I))
DRAFT_OUTBOX = struct_of(("draft_id", S), ("doc_id", S), ("recipients", S), ("subject", S), ("body", S), ("raw", S))

ENRICHED_LABEL_COLUMNS = [
    "ticket_id", "labeled_at", "feature_request_flag", "feature_request_description", "product_quality_score",
    "product_quality_reason", "speed_percentile_score", "sentiment_score", "client_experience_quality_score",
    "client_experience_quality_reason",
]

TABLES = {
    "tickets": TICKETS,
    "products": PRODUCTS,
    "ticket_labels": TICKET_LABELS,
    "ticket_replies": REPLY_LOG,
    "draft_replies": DRAFT_REPLY_LOG,
    "meeting_docs": MEETING_DOCS,
    "calendar_events": CALENDAR_EVENTS,
    "contacts": CONTACTS,
    "meeting_log": MEETING_LOG,
    "delivery_log": DELIVERY_LOG,
}
