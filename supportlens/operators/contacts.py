"""Matching meeting attendees to CRM contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.sources.meetings import email_key


def match_contacts(attendees: DataFrame, index: DataFrame) -> DataFrame:
    """Each attendee with at most one contact, matched on the stripped, lower-cased address."""
    keyed = attendees.withColumn("_key", email_key("email"))
    hits = index.select(F.col("email_key").alias("_key"), "contact_id", "company")
    return keyed.join(hits, "_key", "left").select(
        "doc_id", "position", "email", "contact_id", "company", F.col("contact_id").isNotNull().alias("matched"))


def duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """E-mail addresses held by more than one contact, with the id attendee matching keeps."""
    keyed = contacts.select(email_key("email").alias("email_key"), "contact_id").where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("contacts"), F.array_sort(F.collect_list("contact_id")).alias("contact_ids"),
        F.min("contact_id").alias("kept_id"),
    ).where(F.col("contacts") > 1)


def meeting_participants(docs: DataFrame, lists: DataFrame, matches: DataFrame) -> DataFrame:
    """Per document: attendee e-mails, the participant line, and the first matched contact's company."""
    company = matches.where(F.col("matched")).groupBy("doc_id").agg(F.min_by("company", "position").alias("_company"))
    rows = docs.select("doc_id").join(lists, "doc_id", "left").join(company, "doc_id", "left")
    emails = F.coalesce(F.col("emails"), F.array().cast("array<string>"))
    participant = F.when(F.size(emails) > 0, F.array_join("names", ", ")).otherwise(F.lit("Unknown"))
    return rows.select("doc_id", emails.alias("participant_emails"), participant.alias("participant"),
                       F.coalesce(F.col("_company"), F.lit("")).alias("company"))
