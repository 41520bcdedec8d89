"""Briefs for customer meetings: what happened with the customer before each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions import py_strip
from supportlens.operators.calendar import kept_attendees
from supportlens.sources.meetings import email_key

_SUMS = ["tickets", "low_experience", "feature_requests", "_rated", "_sentiment"]


def customer_meetings(events: DataFrame, contact_index: DataFrame, calendar_id: str = "primary") -> DataFrame:
    """``event_id, customer, start_time``: each company with a known contact among an event's guests."""
    live = events.where((F.col("calendar_id") == calendar_id) & (F.col("status") != "cancelled"))
    guests = live.select("event_id", "start_time", F.explode(kept_attendees(F.col("attendees"))).alias("_a")).withColumn("email_key", email_key("_a.email"))
    companies = contact_index.select("email_key", py_strip("company").alias("customer")).where(F.col("customer") != "")
    return guests.join(companies, "email_key").select("event_id", "customer", "start_time").distinct()


def customer_meeting_briefs(meetings: DataFrame, tickets: DataFrame, log: DataFrame, days: int = 90) -> DataFrame:
    """Per meeting: the customer's tickets of the ``days`` before it, their labels, and the last logged meeting.

    ``tickets`` has ``customer, created_ts`` and the labels of
    ``enriched_tickets`` (null for tickets without any). The tickets of a moment are
    summed up first. Running totals per customer then give the figures of a
    meeting as the difference of two of them, so a customer's tickets are never
    joined to its meetings.
    """
    moments = tickets.where(F.col("customer").isNotNull() & F.col("created_ts").isNotNull()).groupBy("customer", F.col("created_ts").alias("at")).agg(
        F.count("*").alias("tickets"), F.count_if(F.col("client_experience_quality_score") == "Low").alias("low_experience"),
        F.count_if(F.col("feature_request")).alias("feature_requests"), F.count("sentiment_num").alias("_rated"),
        F.coalesce(F.sum("sentiment_num"), F.lit(0)).alias("_sentiment"))
    begins = F.col("start_time") - F.make_dt_interval(days=F.lit(int(days)))
    edges = meetings.select("customer", F.explode(F.array(begins, F.col("start_time"))).alias("at")).distinct()
    edges = edges.join(moments.select("customer").distinct(), "customer", "left_semi")
    both = moments.withColumn("_edge", F.lit(1)).unionByName(edges.select("customer", "at", *[F.lit(0).cast("bigint").alias(c) for c in _SUMS], F.lit(0).alias("_edge")))
    # An edge comes before the tickets of the same moment: it has what was created earlier.
    so_far = Window.partitionBy("customer").orderBy("at", "_edge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = both.select("customer", "at", "_edge", F.struct(*[F.sum(c).over(so_far).alias(c) for c in _SUMS]).alias("_t")).where("_edge = 0").drop("_edge")

    dates = log.select(py_strip("company").alias("customer"), "date").where(F.col("customer") != "").distinct()
    days_of = meetings.select("customer", F.to_date("start_time").alias("_day")).distinct()
    seen = dates.select("customer", F.col("date").alias("_day"), "date").unionByName(days_of.withColumn("date", F.lit(None).cast("date")))
    earlier = Window.partitionBy("customer").orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    last = seen.select("customer", "_day", F.max("date").over(earlier).alias("last_meeting")).distinct()

    def at(column, name: str) -> DataFrame:
        return totals.select("customer", F.col("at").alias(column), F.col("_t").alias(name))

    rows = meetings.withColumn("_begins", begins).withColumn("_day", F.to_date("start_time"))
    rows = rows.join(at("_begins", "_before"), ["customer", "_begins"], "left").join(at("start_time", "_until"), ["customer", "start_time"], "left")
    rows = rows.join(last, ["customer", "_day"], "left")
    of = {c: F.coalesce(F.col(f"_until.{c}") - F.col(f"_before.{c}"), F.lit(0)) for c in _SUMS}
    return rows.select(
        "event_id", "customer", "start_time", *[of[c].alias(c) for c in _SUMS[:3]],
        F.when(of["_rated"] > 0, of["_sentiment"] / of["_rated"]).alias("avg_sentiment"), "last_meeting")
