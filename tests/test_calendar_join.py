"""The calendar join against all pairs, with busy hours, far-off ends and mistaken ends."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from supportlens.operators.calendar import calendar_candidates

START = dt.datetime(2024, 3, 1, 9)


def some_events(rng):
    rows = []
    for i in range(800):
        start = START + dt.timedelta(hours=rng.randrange(-30, 40), minutes=rng.choice([0, 15, 30, 7]), seconds=rng.choice([0, 0, 0, 13]),
                                     microseconds=rng.choice([0, 0, 500_000]))
        usual = start + dt.timedelta(minutes=rng.choice([30, 60]))
        odd = [None, start, start + dt.timedelta(seconds=rng.randrange(1, 300)), start - dt.timedelta(minutes=30), dt.datetime(9999, 1, 1)]
        rows.append((i, "primary", "confirmed", start, rng.choice(odd) if i % 8 == 0 else usual))
    return rows


@pytest.mark.parametrize("minutes,cap", [(120, 10), (0, 10), (30, 3)])
def test_first_candidates_match_all_pairs(spark, minutes, cap):
    rng = random.Random(minutes)
    events = some_events(rng)
    meetings = [(str(i), START + dt.timedelta(minutes=rng.randrange(-2000, 3000), microseconds=rng.choice([0, 250_000]))) for i in range(80)]
    schema = "event_id long, calendar_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz"
    found = calendar_candidates(spark.createDataFrame(meetings, "doc_id string, meeting_time timestamp_ntz"), spark.createDataFrame(events, schema), minutes, cap)
    reach, expected = dt.timedelta(minutes=minutes), []
    for doc_id, at in meetings:
        near = sorted((start, i) for i, _, _, start, end in events if start < at + reach and (end or start) > at - reach)
        expected += [(doc_id, n + 1, i) for n, (_, i) in enumerate(near[:cap])]
    assert sorted((r["doc_id"], r["rank"], r["event_id"]) for r in found.collect()) == sorted(expected)


def test_busy_hour_makes_no_list_of_all_pairs(spark):
    events = spark.range(20_000).select(
        F.col("id").alias("event_id"), F.lit("primary").alias("calendar_id"), F.lit("confirmed").alias("status"),
        F.lit("2024-03-01 09:00:00").cast("timestamp_ntz").alias("start_time"), F.lit("2924-03-01 10:00:00").cast("timestamp_ntz").alias("end_time"))
    times = spark.range(20_000).select(F.col("id").cast("string").alias("doc_id"), F.lit("2024-03-02 09:30:00").cast("timestamp_ntz").alias("meeting_time"))
    found = calendar_candidates(times, events)  # 400 million pairs overlap
    assert found.agg(F.count("*"), F.max("event_id")).first()[:] == (200_000, 9)
