"""Properties checked against brute-force versions on generated rows."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.functions.durations import ttc_seconds_expr
from supportlens.operators import calendar as cal
from supportlens.operators import percentile

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
durations = st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=40 * 3600)), min_size=1, max_size=60)


def _brute(values):
    valid = [v for v in values if v is not None]
    n = len(valid)
    return [None if v is None else float(np.round(sum(1 for w in valid if w <= v) / n * 100, 1)) for v in values]


@SETTINGS
@given(durations)
def test_exact_percentile_equals_brute_force(spark, values):
    secs = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "ticket_id string, ttc_seconds long")
    got = {r["ticket_id"]: r["speed_percentile_score"] for r in percentile.speed_percentile(secs).collect()}
    assert [got[str(i)] for i in range(len(values))] == _brute(values)


@SETTINGS
@given(durations)
def test_approx_percentile_within_one_point(spark, values):
    secs = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "ticket_id string, ttc_seconds long")
    got = {r["ticket_id"]: r["speed_percentile_score"] for r in percentile.approx_speed_percentile(secs).collect()}
    exact = _brute(values)
    for i, v in enumerate(values):
        a = got[str(i)]
        if v is None:
            assert a is None
        else:
            assert abs(a - exact[i]) <= 1.0 and 0.0 <= a <= 100.0
    pairs = sorted((v, got[str(i)]) for i, v in enumerate(values) if v is not None)
    assert all(b[1] >= a[1] for a, b in zip(pairs, pairs[1:]))


def test_percentile_does_not_depend_on_partitioning(spark):
    rows = [(str(i), (i * 7919) % 5000 + 1) for i in range(3000)]
    secs = spark.createDataFrame(rows, "ticket_id string, ttc_seconds long")
    a = sorted(map(tuple, percentile.speed_percentile(secs.repartition(1)).collect()))
    b = sorted(map(tuple, percentile.speed_percentile(secs.repartition(13)).collect()))
    assert a == b


T0 = dt.datetime(2024, 5, 1)
events = st.lists(st.tuples(st.integers(0, 3000), st.one_of(st.none(), st.integers(0, 900)), st.booleans(), st.booleans()),
                  min_size=0, max_size=25)
times = st.lists(st.integers(0, 3000), min_size=1, max_size=8)


@SETTINGS
@given(events, times)
def test_calendar_candidates_equal_naive_range_join(spark, evs, ts):
    w = dt.timedelta(minutes=120)
    ev_rows = []
    for i, (start, length, primary, cancelled) in enumerate(evs):
        s = T0 + dt.timedelta(minutes=start)
        e = None if length is None else s + dt.timedelta(minutes=length)
        ev_rows.append((i, "primary" if primary else "team", s, e, "cancelled" if cancelled else "confirmed", "x", [], [], s))
    ev = spark.createDataFrame(ev_rows, schemas.CALENDAR_EVENTS)
    tm = spark.createDataFrame([(f"d{j}", T0 + dt.timedelta(minutes=t)) for j, t in enumerate(ts)], "doc_id string, meeting_time timestamp_ntz")
    got = sorted((r["doc_id"], r["rank"], r["event_id"]) for r in cal.calendar_candidates(tm, ev).collect())
    expected = []
    for j, t in enumerate(ts):
        mt = T0 + dt.timedelta(minutes=t)
        hits = sorted((r[2], r[0]) for r in ev_rows
                      if r[1] == "primary" and r[4] != "cancelled" and r[2] < mt + w and (r[3] or r[2]) > mt - w)
        expected += [(f"d{j}", k + 1, eid) for k, (_, eid) in enumerate(hits[:10])]
    assert got == sorted(expected)


def test_positions_follow_the_total_order_across_partitions(spark):
    from pyspark.sql import functions as F

    from supportlens.operators.positions import with_position
    rows = [(i, (i * 7919) % 1000, f"k{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, score long, key string").repartition(17)
    ranked = with_position(df, [F.col("score").desc(), F.col("key").asc()])
    got = [r["id"] for r in ranked.orderBy("position").collect()]
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[2]))]
    assert got == expected
    assert sorted(r["position"] for r in ranked.select("position").collect()) == list(range(1, 5001))
    empty = with_position(df.where(F.col("id") < 0), [F.col("id")])
    assert empty.count() == 0


def test_durations_are_parsed_once_per_use(spark):
    """The optimizer copies the expression, so its size multiplies."""
    plan = spark.range(1).select(ttc_seconds_expr(F.lit("1:02:03")).alias("s"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace") == 1 and plan.count("split(") == 1
