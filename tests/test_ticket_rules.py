"""Literal cases of the per-ticket rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators import enrichment as en
from supportlens.operators import percentile, rankings, reports
from supportlens.operators import tickets as tk
from supportlens.sources.labels import current_labels
from supportlens.sources.tickets import product_catalogue, ticket_scan


def _tickets(spark, rows):
    """rows: dicts with any ticket columns; the rest are null."""
    full = [tuple(r.get(c) for c in schemas.TICKET_COLUMNS) for r in rows]
    return spark.createDataFrame(full, schemas.TICKETS)


def _by_id(df, col):
    return {r["ticket_id"]: r[col] for r in df.collect()}


def test_ttc_seconds_valid_and_invalid(spark):
    cases = {"a": ("1:02:03", 3723), "b": ("05:30", 330), "c": ("100:00:00", 360000), "d": ("0:99:99", 6039),
             "e": ("1:-5:00", 3300), "f": (None, None), "g": ("", None), "h": ("0:00:00", None), "i": ("-1:00:00", None),
             "j": ("90", None), "k": ("1:2:3:4", None), "l": ("1:00:1.5", None), "m": ("1:2:", None), "n": ("soon", None),
             "o": ("  1:00:00 ", 3600), "p": (" 1:00:00　", 3600), "q": ("+1:00:00", 3600), "r": ("1 : 00 : 00", 3600)}
    df = ticket_scan(_tickets(spark, [{"ticket_id": k, "ttc": v[0]} for k, v in cases.items()]))
    got = _by_id(tk.ttc_seconds(df), "ttc_seconds")
    assert got == {k: v[1] for k, v in cases.items()}


def test_na_tokens_become_null_but_null_label_stays(spark):
    rows = [{"ticket_id": "1", "company": "N/A", "contact": "Null", "created": "", "ttc": "NaN", "priority": " NA"}]
    r = ticket_scan(_tickets(spark, rows)).first()
    assert (r["company"], r["contact"], r["created"], r["ttc"], r["priority"]) == (None, "Null", None, None, " NA")


def test_repeated_export_rows_collapse(spark):
    rows = [{"ticket_id": "7", "ticket_name": "x"}] * 3 + [{"ticket_id": "8", "ticket_name": "y"}]
    assert ticket_scan(_tickets(spark, rows)).count() == 2


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("1", "t")], "ticket_id string, transcript string")
    with pytest.raises(ValueError):
        ticket_scan(df)


def test_percentile_literal_cases(spark):
    rows = [("a", 10), ("b", 20), ("c", 20), ("d", 40), ("e", None)]
    secs = spark.createDataFrame(rows, "ticket_id string, ttc_seconds long")
    assert _by_id(percentile.speed_percentile(secs), "speed_percentile_score") == {"a": 25.0, "b": 75.0, "c": 75.0, "d": 100.0, "e": None}
    sixteen = spark.createDataFrame([(str(i), i + 1) for i in range(16)], "ticket_id string, ttc_seconds long")
    assert _by_id(percentile.speed_percentile(sixteen), "speed_percentile_score")["0"] == 6.2


def test_weeks_and_creation_times(spark):
    cases = {"a": ("07/01/2024 23:59", dt.datetime(2024, 1, 7, 23, 59), dt.date(2024, 1, 1)),
             "b": ("08/01/2024", dt.datetime(2024, 1, 8), dt.date(2024, 1, 8)),
             "c": ("31/02/2024 10:00", None, None), "d": ("2024-01-02", dt.datetime(2024, 1, 2), dt.date(2024, 1, 1)),
             "e": ("7/1/2024 9:05", dt.datetime(2024, 1, 7, 9, 5), dt.date(2024, 1, 1)),
             "f": ("unknown", None, None), "g": ("  08/01/2024 10:00:30 ", dt.datetime(2024, 1, 8, 10, 0, 30), dt.date(2024, 1, 8)),
             "h": ("2024-03-05 14:30", dt.datetime(2024, 3, 5, 14, 30), dt.date(2024, 3, 4)), "i": ("tbc", None, None),
             "j": ("01/13/2024", None, None), "k": ("10/03/2024 25:00", None, None)}
    df = ticket_scan(_tickets(spark, [{"ticket_id": k, "created": v[0]} for k, v in cases.items()]))
    got = {r["ticket_id"]: (r["created_ts"], r["week"]) for r in tk.ticket_weeks(df).collect()}
    assert got == {k: (v[1], v[2]) for k, v in cases.items()}


def test_customer_names(spark):
    cases = {"a": ("Acme", "x"), "b": ("NAN", "Jo (j@x.example)"), "c": (None, "(j@x.example)"), "d": (None, None),
             "e": ("  Acme ", None), "f": (" ", " nan "), "g": (None, "Ana Lima")}
    df = ticket_scan(_tickets(spark, [{"ticket_id": k, "company": v[0], "contact": v[1]} for k, v in cases.items()]))
    got = _by_id(tk.ticket_customer(df), "customer")
    assert got == {"a": "Acme", "b": "Jo", "c": "", "d": None, "e": "Acme", "f": None, "g": "Ana Lima"}


def test_flag_and_sentiment_numbers(spark):
    flags = ["True", "YES", "1", "y", "1.0", None, " yes"]
    sentiments = ["positive", "neutral", "negative", "Positive", None, "x", "neutral"]
    rows = [(str(i), dt.datetime(2025, 1, 1), f, None, None, None, s, None, None) for i, (f, s) in enumerate(zip(flags, sentiments))]
    labels = spark.createDataFrame(rows, schemas.TICKET_LABELS)
    got = {r["ticket_id"]: (r["feature_request"], r["sentiment_num"]) for r in tk.label_normalize(labels).collect()}
    assert got == {"0": (True, 2), "1": (True, 1), "2": (True, 0), "3": (False, None), "4": (False, None), "5": (False, None), "6": (False, 1)}


def test_current_labels_keep_latest_and_null_na_cells(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("1", t0, "true", None, "High", "r", "positive", "High", "r"),
            ("1", t1, "false", None, "", "r", "nan", "Low", "r"),
            ("1", t1, "false", None, "", "r", "nan", "Low", "r")]
    r = current_labels(spark.createDataFrame(rows, schemas.TICKET_LABELS)).collect()
    assert len(r) == 1 and r[0]["labeled_at"] == t1 and r[0]["product_quality_score"] is None and r[0]["sentiment_score"] is None


def test_catalogue_keeps_order_and_repeats(spark):
    rows = [(2, "B", None), (1, "A", "Hardware"), (3, None, "x"), (4, "nan", "y"), (5, "A", "NaN")]
    got = [tuple(r) for r in product_catalogue(spark.createDataFrame(rows, schemas.PRODUCTS)).orderBy("pos").collect()]
    assert got == [(1, "A", "Hardware"), (2, "B", None), (5, "A", None)]


def _view(spark, rows):
    schema = ("customer string, sentiment_num long, speed_percentile_score double, ttc_seconds long, feature_request boolean, "
              "product_quality_score string, client_experience_quality_score string, week date")
    return spark.createDataFrame(rows, schema)


def test_gauges_on_empty_and_boundary_views(spark):
    empty = _view(spark, [])
    s = reports.sentiment_index(empty).first()
    a = reports.avg_time_to_close(empty).first()
    assert (s["sentiment_index"], s["band"], s["rated_tickets"]) == (50.0, "warning", 0)
    assert (a["avg_hours"], a["band"], a["timed_tickets"]) == (0.0, "good", 0)
    two = _view(spark, [(None, None, None, 7200, False, None, None, None)])
    four = _view(spark, [(None, None, None, 14400, False, None, None, None)])
    assert reports.avg_time_to_close(two).first()["band"] == "warning"
    assert reports.avg_time_to_close(four).first()["band"] == "bad"
    k = reports.kpi_totals(empty).first()
    assert tuple(k) == (0, 0, 0, 0)


def test_bands_on_unrounded_means(spark):
    df = spark.createDataFrame([(1.5,), (0.8,), (0.79,), (32.96,), (33.0,), (66.0,)], "m double")
    got = df.select(reports.sentiment_band(F.col("m")).alias("s"), reports.speed_band(F.col("m")).alias("p")).collect()
    assert [r["s"] for r in got[:3]] == ["Positive", "Neutral", "Negative"]
    assert [r["p"] for r in got[3:]] == ["Fast", "Average", "Slow"]


@pytest.mark.parametrize("m,expected", [(0, (0, 0)), (2, (2, 0)), (4, (3, 1)), (7, (3, 3))])
def test_ranking_tiers_never_overlap(spark, m, expected):
    rows = [(f"c{i}", 1, 10.0 * i) for i in range(m)]
    df = spark.createDataFrame(rows, "customer string, tickets long, avg_percentile double").withColumn("speed", F.lit("x"))
    out = rankings.speed_ranking(df).collect()
    top = [r for r in out if r["tier"] == "top"]
    bottom = [r for r in out if r["tier"] == "bottom"]
    assert (len(top), len(bottom)) == expected
    assert not {r["customer"] for r in top} & {r["customer"] for r in bottom}
    if m == 7:
        assert [r["customer"] for r in sorted(top, key=lambda r: r["position"])] == ["c0", "c1", "c2"]
        assert [r["customer"] for r in sorted(bottom, key=lambda r: r["position"])] == ["c6", "c5", "c4"]


def test_ranking_ties_break_by_customer(spark):
    rows = [("b", 1, 1.0, 0, 1, 0), ("a", 1, 1.0, 0, 1, 0), ("c", 1, 1.0, 0, 1, 0), ("d", 1, 1.0, 0, 1, 0)]
    df = spark.createDataFrame(rows, "customer string, tickets long, avg_sentiment double, positive long, neutral long, negative long").withColumn("label", F.lit("Neutral"))
    out = {(r["tier"], r["position"]): (r["customer"], r["breakdown"]) for r in rankings.sentiment_ranking(df).collect()}
    assert out[("top", 1)][0] == "a" and out[("bottom", 1)][0] == "d"
    assert out[("top", 1)][1] == "✅ 0  ➖ 1  ❌ 0"


def test_csv_export_with_row_index(spark, scratch):
    # A made-up export in the CSV layout, with a multi-line quoted transcript.
    text = ('Ticket ID,Ticket name,query_transcript,TTC_generated,Associated Company,Associated Contact,generated create date,extra\n'
            '17,"error, issue","Customer: it ""fails""\nAgent: ok",2:05:30,Acme,Jo (j@x.example),13/01/2024 09:05,x\n'
            '18,b,,0:10,,,,y\n')
    path = f"{scratch}/export.csv"
    with open(path, "w") as fh:
        fh.write(text)
    from supportlens.sources.tickets import read_ticket_csv
    raw = read_ticket_csv(spark, path, row_index=True)
    rows = {r["ticket_id"]: r for r in raw.collect()}
    assert rows["17"]["_row_index"] == 0 and rows["18"]["_row_index"] == 1
    assert rows["17"]["transcript"] == 'Customer: it "fails"\nAgent: ok' and rows["17"]["ticket_name"] == "error, issue"
    scan = {r["ticket_id"]: r for r in ticket_scan(raw.drop("_row_index")).collect()}
    assert scan["18"]["transcript"] is None and scan["17"]["extra"] == "x"


def test_feature_request_pages(spark):
    rows = [(str(i), f"t{i}", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), True, "ask") for i in range(45)]
    view = spark.createDataFrame(rows, "ticket_id string, ticket_name string, created_ts timestamp_ntz, feature_request boolean, feature_request_description string")
    page3 = reports.feature_requests(view, page=3).collect()
    assert [r["position"] for r in sorted(page3, key=lambda r: r["position"])] == list(range(41, 46))
    assert {r["requests"] for r in page3} == {45}
    assert reports.feature_requests(view, contains="T4").count() == 6


def test_dashboard_panels_agree_with_their_reports(spark, data_dir):
    from supportlens.plans.dashboard import support_dashboard
    from supportlens.plans.registry import QUERIES
    root = f"{data_dir}/odd"
    feed = support_dashboard(spark, root)
    counts = {r["panel"]: r["count"] for r in feed.groupBy("panel").count().collect()}
    for panel in ["kpi_totals", "sentiment_index", "avg_time_to_close", "weekly_kpis", "weekly_product_quality",
                  "weekly_experience_quality", "weekly_sentiment", "sentiment_ranking", "speed_ranking", "feature_requests", "meeting_log_view"]:
        name = "meeting_log" if panel == "meeting_log_view" else panel
        assert counts[name] == QUERIES[panel](spark, root).count(), panel
    positions = feed.groupBy("panel").agg(F.countDistinct("position").alias("p"), F.count("*").alias("n")).collect()
    assert all(r["p"] == r["n"] for r in positions)


def test_long_heads_of_the_pending_tickets_are_the_same(spark, monkeypatch):
    pending = spark.range(50).selectExpr("cast(id * 7 % 50 as string) as ticket_id")
    short = sorted(map(tuple, en.limit_pending(pending, 20).collect()))
    monkeypatch.setattr(en, "ONE_TASK_ROWS", 5)
    assert sorted(map(tuple, en.limit_pending(pending, 20).collect())) == short and len(short) == 20
