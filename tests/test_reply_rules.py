"""Reading model replies, the resume rule and the enriched-row merge, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from supportlens import schemas
from supportlens.operators import enrichment as en

T0 = dt.datetime(2025, 1, 11)


def _replies(spark, replies):
    rows = [(i, f"t{i}", 1, T0, r, None if r is not None else "timeout") for i, r in enumerate(replies)]
    return spark.createDataFrame(rows, schemas.REPLY_LOG)


def test_fences_objects_and_parse_errors(spark):
    # Model replies made up for the test, some deliberately broken.
    obj = '{"feature_request_flag": true, "sentiment_score": "positive", "product_quality_score": "Null", "extra": 1}'
    replies = ["```json\n" + obj + "\n```", "{}", "oops", "[1]", "null", "  " + obj + "  ", obj + " trailing words",
               '{"feature_request_flag": 1, "client_experience_quality_score": "High"}', "```\n" + obj + "```"]
    out = {r["reply_id"]: r for r in en.parse_ticket_replies(_replies(spark, replies)).collect()}
    assert not out[0]["parse_error"] and out[0]["feature_request_flag"] == "true" and out[0]["product_quality_score"] == "Null"
    assert not out[1]["parse_error"] and out[1]["sentiment_score"] is None and out[1]["product_quality_reason"] is None
    assert out[2]["parse_error"] and out[2]["product_quality_reason"] == "PARSE_ERROR: oops" == out[2]["client_experience_quality_reason"]
    assert out[3]["parse_error"] and out[3]["product_quality_reason"] == "PARSE_ERROR: [1]"
    assert out[4]["parse_error"]
    assert not out[5]["parse_error"]
    assert out[6]["parse_error"]
    assert out[7]["feature_request_flag"] == "1" and out[7]["client_experience_quality_score"] == "High"
    assert not out[8]["parse_error"]


def test_parse_error_reason_keeps_first_300_characters(spark):
    long = "x" * 500
    r = en.parse_ticket_replies(_replies(spark, [long])).first()
    assert r["product_quality_reason"] == "PARSE_ERROR: " + "x" * 300


def test_final_call_and_outcomes(spark):
    # A made-up call log: retries, failures, a repeated delivery and a late lower attempt.
    rows = [(1, "a", 1, T0, None, "overloaded"), (2, "a", 2, T0 + dt.timedelta(minutes=1), "{}", None),
            (3, "b", 1, T0, None, "timeout"), (4, "b", 2, T0, None, "timeout"), (5, "b", 3, T0, None, "rate_limited"),
            (6, "c", 1, T0, "prose", None), (6, "c", 1, T0, "prose", None),
            (7, "d", 2, T0, "{}", None), (8, "d", 1, T0 + dt.timedelta(hours=1), None, "timeout")]
    out = {r["ticket_id"]: r for r in en.reply_outcomes(spark.createDataFrame(rows, schemas.REPLY_LOG)).collect()}
    assert (out["a"]["attempts"], out["a"]["api_errors"], out["a"]["final_reply_id"], out["a"]["outcome"]) == (2, 1, 2, "ok")
    assert (out["b"]["attempts"], out["b"]["api_errors"], out["b"]["outcome"]) == (3, 3, "api_error")
    assert (out["c"]["attempts"], out["c"]["outcome"]) == (1, "parse_error")
    assert (out["d"]["final_reply_id"], out["d"]["outcome"]) == (7, "ok")


def _labels(spark, rows):
    full = [(tid, T0, None, None, None, None, None, ce, reason) for tid, ce, reason in rows]
    return spark.createDataFrame(full, schemas.TICKET_LABELS)


def test_resume_rule(spark):
    scan = spark.createDataFrame([("1",), ("2",), ("3",), ("4",), ("5",)], "ticket_id string")
    labels = _labels(spark, [("1", "High", "ok"), ("2", "", "API_ERROR"), ("3", None, "PARSE_ERROR: x"), ("4", "  ", "API_ERROR")])
    got = {r["ticket_id"]: r["relabel"] for r in en.pending_tickets(scan, labels).collect()}
    assert got == {"2": True, "3": True, "4": True, "5": False}
    assert en.pending_tickets(scan, labels, resume=False).count() == 5


def test_limit_orders_ids_as_numbers(spark):
    pending = spark.createDataFrame([("10",), ("9",), ("100",), ("x1",), ("011",), ("2",)], "ticket_id string").withColumn("relabel", F.lit(False))
    got = [r["ticket_id"] for r in en.limit_pending(pending, 4).orderBy("position").collect()]
    assert got == ["2", "9", "10", "011"]
    every = [r["ticket_id"] for r in en.limit_pending(pending, None).orderBy("position").collect()]
    assert every == ["2", "9", "10", "011", "100", "x1"]
    assert en.limit_pending(pending, 0).count() == 0


def test_failed_labels_kinds(spark):
    labels = _labels(spark, [("1", None, "API_ERROR"), ("2", "", "PARSE_ERROR: x"), ("3", None, "odd"), ("4", "Low", "fine")])
    got = {r["ticket_id"]: r["failure"] for r in en.failed_labels(labels).collect()}
    assert got == {"1": "api_error", "2": "parse_error", "3": "other"}


def test_upsert_replaces_only_batch_tickets_and_is_idempotent(spark):
    old = _labels(spark, [("1", "High", "a"), ("2", "Low", "b")])
    batch = spark.createDataFrame([("2", T0, None, None, None, None, 50.0, None, "Medium", "new"), ("3", T0, None, None, None, None, 10.0, None, "High", "new")],
                                  "ticket_id string, labeled_at timestamp_ntz, feature_request_flag string, feature_request_description string, "
                                  "product_quality_score string, product_quality_reason string, speed_percentile_score double, sentiment_score string, "
                                  "client_experience_quality_score string, client_experience_quality_reason string")
    once = en.upsert_results(old, batch)
    got = {r["ticket_id"]: (r["source"], r["client_experience_quality_score"]) for r in once.collect()}
    assert got == {"1": ("earlier", "High"), "2": ("batch", "Medium"), "3": ("batch", "High")}
    twice = en.upsert_results(once.drop("source"), batch)
    assert sorted(map(tuple, twice.drop("source").collect())) == sorted(map(tuple, once.drop("source").collect()))


def test_catalogue_block_text(spark):
    cat = spark.createDataFrame([(2, "Hub", None), (1, "Router", "Networking"), (3, "Hub", "Hardware")], schemas.PRODUCTS)
    r = en.catalogue_block(cat).first()
    assert r["catalogue_text"] == "  - Router (Networking)\n  - Hub\n  - Hub (Hardware)" and r["products"] == 3
    empty = en.catalogue_block(spark.createDataFrame([], schemas.PRODUCTS)).first()
    assert empty["catalogue_text"] is None and empty["products"] == 0


def test_prompt_contents(spark):
    # Conversation turns made up for the test.
    rows = [("1", "Customer: hi\r\nAgent: hello", 23.44), ("2", "text", None), ("3", "t", 70.0)]
    to_label = spark.createDataFrame(rows, "ticket_id string, transcript string, speed_percentile_score double")
    block = spark.createDataFrame([("  - Router (Networking)", 1)], "catalogue_text string, products long")
    out = {r["ticket_id"]: r["prompt"] for r in en.ticket_prompts(to_label, block).collect()}
    assert out["1"].endswith("Customer: hi\r\nAgent: hello") and "23.4 (fast)" in out["1"] and "  - Router (Networking)" in out["1"]
    assert "unavailable" in out["2"] and "70.0 (slow)" in out["3"]
    for key in schemas.LABEL_FIELDS:
        assert key in out["1"]
    none = spark.createDataFrame([(None, 0)], "catalogue_text string, products long")
    assert "Products in our catalogue" not in en.ticket_prompts(to_label, none).first()["prompt"]
