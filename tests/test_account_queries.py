"""Product issues, wishes, meeting briefs and deliveries against brute force over the same tables."""

import datetime as dt
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from supportlens.operators import product_mentions, request_groups
from supportlens.plans.registry import QUERIES
from supportlens.sources.tables import read_table


def rows(spark, root, name):
    return QUERIES[name](spark, root).collect()


def by_ticket(spark, root, name):
    return {r["ticket_id"]: r for r in rows(spark, root, name)}


def in_word(char):
    return unicodedata.category(char)[0] == "L" or unicodedata.category(char) == "Nd"


def names(text, name):
    at = text.find(name)
    while at >= 0:
        end = at + len(name)
        if not (at and in_word(text[at - 1])) and not (end < len(text) and in_word(text[end])):
            return True
        at = text.find(name, at + 1)
    return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_issues(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    view, customer = by_ticket(spark, root, "enriched_tickets"), by_ticket(spark, root, "ticket_customer")
    texts = {r["ticket_id"]: (r["transcript"] or "").lower() for r in rows(spark, root, "ticket_scan")}
    products = {}
    for r in sorted(rows(spark, root, "product_catalogue"), key=lambda r: r["pos"]):
        products.setdefault(r["product_name"].strip().lower(), (r["product_name"].strip(), r["category"]))
    products.pop("", None)
    expected = set()
    for name, (shown, category) in products.items():
        having = [t for t, text in texts.items() if names(text, name)]
        expected.add((shown, category, len(having), len({customer[t]["customer"] for t in having} - {None}),
                      sum(t in view and view[t]["product_quality_score"] == "Low" for t in having), sum(t in view and view[t]["feature_request"] for t in having)))
    got = rows(spark, root, "product_issues")
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) and sum(r["tickets"] for r in got) > 0


def test_names_that_overlap_or_touch_other_words(spark):
    products = spark.createDataFrame([("hub a1", 1), ("hub", 2), ("a1 pro", 3), ("é-box", 4)], "name string, pos long")
    scan = spark.createDataFrame([("1", "Hub A12 is fine"), ("2", "the HUB A1 Pro, hub"), ("3", "éhub É-Box"), ("4", None), ("5", "")], "ticket_id string, transcript string")
    found = sorted(tuple(r) for r in product_mentions.product_mentions(scan, products).collect())
    assert found == [("1", 2), ("2", 1), ("2", 2), ("2", 3), ("3", 4)]
    assert product_mentions.product_mentions(scan, products.limit(0)).isEmpty()


def expected_groups(requests):
    """Groups of (ticket_id, description) by comparing all pairs of distinct word sets."""
    words = {t: frozenset(re.findall(r"[^\W_]+", d.lower())) for t, d in requests}
    sets = sorted({w for w in words.values() if w}, key=sorted)
    group = {s: s for s in sets}

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    for i, a in enumerate(sets):
        for b in sets[:i]:
            if 2 * len(a & b) >= len(a | b):
                group[root(a)] = root(b)
    members = defaultdict(list)
    for t, w in words.items():
        if w:
            members[root(w)].append(t)
    return {min(ids): set(ids) for ids in members.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_request_groups(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    customer, weeks = by_ticket(spark, root, "ticket_customer"), by_ticket(spark, root, "ticket_weeks")
    requests = {r["ticket_id"]: r["feature_request_description"] for r in rows(spark, root, "upsert_results")
                if (r["feature_request_flag"] or "").lower() in ("true", "1", "yes") and r["feature_request_description"]}
    expected = set()
    for first, ids in expected_groups(requests.items()).items():
        dates = [weeks[t]["created_ts"] for t in ids if t in weeks and weeks[t]["created_ts"]]
        expected.add((first, requests[first], len(ids), len({customer[t]["customer"] for t in ids if t in customer} - {None}), min(dates, default=None)))
    got = rows(spark, root, "feature_request_groups")
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_one_very_common_wish_and_long_chains(spark):
    # Made-up wishes: one that most tickets repeat, and a chain in which only neighbours are alike.
    wishes = [(f"{i:05}", "Please add a DARK mode!" if i % 2 else "dark mode: please, please add a") for i in range(3000)]
    wishes += [(f"c{i:03}", " ".join(f"w{j}" for j in range(i, i + 6))) for i in range(40)]
    wishes += [("x1", "?!"), ("x2", "export"), ("x3", "Export."), ("x4", "export to csv"), ("x5", None)]
    labels = spark.createDataFrame([(t, "yes", d) for t, d in wishes], "ticket_id string, feature_request_flag string, feature_request_description string")
    tickets = labels.select("ticket_id", F.lit("Acme").alias("customer"), F.lit(None).cast("timestamp_ntz").alias("created_ts"))
    got = {r["group_id"]: r["tickets"] for r in request_groups.feature_request_groups(labels, tickets.drop("created_ts"), tickets).collect()}
    assert got == {"00000": 3000, "c000": 40, "x2": 2, "x4": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_meeting_briefs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    view, weeks = by_ticket(spark, root, "enriched_tickets"), by_ticket(spark, root, "ticket_weeks")
    tickets = defaultdict(list)
    for t, r in by_ticket(spark, root, "ticket_customer").items():
        if weeks[t]["created_ts"]:
            tickets[r["customer"]].append((weeks[t]["created_ts"], view.get(t)))
    company = {r["email_key"]: (r["company"] or "").strip() for r in rows(spark, root, "contact_email_index")}
    logged = defaultdict(list)
    for r in read_table(spark, root, "meeting_log").collect():
        logged[(r["company"] or "").strip()].append(r["date"])
    expected = {}
    for e in rows(spark, root, "current_calendar_events"):
        if e["calendar_id"] != "primary" or e["status"] == "cancelled":
            continue
        for customer in {company.get((a["email"] or "").strip().lower(), "") for a in e["attendees"] or [] if not a["is_self"]} - {""}:
            start = e["start_time"]
            recent = [v for at, v in tickets[customer] if start - dt.timedelta(days=90) <= at < start]
            rated = [v["sentiment_num"] for v in recent if v and v["sentiment_num"] is not None]
            expected[e["event_id"], customer] = (
                start, len(recent), sum(bool(v) and v["client_experience_quality_score"] == "Low" for v in recent), sum(bool(v) and v["feature_request"] for v in recent),
                sum(rated) / len(rated) if rated else None, max((d for d in logged[customer] if d < start.date()), default=None))
    got = rows(spark, root, "customer_meeting_briefs")
    assert {(r["event_id"], r["customer"]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert any(v[1] for v in expected.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_up_delivery_status(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    reports = {r["delivery_id"]: r for r in read_table(spark, root, "delivery_log").collect()}.values()
    expected = set()
    for entry in read_table(spark, root, "meeting_log").collect():
        for outbox in ("call", "draft"):
            item = entry[f"{outbox}_id"]
            if item is None:
                continue
            about = sorted((r for r in reports if r[f"{outbox}_id"] == item), key=lambda r: (r["reported_at"], r["delivery_id"]))
            arrived = [r for r in about if r["status"] == "delivered"]
            state = "delivered" if arrived else "undelivered" if about else "missing"
            expected.add((entry["log_seq"], outbox, item, entry["source_doc"], len(about), state,
                          min((r["delivered_at"] for r in arrived if r["delivered_at"]), default=None), about[-1]["error"] if state == "undelivered" else None))
    got = rows(spark, root, "follow_up_delivery_status")
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
