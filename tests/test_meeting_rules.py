"""Literal cases of the meeting follow-up rules, on small rows built here (addresses are made up)."""

import base64
import datetime as dt
import email


from supportlens import schemas
from supportlens.operators import calendar as cal
from supportlens.operators import contacts as ct
from supportlens.operators import follow_up as fu
from supportlens.sources import meetings as ms

M = dt.datetime(2026, 3, 31, 15, 0)


def _docs(spark, rows):
    return spark.createDataFrame([(d, n, "application/x-meeting-notes", m, t) for d, n, m, t in rows], schemas.MEETING_DOCS)


def _event(eid, start, minutes=30, video=False, attendees=None, calendar="primary", status="confirmed", end=True):
    eps = [("video", "https://v.example/1")] if video else [("phone", "tel:1")]
    return (eid, calendar, start, start + dt.timedelta(minutes=minutes) if end else None, status, "s", eps, attendees or [], start)


def test_meeting_time_from_title_or_modified(spark):
    docs = _docs(spark, [("a", "x 2026/03/31 15:56 BST", M, ""), ("b", "x 2026/13/45 10:00", M, ""), ("c", "Untitled", M, ""),
                         ("d", "x 2026/03/31 09:05 and 2026/04/01 10:00", M, "")])
    got = {r["doc_id"]: (r["meeting_time"], r["from_title"]) for r in cal.meeting_time(docs).collect()}
    assert got == {"a": (dt.datetime(2026, 3, 31, 15, 56), True), "b": (M, False), "c": (M, False), "d": (dt.datetime(2026, 3, 31, 9, 5), True)}


def test_notes_only_and_empty_text(spark):
    docs = spark.createDataFrame([("a", "n", "application/x-meeting-notes", M, None), ("b", "n", "application/pdf", M, "x")], schemas.MEETING_DOCS)
    rows = ms.meeting_doc_scan(docs).collect()
    assert [(r["doc_id"], r["text"]) for r in rows] == [("a", "")]


def _choose(spark, events, t=M):
    times = spark.createDataFrame([("d", t)], "doc_id string, meeting_time timestamp_ntz")
    ev = spark.createDataFrame(events, schemas.CALENDAR_EVENTS)
    cands = cal.calendar_candidates(times, ev)
    return cands, cal.best_calendar_event(times.select("doc_id"), cands, ev).first()


def test_video_second_is_chosen(spark):
    _, best = _choose(spark, [_event(1, M - dt.timedelta(minutes=30)), _event(2, M, video=True), _event(3, M + dt.timedelta(minutes=5))])
    assert (best["event_id"], best["choice"]) == (2, "video")


def test_video_eleventh_is_never_seen(spark):
    events = [_event(i, M - dt.timedelta(minutes=100) + dt.timedelta(minutes=5 * i)) for i in range(1, 11)]
    events.append(_event(11, M + dt.timedelta(minutes=100), video=True))
    cands, best = _choose(spark, events)
    assert cands.count() == 10
    assert (best["event_id"], best["choice"]) == (1, "first")


def test_no_events_and_window_edges(spark):
    _, best = _choose(spark, [])
    assert (best["event_id"], best["choice"]) == (None, "none")
    events = [_event(1, M + dt.timedelta(minutes=120)),                       # starts exactly at t + w: out
              _event(2, M - dt.timedelta(minutes=150), minutes=30),           # ends exactly at t - w: out
              _event(3, M - dt.timedelta(minutes=150), minutes=31),           # ends just inside
              _event(4, M - dt.timedelta(minutes=119), end=False),            # no end: start must be inside
              _event(5, M, calendar="holidays"), _event(6, M, status="cancelled"),
              _event(7, M - dt.timedelta(days=2), minutes=3 * 24 * 60)]       # spans many buckets
    cands, _ = _choose(spark, events)
    assert sorted(r["event_id"] for r in cands.collect()) == [3, 4, 7]


def test_attendees_and_participants(spark):
    att = [("OWNER@x.example", None, True, "accepted"), ("Ana@Client.example", None, None, "accepted"),
           ("bo@client.example", "Bo Silva", False, None), (None, "Room 4B", False, None), ("Ana@client.example ", "Ana", False, None)]
    ev = spark.createDataFrame([_event(1, M, attendees=att)], schemas.CALENDAR_EVENTS)
    best = spark.createDataFrame([("d", 1, "first"), ("e", None, "none")], "doc_id string, event_id long, choice string")
    people = cal.meeting_attendees(best, ev).orderBy("position").collect()
    assert [(r["position"], r["email"], r["name"]) for r in people] == [
        (1, "Ana@Client.example", "Ana"), (2, "bo@client.example", "Bo Silva"), (3, "", "Room 4B"), (4, "Ana@client.example ", "Ana")]
    contacts = spark.createDataFrame([(20, " ana@client.example", "Ana", "L", None, M), (10, "ANA@CLIENT.EXAMPLE", "Ana", "L", None, M),
                                      (30, "bo@client.example", "Bo", "S", "Client Co", M)], schemas.CONTACTS)
    index = ms.contact_email_index(contacts)
    matches = ct.match_contacts(cal.meeting_attendees(best, ev), index)
    got = {r["position"]: (r["contact_id"], r["matched"]) for r in matches.collect()}
    assert got == {1: (10, True), 2: (30, True), 3: (None, False), 4: (10, True)}
    docs = spark.createDataFrame([("d",), ("e",)], "doc_id string")
    parts = {r["doc_id"]: r for r in ct.meeting_participants(docs, cal.chosen_attendee_lists(best, ev), matches).collect()}
    assert parts["d"]["participant"] == "Ana, Bo Silva, Room 4B, Ana"
    assert parts["d"]["company"] == ""          # the first matched contact has no company
    assert (parts["e"]["participant"], parts["e"]["participant_emails"], parts["e"]["company"]) == ("Unknown", [], "")
    dup = ct.duplicate_contacts(contacts).first()
    assert (dup["email_key"], dup["contacts"], dup["contact_ids"], dup["kept_id"]) == ("ana@client.example", 2, [10, 20], 10)


def test_only_self_attending_is_unknown(spark):
    ev = spark.createDataFrame([_event(1, M, attendees=[("me@x.example", None, True, None)])], schemas.CALENDAR_EVENTS)
    best = spark.createDataFrame([("d", 1, "first")], "doc_id string, event_id long, choice string")
    docs = spark.createDataFrame([("d",)], "doc_id string")
    matches = ct.match_contacts(cal.meeting_attendees(best, ev), ms.contact_email_index(spark.createDataFrame([], schemas.CONTACTS)))
    r = ct.meeting_participants(docs, cal.chosen_attendee_lists(best, ev), matches).first()
    assert (r["participant"], r["participant_emails"]) == ("Unknown", [])


def test_recent_find_and_new_docs(spark):
    docs = _docs(spark, [("a", "Weekly Check-in one", M, ""), ("b", "weekly check-in two", M + dt.timedelta(hours=1), ""),
                         ("c", "other", M + dt.timedelta(hours=2), ""), ("d", "other", M + dt.timedelta(hours=2), "")])
    recent = [r["doc_id"] for r in fu.recent_docs(docs, 3).orderBy("position").collect()]
    assert recent == ["c", "d", "b"]
    assert fu.find_doc(docs, "WEEKLY CHECK-IN").first()["doc_id"] == "b"
    assert fu.find_doc(docs, "nothing").count() == 0
    log = spark.createDataFrame([(1, M.date(), None, [], "", "", False, "c1", None, None, "other")], schemas.MEETING_LOG)
    assert [r["doc_id"] for r in fu.new_meeting_docs(docs, log, 3).collect()] == ["b"]


def test_draft_mime_round_trip(spark):
    rows = [("d1", "draft-1", "Ana, Bo", ["ana@client.example", "bo@client.example"]), ("d2", "draft-2", "Unknown", [])]
    records = spark.createDataFrame(rows, "doc_id string, draft_id string, participant string, participant_emails array<string>")
    drafts = spark.createDataFrame([("d1", "Thanks — next steps ✅", "Hi all,\nthanks.\n"), ("d2", None, None)], "doc_id string, subject string, body string")
    out = {r["doc_id"]: r for r in fu.draft_outbox(records, drafts).collect()}
    assert out["d1"]["recipients"] == "ana@client.example, bo@client.example"
    assert out["d2"]["recipients"] is None and out["d2"]["subject"] == "Follow-up: Meeting with Unknown" and out["d2"]["body"] == ""
    for key, row in out.items():
        msg = email.message_from_bytes(base64.urlsafe_b64decode(row["raw"] + "=" * (-len(row["raw"]) % 4)))
        subject = str(email.header.make_header(email.header.decode_header(msg["Subject"])))
        assert subject == row["subject"]
        assert msg.get_payload(decode=True).decode("utf-8").rstrip("\r\n") == row["body"].rstrip("\n").replace("\n", "\n")
        assert (msg["To"] is None) == (row["recipients"] is None)


def test_log_view_fallbacks_and_links(spark):
    log = spark.createDataFrame([(1, M.date(), None, [], None, "", True, "c1", "77", "r1", "a"),
                                 (2, M.date(), "Ana", ["a@x.example"], "", "x" * 130, False, "c2", None, None, "b")], schemas.MEETING_LOG)
    rows = {r["log_seq"]: r for r in fu.meeting_log_view(log).collect()}
    assert rows[2]["position"] == 1 and rows[1]["position"] == 2
    assert (rows[1]["participant"], rows[1]["company"], rows[1]["summary"], rows[1]["status"]) == ("—", "—", "—", "Done")
    assert rows[1]["call_link"] == "https://crm.example/77/calls" and rows[1]["draft_link"] == "https://mail.example/drafts"
    assert (rows[2]["company"], len(rows[2]["summary"]), rows[2]["status"], rows[2]["call_link"], rows[2]["draft_link"]) == ("", 120, "Pending", None, None)


def test_meeting_log_json_array(spark, scratch):
    import json
    import os
    # Made-up log records in the JSON-array layout.
    records = [{"date": "2024-01-03", "participant": "Ana", "participant_emails": ["a@x.example"], "company": "Acme", "summary": "s",
                "follow_up_done": False, "call_id": "c1", "portal_id": "1", "draft_id": "r1", "source_doc": "Doc A"},
               {"date": "2024-01-04", "participant": None, "participant_emails": [], "company": "", "summary": "",
                "follow_up_done": True, "call_id": "c2", "portal_id": None, "draft_id": None, "source_doc": "Doc B"}]
    path = f"{scratch}/log.json"
    with open(path, "w") as fh:
        json.dump(records, fh, indent=2)
    rows = ms.read_meeting_log_json(spark, path).orderBy("log_seq").collect()
    assert [(r["log_seq"], r["source_doc"], r["follow_up_done"]) for r in rows] == [(1, "Doc A", False), (2, "Doc B", True)]
    assert ms.read_meeting_log_json(spark, f"{scratch}/absent.json").count() == 0
    bad = f"{scratch}/bad.json"
    with open(bad, "w") as fh:
        fh.write("{not json")
    assert ms.read_meeting_log_json(spark, bad, strict=False).count() == 0
    try:
        ms.read_meeting_log_json(spark, bad, strict=True)
        raise AssertionError("a corrupt log must raise for jobs")
    except ValueError:
        pass
    assert os.path.exists(path)


def test_exported_notes_files(spark, scratch):
    import os
    folder = f"{scratch}/export"
    os.makedirs(f"{folder}/sub")
    # Notes files made up for the test.
    with open(f"{folder}/Call with Acme - 2026-03-31 1556 BST.txt", "w", encoding="utf-8") as fh:
        fh.write("Meeting notes\nAttendees: Ana\nÉlan ✅")
    with open(f"{folder}/sub/Weekly check-in.txt", "w", encoding="utf-8") as fh:
        fh.write("notes")
    with open(f"{folder}/image.png", "wb") as fh:
        fh.write(b"\x89PNG")
    docs = ms.read_exported_docs(spark, folder)
    rows = {r["name"]: r for r in ms.meeting_doc_scan(docs).collect()}
    assert set(rows) == {"Call with Acme - 2026-03-31 1556 BST", "Weekly check-in"}
    assert rows["Call with Acme - 2026-03-31 1556 BST"]["text"].endswith("Élan ✅")
    assert rows["Weekly check-in"]["modified_time"] is not None
