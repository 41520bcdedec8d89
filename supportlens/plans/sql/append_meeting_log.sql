-- The log after this run.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
mt0 AS (SELECT doc_id, modified_time, CASE WHEN regexp_matches(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})') THEN TRY(make_timestamp(CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 1) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 2) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 3) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 4) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 5) AS BIGINT), 0.0)) END AS tt FROM d),
mt AS (SELECT doc_id, COALESCE(tt, modified_time) AS meeting_time, tt IS NOT NULL AS from_title FROM mt0),
ev AS (SELECT * FROM calendar_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) = 1),
cand AS (SELECT mt.doc_id, CAST(row_number() OVER (PARTITION BY mt.doc_id ORDER BY ev.start_time, ev.event_id) AS INTEGER) AS rank, ev.event_id, ev.start_time FROM mt JOIN ev ON ev.calendar_id = 'primary' AND ev.status <> 'cancelled' AND ev.start_time < mt.meeting_time + INTERVAL 120 MINUTE AND COALESCE(ev.end_time, ev.start_time) > mt.meeting_time - INTERVAL 120 MINUTE QUALIFY rank <= 10),
cv AS (SELECT cand.doc_id, cand.rank, cand.event_id, COALESCE(len(list_filter(ev.entry_points, lambda x: x.entry_point_type = 'video')) > 0, false) AS video FROM cand JOIN ev USING (event_id)),
pick AS (SELECT doc_id, arg_min(event_id, (NOT video, rank)) AS event_id, bool_or(video) AS any_video FROM cv GROUP BY doc_id),
best AS (SELECT d.doc_id, pick.event_id, CASE WHEN pick.doc_id IS NULL THEN 'none' WHEN any_video THEN 'video' ELSE 'first' END AS choice FROM d LEFT JOIN pick USING (doc_id)),
ka AS (SELECT best.doc_id, list_filter(ev.attendees, lambda a: NOT COALESCE(a.is_self, false)) AS kept FROM best JOIN ev USING (event_id)),
att AS (SELECT doc_id, CAST(generate_subscripts(kept, 1) AS INTEGER) AS position, UNNEST(kept) AS a FROM ka),
atts AS (SELECT doc_id, position, COALESCE(a.email, '') AS email, COALESCE(a.display_name, split_part(COALESCE(a.email, ''), '@', 1)) AS name FROM att),
ck AS (SELECT lower(regexp_replace(email, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS email_key, contact_id, firstname, lastname, company FROM contacts),
ci AS (SELECT email_key, min(contact_id) AS contact_id FROM ck WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key),
cix AS (SELECT ci.email_key, ci.contact_id, ck.firstname, ck.lastname, ck.company FROM ci JOIN ck ON ck.contact_id = ci.contact_id AND ck.email_key = ci.email_key),
mc AS (SELECT atts.doc_id, atts.position, atts.email, cix.contact_id, cix.company, cix.contact_id IS NOT NULL AS matched FROM atts LEFT JOIN cix ON cix.email_key = lower(regexp_replace(atts.email, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'))),
pl AS (SELECT doc_id, list_transform(kept, lambda a: COALESCE(a.email, '')) AS emails, list_transform(kept, lambda a: COALESCE(a.display_name, split_part(COALESCE(a.email, ''), '@', 1))) AS names FROM ka),
pc AS (SELECT doc_id, arg_min_null(company, position) AS company FROM mc WHERE matched GROUP BY doc_id),
pp AS (SELECT d.doc_id, COALESCE(pl.emails, []) AS participant_emails, CASE WHEN len(COALESCE(pl.emails, [])) > 0 THEN array_to_string(pl.names, ', ') ELSE 'Unknown' END AS participant, COALESCE(pc.company, '') AS company FROM d LEFT JOIN pl USING (doc_id) LEFT JOIN pc USING (doc_id)),
ud AS (SELECT * FROM d WHERE name NOT IN (SELECT source_doc FROM meeting_log WHERE source_doc IS NOT NULL)),
dr AS (SELECT DISTINCT reply_id, doc_id, attempt, requested_at, reply, error, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A```(?:json)?\n?', ''), '\n?```\z', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS cl FROM draft_replies),
dj AS (SELECT *, (COALESCE(json_valid(cl), false) AND COALESCE(TRY(json_type(cl)) = 'OBJECT', false)) AS is_obj FROM dr),
dfc AS (SELECT doc_id, max(attempt) AS attempts, arg_max(reply_id, (attempt, requested_at, reply_id)) AS fid FROM dr GROUP BY doc_id),
drafts AS (SELECT d.doc_id, CAST(COALESCE(dfc.attempts, 0) AS INTEGER) AS attempts, CASE WHEN dj.is_obj THEN TRY(json_extract_string(dj.cl, '$.subject')) END AS subject, CASE WHEN dj.is_obj THEN TRY(json_extract_string(dj.cl, '$.body')) END AS body, COALESCE(dj.reply IS NOT NULL AND dj.is_obj, false) AS ok FROM d LEFT JOIN dfc USING (doc_id) LEFT JOIN dj ON dj.reply_id = dfc.fid),
rec AS (SELECT d.doc_id, CAST(mt.meeting_time AS DATE) AS date, pp.participant, pp.participant_emails, pp.company, substring(replace(regexp_replace(d.text, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), chr(10), ' '), 1, 200) AS summary, false AS follow_up_done, 'call-' || sha256(d.doc_id) AS call_id, '7302915' AS portal_id, 'draft-' || sha256(d.doc_id) AS draft_id, d.name AS source_doc, d.modified_time FROM d JOIN drafts USING (doc_id) JOIN mt USING (doc_id) JOIN pp USING (doc_id) WHERE drafts.ok),
sel AS (SELECT * FROM rec WHERE doc_id IN (SELECT doc_id FROM ud)),
mx AS (SELECT COALESCE(max(log_seq), 0) AS m FROM meeting_log),
nw AS (SELECT CAST(mx.m + row_number() OVER (ORDER BY sel.modified_time DESC, sel.doc_id ASC) AS BIGINT) AS log_seq, date, participant, participant_emails, company, summary, follow_up_done, call_id, portal_id, draft_id, source_doc FROM sel, mx)
SELECT log_seq, date, participant, participant_emails, company, summary, follow_up_done, call_id, portal_id, draft_id, source_doc FROM meeting_log UNION ALL SELECT log_seq, date, participant, participant_emails, company, summary, follow_up_done, call_id, portal_id, draft_id, source_doc FROM nw
