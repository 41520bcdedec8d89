-- Chosen event of each meeting.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
mt0 AS (SELECT doc_id, modified_time, CASE WHEN regexp_matches(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})') THEN TRY(make_timestamp(CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 1) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 2) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 3) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 4) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 5) AS BIGINT), 0.0)) END AS tt FROM d),
mt AS (SELECT doc_id, COALESCE(tt, modified_time) AS meeting_time, tt IS NOT NULL AS from_title FROM mt0),
ev AS (SELECT * FROM calendar_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) = 1),
cand AS (SELECT mt.doc_id, CAST(row_number() OVER (PARTITION BY mt.doc_id ORDER BY ev.start_time, ev.event_id) AS INTEGER) AS rank, ev.event_id, ev.start_time FROM mt JOIN ev ON ev.calendar_id = 'primary' AND ev.status <> 'cancelled' AND ev.start_time < mt.meeting_time + INTERVAL 120 MINUTE AND COALESCE(ev.end_time, ev.start_time) > mt.meeting_time - INTERVAL 120 MINUTE QUALIFY rank <= 10),
cv AS (SELECT cand.doc_id, cand.rank, cand.event_id, COALESCE(len(list_filter(ev.entry_points, lambda x: x.entry_point_type = 'video')) > 0, false) AS video FROM cand JOIN ev USING (event_id)),
pick AS (SELECT doc_id, arg_min(event_id, (NOT video, rank)) AS event_id, bool_or(video) AS any_video FROM cv GROUP BY doc_id),
best AS (SELECT d.doc_id, pick.event_id, CASE WHEN pick.doc_id IS NULL THEN 'none' WHEN any_video THEN 'video' ELSE 'first' END AS choice FROM d LEFT JOIN pick USING (doc_id))
SELECT * FROM best
