-- Meeting time from the title, else the modified time.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
mt0 AS (SELECT doc_id, modified_time, CASE WHEN regexp_matches(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})') THEN TRY(make_timestamp(CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 1) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 2) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 3) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 4) AS BIGINT), CAST(regexp_extract(name, '([0-9]{4})/([0-9]{2})/([0-9]{2})[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([0-9]{2}):([0-9]{2})', 5) AS BIGINT), 0.0)) END AS tt FROM d),
mt AS (SELECT doc_id, COALESCE(tt, modified_time) AS meeting_time, tt IS NOT NULL AS from_title FROM mt0)
SELECT * FROM mt
