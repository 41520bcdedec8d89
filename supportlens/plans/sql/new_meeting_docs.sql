-- The twenty newest notes documents not yet logged.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
rd AS (SELECT CAST(row_number() OVER (ORDER BY modified_time DESC, doc_id ASC) AS INTEGER) AS position, doc_id, name, modified_time FROM d),
nd AS (SELECT * FROM rd WHERE position <= 20 AND name NOT IN (SELECT source_doc FROM meeting_log WHERE source_doc IS NOT NULL))
SELECT * FROM nd
