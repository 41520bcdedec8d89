-- The ten newest notes documents.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
rd AS (SELECT CAST(row_number() OVER (ORDER BY modified_time DESC, doc_id ASC) AS INTEGER) AS position, doc_id, name, modified_time FROM d)
SELECT * FROM rd WHERE position <= 10
