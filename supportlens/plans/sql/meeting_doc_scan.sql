-- Notes documents only.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes')
SELECT * FROM d
