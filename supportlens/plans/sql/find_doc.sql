-- Newest notes document whose title contains the search text.
WITH
d AS (SELECT doc_id, name, modified_time, COALESCE(text, '') AS text FROM meeting_docs WHERE mime_type = 'application/x-meeting-notes'),
fd AS (SELECT doc_id, name, modified_time FROM d WHERE contains(lower(name), 'weekly check-in') ORDER BY modified_time DESC, doc_id ASC LIMIT 1)
SELECT * FROM fd
