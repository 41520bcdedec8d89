-- Titles followed up more than once.
SELECT source_doc, count(*) AS entries, list(call_id ORDER BY log_seq) AS call_ids, list(draft_id ORDER BY log_seq) AS draft_ids, min(log_seq) AS first_seq FROM meeting_log GROUP BY source_doc HAVING count(*) > 1
