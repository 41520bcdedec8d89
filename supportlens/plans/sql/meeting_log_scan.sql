-- The log in append order.
SELECT row_number() OVER (ORDER BY log_seq) AS position, log_seq, date, participant, participant_emails, company, summary, follow_up_done, call_id, portal_id, draft_id, source_doc FROM meeting_log
