-- The dashboard's meeting table, newest first.
SELECT row_number() OVER (ORDER BY log_seq DESC) AS position, log_seq, COALESCE(strftime(date, '%Y-%m-%d'), '—') AS date, COALESCE(participant, '—') AS participant, COALESCE(company, '—') AS company, CASE WHEN summary IS NULL OR summary = '' THEN '—' ELSE substring(summary, 1, 120) END AS summary, CASE WHEN follow_up_done THEN 'Done' ELSE 'Pending' END AS status, CASE WHEN portal_id IS NOT NULL THEN 'https://crm.example/' || portal_id || '/calls' END AS call_link, CASE WHEN draft_id IS NOT NULL THEN 'https://mail.example/drafts' END AS draft_link FROM meeting_log
