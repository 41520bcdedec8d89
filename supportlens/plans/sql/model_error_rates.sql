-- Daily calls and distinct tickets by outcome.
WITH
rp AS (SELECT DISTINCT reply_id, ticket_id, attempt, requested_at, reply, error FROM ticket_replies)
SELECT CAST(requested_at AS DATE) AS day, COALESCE(error, 'ok') AS outcome, count(*) AS calls, count(DISTINCT ticket_id) AS tickets FROM rp GROUP BY 1, 2
