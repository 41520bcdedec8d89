-- Per-ticket outcome of the newest run.
WITH
rp AS (SELECT DISTINCT reply_id, ticket_id, attempt, requested_at, reply, error FROM ticket_replies),
rc AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A```(?:json)?\n?', ''), '\n?```\z', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS cl FROM rp),
rj AS (SELECT *, (COALESCE(json_valid(cl), false) AND COALESCE(TRY(json_type(cl)) = 'OBJECT', false)) AS is_obj FROM rc),
fc AS (SELECT ticket_id, max(attempt) AS attempts, CAST(count(error) AS BIGINT) AS api_errors, arg_max(reply_id, (attempt, requested_at, reply_id)) AS final_reply_id FROM rp GROUP BY ticket_id),
fo AS (SELECT fc.ticket_id, fc.attempts, fc.api_errors, fc.final_reply_id, rj.requested_at AS final_at, rj.reply, rj.cl, rj.is_obj, CASE WHEN rj.reply IS NULL THEN 'api_error' WHEN rj.is_obj THEN 'ok' ELSE 'parse_error' END AS outcome FROM fc JOIN rj ON rj.reply_id = fc.final_reply_id)
SELECT ticket_id, attempts, api_errors, final_reply_id, final_at, outcome FROM fo
