-- Recorded follow-up replies.
WITH
dr AS (SELECT DISTINCT reply_id, doc_id, attempt, requested_at, reply, error, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A```(?:json)?\n?', ''), '\n?```\z', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS cl FROM draft_replies),
dj AS (SELECT *, (COALESCE(json_valid(cl), false) AND COALESCE(TRY(json_type(cl)) = 'OBJECT', false)) AS is_obj FROM dr)
SELECT reply_id, doc_id, attempt, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.subject')) END AS subject, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.body')) END AS body, is_obj AS ok FROM dj WHERE reply IS NOT NULL
