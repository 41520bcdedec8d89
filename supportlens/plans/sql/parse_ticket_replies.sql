-- Recorded replies read into the label fields.
WITH
rp AS (SELECT DISTINCT reply_id, ticket_id, attempt, requested_at, reply, error FROM ticket_replies),
rc AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A```(?:json)?\n?', ''), '\n?```\z', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS cl FROM rp),
rj AS (SELECT *, (COALESCE(json_valid(cl), false) AND COALESCE(TRY(json_type(cl)) = 'OBJECT', false)) AS is_obj FROM rc)
SELECT reply_id, ticket_id, attempt, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.feature_request_flag')) END AS feature_request_flag, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.feature_request_description')) END AS feature_request_description, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.product_quality_score')) END AS product_quality_score, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.product_quality_reason')) ELSE 'PARSE_ERROR: ' || substring(cl, 1, 300) END AS product_quality_reason, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.sentiment_score')) END AS sentiment_score, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.client_experience_quality_score')) END AS client_experience_quality_score, CASE WHEN is_obj THEN TRY(json_extract_string(cl, '$.client_experience_quality_reason')) ELSE 'PARSE_ERROR: ' || substring(cl, 1, 300) END AS client_experience_quality_reason, NOT is_obj AS parse_error FROM rj WHERE reply IS NOT NULL
