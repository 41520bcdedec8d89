-- Enriched rows from the newest run's final replies.
WITH
t AS (SELECT DISTINCT CAST(ticket_id AS VARCHAR) AS ticket_id, CASE WHEN ticket_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_name END AS ticket_name, CASE WHEN transcript IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transcript END AS transcript, CASE WHEN ttc IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ttc END AS ttc, CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company, CASE WHEN contact IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contact END AS contact, CASE WHEN created IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created END AS created, CASE WHEN priority IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE priority END AS priority, CASE WHEN channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE channel END AS channel FROM tickets),
tp AS (SELECT ticket_id, string_split(regexp_replace(ttc, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), ':') AS p FROM t),
tt AS (SELECT ticket_id, CASE WHEN len(p) = 3 AND regexp_full_match(p[1], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(p[2], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(p[3], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(p[1], '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS HUGEINT) * 3600 + TRY_CAST(regexp_replace(p[2], '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS HUGEINT) * 60 + TRY_CAST(regexp_replace(p[3], '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS HUGEINT) WHEN len(p) = 2 AND regexp_full_match(p[1], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_full_match(p[2], '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN TRY_CAST(regexp_replace(p[1], '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS HUGEINT) * 60 + TRY_CAST(regexp_replace(p[2], '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS HUGEINT) END AS tot FROM tp),
secs AS (SELECT ticket_id, CASE WHEN tot > 0 AND tot <= 9223372036854775807 THEN CAST(tot AS BIGINT) END AS ttc_seconds FROM tt),
le AS (SELECT ttc_seconds AS v, count(*) OVER (ORDER BY ttc_seconds RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c, count(*) OVER () AS n FROM secs WHERE ttc_seconds IS NOT NULL),
pv AS (SELECT DISTINCT v, round_even(CAST(c AS DOUBLE) / CAST(n AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS score FROM le),
pct AS (SELECT s.ticket_id, s.ttc_seconds, pv.score AS speed_percentile_score FROM secs s LEFT JOIN pv ON s.ttc_seconds = pv.v),
rp AS (SELECT DISTINCT reply_id, ticket_id, attempt, requested_at, reply, error FROM ticket_replies),
rc AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '\A```(?:json)?\n?', ''), '\n?```\z', ''), '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS cl FROM rp),
rj AS (SELECT *, (COALESCE(json_valid(cl), false) AND COALESCE(TRY(json_type(cl)) = 'OBJECT', false)) AS is_obj FROM rc),
fc AS (SELECT ticket_id, max(attempt) AS attempts, CAST(count(error) AS BIGINT) AS api_errors, arg_max(reply_id, (attempt, requested_at, reply_id)) AS final_reply_id FROM rp GROUP BY ticket_id),
fo AS (SELECT fc.ticket_id, fc.attempts, fc.api_errors, fc.final_reply_id, rj.requested_at AS final_at, rj.reply, rj.cl, rj.is_obj, CASE WHEN rj.reply IS NULL THEN 'api_error' WHEN rj.is_obj THEN 'ok' ELSE 'parse_error' END AS outcome FROM fc JOIN rj ON rj.reply_id = fc.final_reply_id),
ba AS (SELECT fo.ticket_id, fo.final_at AS labeled_at, CASE WHEN outcome <> 'api_error' AND is_obj THEN TRY(json_extract_string(cl, '$.feature_request_flag')) END AS feature_request_flag, CASE WHEN outcome <> 'api_error' AND is_obj THEN TRY(json_extract_string(cl, '$.feature_request_description')) END AS feature_request_description, CASE WHEN outcome <> 'api_error' AND is_obj THEN TRY(json_extract_string(cl, '$.product_quality_score')) END AS product_quality_score, CASE WHEN outcome = 'api_error' THEN 'API_ERROR' WHEN is_obj THEN TRY(json_extract_string(cl, '$.product_quality_reason')) ELSE 'PARSE_ERROR: ' || substring(cl, 1, 300) END AS product_quality_reason, pct.speed_percentile_score, CASE WHEN outcome <> 'api_error' AND is_obj THEN TRY(json_extract_string(cl, '$.sentiment_score')) END AS sentiment_score, CASE WHEN outcome <> 'api_error' AND is_obj THEN TRY(json_extract_string(cl, '$.client_experience_quality_score')) END AS client_experience_quality_score, CASE WHEN outcome = 'api_error' THEN 'API_ERROR' WHEN is_obj THEN TRY(json_extract_string(cl, '$.client_experience_quality_reason')) ELSE 'PARSE_ERROR: ' || substring(cl, 1, 300) END AS client_experience_quality_reason FROM fo JOIN pct USING (ticket_id))
SELECT * FROM ba
