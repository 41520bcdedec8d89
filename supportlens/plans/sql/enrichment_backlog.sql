-- Pending work by reason.
WITH
t AS (SELECT DISTINCT CAST(ticket_id AS VARCHAR) AS ticket_id, CASE WHEN ticket_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_name END AS ticket_name, CASE WHEN transcript IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE transcript END AS transcript, CASE WHEN ttc IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ttc END AS ttc, CASE WHEN company IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company END AS company, CASE WHEN contact IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE contact END AS contact, CASE WHEN created IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created END AS created, CASE WHEN priority IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE priority END AS priority, CASE WHEN channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE channel END AS channel FROM tickets),
cs AS (SELECT ticket_id, regexp_replace(created, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') AS c FROM t),
cr AS (SELECT ticket_id, CASE WHEN regexp_full_match(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?') THEN TRY(make_timestamp(CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 3), '') AS INTEGER), CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 1), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 5), '') AS INTEGER), 0), CAST(COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?', 6), '') AS INTEGER), 0) AS DOUBLE))) WHEN regexp_full_match(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?') THEN TRY(make_timestamp(CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 1), '') AS INTEGER), CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 2), '') AS INTEGER), CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 3), '') AS INTEGER), COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 4), '') AS INTEGER), 0), COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 5), '') AS INTEGER), 0), CAST(COALESCE(CAST(NULLIF(regexp_extract(c, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?', 6), '') AS INTEGER), 0) AS DOUBLE))) END AS created_ts FROM cs),
wk AS (SELECT ticket_id, created_ts, CAST(date_trunc('week', created_ts) AS DATE) AS week FROM cr),
lab AS (SELECT ticket_id, labeled_at, CASE WHEN feature_request_flag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE feature_request_flag END AS feature_request_flag, CASE WHEN feature_request_description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE feature_request_description END AS feature_request_description, CASE WHEN product_quality_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_quality_score END AS product_quality_score, CASE WHEN product_quality_reason IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_quality_reason END AS product_quality_reason, CASE WHEN sentiment_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sentiment_score END AS sentiment_score, CASE WHEN client_experience_quality_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_experience_quality_score END AS client_experience_quality_score, CASE WHEN client_experience_quality_reason IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_experience_quality_reason END AS client_experience_quality_reason FROM ticket_labels QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY labeled_at DESC) = 1),
fin AS (SELECT ticket_id, COALESCE(regexp_replace(client_experience_quality_score, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') <> '' AS finished FROM lab),
pend AS (SELECT t.ticket_id, fin.ticket_id IS NOT NULL AS relabel FROM t LEFT JOIN fin USING (ticket_id) WHERE NOT COALESCE(fin.finished, false)),
us AS (SELECT ticket_id FROM t WHERE regexp_replace(transcript, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') <> ''),
r AS (SELECT pend.ticket_id, CASE WHEN us.ticket_id IS NULL THEN 'no_transcript' WHEN relabel THEN 'retry' ELSE 'new' END AS reason, wk.created_ts FROM pend LEFT JOIN us USING (ticket_id) LEFT JOIN wk USING (ticket_id))
SELECT reason, count(*) AS tickets, min(created_ts) AS oldest_created FROM r GROUP BY reason
