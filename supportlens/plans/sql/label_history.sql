-- How each ticket's labels moved across runs.
WITH
lr AS (SELECT DISTINCT ticket_id, labeled_at, COALESCE(lower(feature_request_flag) IN ('true', '1', 'yes'), false) AS feature_request, CASE WHEN product_quality_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_quality_score END AS product_quality_score, CASE WHEN client_experience_quality_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_experience_quality_score END AS client_experience_quality_score, CASE WHEN sentiment_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sentiment_score END AS sentiment_score, COALESCE(regexp_replace(CASE WHEN client_experience_quality_score IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE client_experience_quality_score END, '\A[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '') = '' AS failed FROM ticket_labels),
rk AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY labeled_at DESC) AS r FROM lr),
ag AS (SELECT ticket_id, count(*) AS runs, CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_runs, min(labeled_at) AS first_labeled_at, max(labeled_at) AS last_labeled_at FROM lr GROUP BY ticket_id)
SELECT ag.ticket_id, ag.runs, ag.failed_runs, ag.first_labeled_at, p.labeled_at AS previous_labeled_at, ag.last_labeled_at, list_filter([CASE WHEN p.ticket_id IS NOT NULL AND l.feature_request IS DISTINCT FROM p.feature_request THEN 'feature_request' END, CASE WHEN p.ticket_id IS NOT NULL AND l.product_quality_score IS DISTINCT FROM p.product_quality_score THEN 'product_quality_score' END, CASE WHEN p.ticket_id IS NOT NULL AND l.client_experience_quality_score IS DISTINCT FROM p.client_experience_quality_score THEN 'client_experience_quality_score' END, CASE WHEN p.ticket_id IS NOT NULL AND l.sentiment_score IS DISTINCT FROM p.sentiment_score THEN 'sentiment_score' END], lambda x: x IS NOT NULL) AS changed_fields, len(list_filter([CASE WHEN p.ticket_id IS NOT NULL AND l.feature_request IS DISTINCT FROM p.feature_request THEN 'feature_request' END, CASE WHEN p.ticket_id IS NOT NULL AND l.product_quality_score IS DISTINCT FROM p.product_quality_score THEN 'product_quality_score' END, CASE WHEN p.ticket_id IS NOT NULL AND l.client_experience_quality_score IS DISTINCT FROM p.client_experience_quality_score THEN 'client_experience_quality_score' END, CASE WHEN p.ticket_id IS NOT NULL AND l.sentiment_score IS DISTINCT FROM p.sentiment_score THEN 'sentiment_score' END], lambda x: x IS NOT NULL)) > 0 AS changed FROM ag JOIN rk l ON l.ticket_id = ag.ticket_id AND l.r = 1 LEFT JOIN rk p ON p.ticket_id = ag.ticket_id AND p.r = 2
