-- feed_error_report: what the query returns, stated in DuckDB SQL over the stored tables.
WITH replies AS (SELECT DISTINCT response_id, landed_at, source, body FROM feed_responses),
parsed AS (
    SELECT response_id, landed_at, source, json_valid(body) AS valid,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.articles') END AS arts
    FROM replies),
classified AS (
    SELECT *, CASE WHEN NOT valid THEN 'malformed'
                   WHEN status IS NULL OR status <> 'ok' THEN 'error'
                   WHEN arts IS NULL OR json_type(arts) <> 'ARRAY' OR json_array_length(arts) = 0 THEN 'empty'
                   ELSE 'ok' END AS outcome
    FROM parsed)
SELECT response_id, landed_at, source, outcome,
       CASE WHEN outcome = 'ok' THEN json_array_length(arts) ELSE 0 END::INT AS n_articles
FROM classified
