-- article_text: what the query returns, stated in DuckDB SQL over the stored tables.
WITH replies AS (SELECT DISTINCT response_id, fetched_at, landed_at, source, body FROM feed_responses),
parsed AS (
    SELECT response_id, fetched_at, landed_at, source,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.articles') END AS arts
    FROM replies),
listed AS (SELECT * FROM parsed WHERE json_type(arts) = 'ARRAY'),
elements AS (SELECT response_id, fetched_at, landed_at, arts, unnest(range(json_array_length(arts)::BIGINT)) AS pos FROM listed),
feed_articles AS (
    SELECT response_id, pos::INT AS position,
           json_extract_string(arts, '$[' || pos || '].title') AS title,
           json_extract_string(arts, '$[' || pos || '].description') AS description,
           fetched_at, landed_at
    FROM elements),
texts AS (SELECT response_id, position, coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM feed_articles)
SELECT response_id, position, text FROM texts WHERE NOT regexp_full_match(text, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
