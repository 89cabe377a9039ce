-- headline_ingest_stream: what the query returns, stated in DuckDB SQL over the stored tables.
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
sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'letters')
SELECT response_id, position, title AS text, 'en' AS language, date_trunc('second', coalesce(fetched_at, landed_at)) AS ts,
       list_filter(list_filter(flatten(list_transform(regexp_extract_all(lower(coalesce(title, '')), '[a-z]+'), lambda t: CASE WHEN t = 'cannot' THEN ['can', 'not'] ELSE [t] END)), lambda t: length(t) >= 2), lambda t: NOT list_contains(sw.words, t)) AS cleaned_tokens
FROM feed_articles, sw WHERE title IS NOT NULL AND length(title) > 0
