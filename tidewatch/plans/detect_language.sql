-- detect_language: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'letters'),
counted AS (
    SELECT doc_id, language, coalesce(text, '') AS t FROM articles),
measured AS (
    SELECT doc_id, language,
           length(t) - length(regexp_replace(t, '[\x{0900}-\x{097F}]', '', 'g')) AS d,
           length(t) - length(regexp_replace(t, '[\x{0B80}-\x{0BFF}]', '', 'g')) AS ta,
           length(t) - length(regexp_replace(t, '[A-Za-z]', '', 'g')) AS l,
           len(list_filter(regexp_extract_all(lower(t), '[a-z]+'), lambda x: list_contains(sw.words, x))) AS hits
    FROM counted, sw)
SELECT doc_id, language AS stored_language,
       CASE WHEN d > 0 AND d >= ta AND d > l THEN 'hi' WHEN ta > l THEN 'ta' WHEN hits > 0 THEN 'en' ELSE 'unknown' END AS detected
FROM measured
