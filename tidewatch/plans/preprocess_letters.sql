-- preprocess_letters: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'letters')
SELECT doc_id, list_filter(list_filter(flatten(list_transform(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'), lambda t: CASE WHEN t = 'cannot' THEN ['can', 'not'] ELSE [t] END)), lambda t: length(t) >= 2), lambda t: NOT list_contains(sw.words, t)) AS tokens
FROM articles, sw WHERE language = 'en'
