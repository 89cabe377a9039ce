-- remove_stopwords: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'letters')
SELECT doc_id, CASE WHEN language = 'en' THEN list_filter(cleaned_tokens, lambda t: NOT list_contains(sw.words, t))
                    ELSE cleaned_tokens END AS tokens
FROM articles, sw
