-- topic_word_weights: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets),
words AS (SELECT run_id, topic_id, unnest(keywords) AS word FROM topics WHERE len(keywords) > 0),
counted AS (SELECT run_id, topic_id, word, count(*) AS n FROM words WHERE word IS NOT NULL GROUP BY ALL)
SELECT run_id, topic_id, word, n / max(n) OVER (PARTITION BY run_id, topic_id) AS weight FROM counted
