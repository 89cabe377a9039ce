-- topic_keywords: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets),
items AS (SELECT run_id, topic_id, unnest(keywords) AS word, generate_subscripts(keywords, 1) AS pos, weights FROM topics),
ranked AS (
    SELECT run_id, topic_id, list(word ORDER BY coalesce(-weights[pos], 'infinity'::DOUBLE), pos) AS words
    FROM items GROUP BY ALL)
SELECT t.run_id, t.topic_id, coalesce(list_slice(r.words, 1, 5), []::VARCHAR[]) AS keywords
FROM topics t LEFT JOIN ranked r USING (run_id, topic_id) WHERE t.keywords IS NOT NULL
