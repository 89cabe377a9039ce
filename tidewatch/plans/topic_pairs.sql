-- topic_pairs: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets)
SELECT a.run_id, a.topic_id AS topic_id_1, b.topic_id AS topic_id_2
FROM topics a JOIN topics b ON a.run_id = b.run_id AND a.topic_id < b.topic_id
