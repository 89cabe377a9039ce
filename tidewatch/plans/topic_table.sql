-- topic_table: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets)
SELECT run_id, topic_id, coalesce(array_to_string(keywords, ', '), '') AS keywords FROM topics
