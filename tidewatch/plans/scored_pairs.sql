-- scored_pairs: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT topic_id_1, topic_id_2, count(*) AS n_scores FROM drift_scores GROUP BY ALL
