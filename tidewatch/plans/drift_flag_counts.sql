-- drift_flag_counts: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT topic_id_1, CASE WHEN drift_detected THEN 'Yes' ELSE 'No' END AS drift_label, count(*) AS n
FROM drift_scores GROUP BY ALL
