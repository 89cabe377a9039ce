-- drift_report: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT score_id, topic_id_1, topic_id_2, similarity_score,
       CASE WHEN drift_detected THEN 'Yes' ELSE 'No' END AS drift_label, scored_at
FROM drift_scores
