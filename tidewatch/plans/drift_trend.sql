-- drift_trend: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT score_id, row_number() OVER (ORDER BY scored_at, score_id)::INT AS seq, scored_at, similarity_score
FROM drift_scores WHERE topic_id_1 = 0 AND topic_id_2 = 1 AND scored_at IS NOT NULL
