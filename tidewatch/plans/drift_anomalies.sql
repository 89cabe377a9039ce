-- drift_anomalies: what the query returns, stated in DuckDB SQL over the stored tables.
WITH usable AS (
    SELECT *, least(topic_id_1, topic_id_2) AS lo, greatest(topic_id_1, topic_id_2) AS hi
    FROM drift_scores WHERE similarity_score IS NOT NULL AND scored_at IS NOT NULL),
baseline AS (
    SELECT lo, hi, avg(similarity_score) AS baseline_mean, stddev_samp(similarity_score) AS baseline_std
    FROM usable WHERE scored_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY ALL)
SELECT score_id, topic_id_1, topic_id_2, similarity_score, baseline_mean, baseline_std,
       CASE WHEN baseline_std IS NOT NULL AND baseline_std <> 0 THEN (similarity_score - baseline_mean) / baseline_std END AS deviation
FROM usable LEFT JOIN baseline USING (lo, hi)
WHERE scored_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND similarity_score < 0.7
