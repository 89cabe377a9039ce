-- assemble_features: what the query returns, stated in DuckDB SQL over the stored tables.
WITH expanded AS (
    SELECT feature_id,
           topic_distributions[1]::FLOAT AS topic_0, topic_distributions[2]::FLOAT AS topic_1, topic_distributions[3]::FLOAT AS topic_2,
           drift_scores[1]::FLOAT AS drift_0, drift_scores[2]::FLOAT AS drift_1, drift_scores[3]::FLOAT AS drift_2
    FROM drift_features),
labelled AS (
    SELECT *, CASE WHEN coalesce(drift_0::DOUBLE > 0.1, false) OR coalesce(drift_1::DOUBLE > 0.1, false)
                    OR coalesce(drift_2::DOUBLE > 0.1, false) THEN 1 ELSE 0 END AS drift_label
    FROM expanded)
SELECT feature_id, [topic_0::DOUBLE, topic_1::DOUBLE, topic_2::DOUBLE, drift_0::DOUBLE, drift_1::DOUBLE, drift_2::DOUBLE] AS features,
       drift_label
FROM labelled
WHERE topic_0 IS NOT NULL AND topic_1 IS NOT NULL AND topic_2 IS NOT NULL
  AND drift_0 IS NOT NULL AND drift_1 IS NOT NULL AND drift_2 IS NOT NULL
