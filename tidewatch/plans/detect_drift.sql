-- detect_drift: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets),
members AS (SELECT run_id AS g, topic_id, keywords FROM topics),
terms AS (
    SELECT g, topic_id, unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pM\pN_]{2,}')) AS term
    FROM members),
n AS (SELECT g, count(*) AS n FROM members GROUP BY g),
tf AS (SELECT g, topic_id, term, count(*) AS tf FROM terms GROUP BY ALL),
df AS (SELECT g, term, count(*) AS df FROM tf GROUP BY ALL),
raw AS (SELECT tf.g, topic_id, term, tf * (ln((n + 1.0) / (df + 1.0)) + 1) AS w FROM tf JOIN df USING (g, term) JOIN n USING (g)),
vec AS (SELECT g, topic_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY g, topic_id)) AS weight FROM raw),
pairs AS (SELECT a.g, a.topic_id AS topic_id_1, b.topic_id AS topic_id_2 FROM members a JOIN members b ON a.g = b.g AND a.topic_id < b.topic_id),
dots AS (
    SELECT a.g, a.topic_id AS topic_id_1, b.topic_id AS topic_id_2, sum(a.weight * b.weight) AS dot
    FROM vec a JOIN vec b ON a.g = b.g AND a.term = b.term AND a.topic_id < b.topic_id GROUP BY ALL),
sim AS (SELECT pairs.g AS run_id, topic_id_1, topic_id_2, coalesce(dot, 0.0) AS similarity FROM pairs LEFT JOIN dots USING (g, topic_id_1, topic_id_2))
SELECT run_id, topic_id_1, topic_id_2, round(similarity, 4) AS similarity_score, similarity < 0.7 AS drift_detected FROM sim
