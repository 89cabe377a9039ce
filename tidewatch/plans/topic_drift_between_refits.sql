-- topic_drift_between_refits: what the query returns, stated in DuckDB SQL over the stored tables.
WITH refits AS (
    SELECT version_id, lag(version_id) OVER (ORDER BY max(published_at), version_id) AS before
    FROM topic_versions GROUP BY version_id),
topics AS (SELECT DISTINCT version_id, topic_id, keywords FROM topic_versions),
members AS (
    SELECT r.version_id AS later, t.version_id = r.version_id AS is_new, t.topic_id,
           regexp_extract_all(lower(array_to_string(t.keywords, ' ')), '[\pL\pM\pN_]{2,}') AS terms
    FROM refits r JOIN topics t ON t.version_id IN (r.version_id, r.before) WHERE r.before IS NOT NULL),
counts AS (SELECT later, is_new, topic_id, term, count(*) AS tf FROM members, unnest(terms) AS u(term) GROUP BY ALL),
sizes AS (SELECT later, count(*) AS n FROM members GROUP BY later),
spread AS (SELECT later, term, count(*) AS df FROM counts GROUP BY ALL),
raw AS (SELECT *, tf * (ln((n + 1.0) / (df + 1.0)) + 1) AS w FROM counts JOIN spread USING (later, term) JOIN sizes USING (later)),
vectors AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY later, is_new, topic_id)) AS weight FROM raw),
dots AS (
    SELECT a.later, a.topic_id, b.topic_id AS candidate, sum(a.weight * b.weight) AS dot
    FROM vectors a JOIN vectors b ON a.later = b.later AND a.term = b.term AND a.is_new AND NOT b.is_new GROUP BY ALL),
scored AS (
    SELECT a.later, a.topic_id, b.topic_id AS candidate, coalesce(dot, 0.0) AS similarity
    FROM members a JOIN members b ON a.later = b.later AND a.is_new AND NOT b.is_new
    LEFT JOIN dots ON dots.later = a.later AND dots.topic_id = a.topic_id AND dots.candidate = b.topic_id),
rated AS (SELECT *, max(similarity) OVER (PARTITION BY later, topic_id) AS highest FROM scored),
best AS (
    SELECT later, topic_id, highest, min(candidate) AS candidate FROM rated
    WHERE similarity >= highest - 1e-9 GROUP BY ALL)
SELECT later AS version_id, topic_id, before AS prev_version_id, candidate AS matched_topic_id,
       round(highest, 4) AS similarity_score, highest < 0.7 AS drift_detected
FROM best JOIN refits ON refits.version_id = best.later
