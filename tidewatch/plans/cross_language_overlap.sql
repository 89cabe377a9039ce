-- cross_language_overlap: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets),
lang AS (
    SELECT run_id, topic_id, language, fitted_at,
           coalesce(list_distinct(list_filter(list_transform(keywords, lambda k: lower(k)), lambda k: k IS NOT NULL)), []::VARCHAR[]) AS words
    FROM topics WHERE scope = 'language'),
pairs AS (
    SELECT a.run_id, a.topic_id,
           CASE WHEN len(list_distinct(list_concat(a.words, b.words))) = 0 THEN 0.0
                ELSE len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) END AS j
    FROM lang a JOIN lang b
      ON a.language IS NOT NULL AND b.language IS NOT NULL AND a.language <> b.language
     AND abs(epoch_us(a.fitted_at) - epoch_us(b.fitted_at)) <= 604800000000::BIGINT),
best AS (SELECT run_id, topic_id, max(j) AS best_overlap FROM pairs GROUP BY ALL)
SELECT l.run_id, l.topic_id, l.language, coalesce(b.best_overlap, 0.0) AS best_overlap,
       CASE WHEN coalesce(b.best_overlap, 0.0) >= 0.2 THEN 'global' ELSE 'localized' END AS status
FROM lang l LEFT JOIN best b USING (run_id, topic_id)
