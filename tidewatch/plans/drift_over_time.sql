-- drift_over_time: what the query returns, stated in DuckDB SQL over the stored tables.
WITH topics AS (SELECT DISTINCT run_id, topic_id, scope, language, period_date, fitted_at, keywords, weights FROM topic_sets),
runs AS (SELECT DISTINCT run_id, language, period_date, fitted_at FROM topics WHERE scope = 'day'),
chosen AS (
    SELECT run_id, language, period_date FROM runs
    QUALIFY row_number() OVER (PARTITION BY language, period_date ORDER BY fitted_at DESC, run_id DESC) = 1),
days AS (SELECT *, lag(period_date) OVER (PARTITION BY language ORDER BY period_date) AS prev_date FROM chosen),
later AS (SELECT * FROM days WHERE prev_date IS NOT NULL),
members AS (
    SELECT l.language AS lang, l.period_date AS day, l.prev_date, 1 AS side, t.topic_id, t.keywords
    FROM later l JOIN topics t ON t.run_id = l.run_id
    UNION ALL
    SELECT l.language, l.period_date, l.prev_date, 0, t.topic_id, t.keywords
    FROM later l JOIN days p ON p.language IS NOT DISTINCT FROM l.language AND p.period_date = l.prev_date
    JOIN topics t ON t.run_id = p.run_id),
keyed AS (SELECT (lang, day, side, topic_id) AS k, lang, day, prev_date, side, topic_id, keywords FROM members),
mterms AS (
    SELECT lang, day, side, topic_id,
           unnest(regexp_extract_all(lower(array_to_string(keywords, ' ')), '[\pL\pM\pN_]{2,}')) AS term
    FROM keyed),
mn AS (SELECT lang, day, count(*) AS n FROM keyed GROUP BY ALL),
mtf AS (SELECT lang, day, side, topic_id, term, count(*) AS tf FROM mterms GROUP BY ALL),
mdf AS (SELECT lang, day, term, count(*) AS df FROM mtf GROUP BY ALL),
mraw AS (
    SELECT mtf.lang, mtf.day, side, topic_id, mtf.term, tf * (ln((n + 1.0) / (df + 1.0)) + 1) AS w
    FROM mtf JOIN mdf ON mtf.lang IS NOT DISTINCT FROM mdf.lang AND mtf.day = mdf.day AND mtf.term = mdf.term
    JOIN mn ON mtf.lang IS NOT DISTINCT FROM mn.lang AND mtf.day = mn.day),
mvec AS (SELECT lang, day, side, topic_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY lang, day, side, topic_id)) AS weight FROM mraw),
cur AS (SELECT DISTINCT lang, day, prev_date, topic_id FROM keyed WHERE side = 1),
prv AS (SELECT DISTINCT lang, day, topic_id FROM keyed WHERE side = 0),
dots AS (
    SELECT a.lang, a.day, a.topic_id, b.topic_id AS prev_topic, sum(a.weight * b.weight) AS dot
    FROM mvec a JOIN mvec b ON a.lang IS NOT DISTINCT FROM b.lang AND a.day = b.day AND a.term = b.term
    WHERE a.side = 1 AND b.side = 0 GROUP BY ALL),
scored AS (
    SELECT cur.lang, cur.day, cur.prev_date, cur.topic_id, prv.topic_id AS prev_topic, coalesce(dots.dot, 0.0) AS similarity
    FROM cur JOIN prv ON cur.lang IS NOT DISTINCT FROM prv.lang AND cur.day = prv.day
    LEFT JOIN dots ON dots.lang IS NOT DISTINCT FROM cur.lang AND dots.day = cur.day AND dots.topic_id = cur.topic_id
                  AND dots.prev_topic = prv.topic_id),
best AS (
    SELECT lang AS language, day AS period_date, topic_id, prev_date, prev_topic AS matched_topic_id, similarity
    FROM scored QUALIFY row_number() OVER (PARTITION BY lang, day, topic_id ORDER BY similarity DESC, prev_topic) = 1)
SELECT language, period_date, topic_id, prev_date, matched_topic_id, similarity, 1 - similarity AS drift FROM best
