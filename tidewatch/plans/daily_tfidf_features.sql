-- daily_tfidf_features: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'spaces'),
spaces AS (SELECT doc_id, language, ts, CASE WHEN language = 'en' THEN list_filter(list_filter(string_split(CASE WHEN language = 'en' THEN regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') ELSE lower(coalesce(text, '')) END, ' '), lambda t: NOT regexp_full_match(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')), lambda t: NOT list_contains(sw.words, t)) ELSE list_filter(string_split(CASE WHEN language = 'en' THEN regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') ELSE lower(coalesce(text, '')) END, ' '), lambda t: NOT regexp_full_match(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) END AS tokens FROM articles, sw),
dated AS (SELECT doc_id, CAST(COALESCE(try_strptime(spaces.ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(spaces.ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(spaces.ts, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date, tokens FROM spaces),
daily AS (SELECT * FROM dated WHERE date IS NOT NULL),
day_tf AS (SELECT date, doc_id, term, count(*) AS tf FROM (SELECT date, doc_id, unnest(tokens) AS term FROM daily) GROUP BY ALL),
day_stats AS (SELECT date, term, sum(tf) AS term_count, count(*) AS doc_freq FROM day_tf GROUP BY ALL),
day_vocab AS (
    SELECT date, term, (row_number() OVER (PARTITION BY date ORDER BY term_count DESC, term) - 1)::INT AS term_index,
           term_count, doc_freq
    FROM day_stats QUALIFY term_index < 1000),
n AS (SELECT date, count(*) AS n FROM daily GROUP BY date),
bow AS (SELECT date, doc_id, term, tf FROM day_tf JOIN day_vocab USING (date, term)),
df AS (SELECT date, term, count(*) AS df FROM bow GROUP BY ALL)
SELECT date, doc_id, term, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM bow JOIN df USING (date, term) JOIN n USING (date)
