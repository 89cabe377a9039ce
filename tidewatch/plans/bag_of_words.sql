-- bag_of_words: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'spaces'),
spaces AS (SELECT doc_id, language, ts, CASE WHEN language = 'en' THEN list_filter(list_filter(string_split(CASE WHEN language = 'en' THEN regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') ELSE lower(coalesce(text, '')) END, ' '), lambda t: NOT regexp_full_match(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')), lambda t: NOT list_contains(sw.words, t)) ELSE list_filter(string_split(CASE WHEN language = 'en' THEN regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') ELSE lower(coalesce(text, '')) END, ' '), lambda t: NOT regexp_full_match(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) END AS tokens FROM articles, sw),
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM spaces) GROUP BY ALL),
stats AS (SELECT term, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY term),
vocab AS (
    SELECT term, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index, term_count, doc_freq
    FROM stats QUALIFY term_index < 1000)
SELECT doc_id, term_index, tf AS count FROM tf JOIN vocab USING (term)
