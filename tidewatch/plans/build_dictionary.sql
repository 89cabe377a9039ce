-- build_dictionary: what the query returns, stated in DuckDB SQL over the stored tables.
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE language = 'en' AND list_name = 'letters'),
english AS (
    SELECT doc_id, list_filter(flatten(list_transform(list_filter(regexp_split_to_array(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> ''), lambda t: CASE WHEN t = 'cannot' THEN ['can', 'not'] ELSE [t] END)), lambda t: NOT list_contains(sw.words, t)) AS tokens
    FROM articles, sw WHERE language = 'en'),
positions AS (SELECT doc_id, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS i FROM english),
words AS (SELECT DISTINCT w FROM positions),
candidates AS (
    SELECT w, w AS c, 0 AS o FROM words
    UNION ALL
    SELECT w, e.lemma, 1 FROM words JOIN lemma_exceptions e ON w = e.form
    UNION ALL
    SELECT w, left(w, length(w) - length(r.suffix)) || r.repl, r.o
    FROM words, (VALUES ('s', '', 1), ('ses', 's', 2), ('ves', 'f', 3), ('xes', 'x', 4), ('zes', 'z', 5), ('ches', 'ch', 6), ('shes', 'sh', 7), ('men', 'man', 8), ('ies', 'y', 9)) r(suffix, repl, o)
    WHERE suffix(w, r.suffix) AND w NOT IN (SELECT form FROM lemma_exceptions)),
best AS (
    SELECT w, first(c ORDER BY length(c), o, c) AS lemma
    FROM candidates JOIN lemma_lexicon x ON candidates.c = x.lemma GROUP BY w),
lemmatized AS (
    SELECT doc_id, list(coalesce(best.lemma, positions.w) ORDER BY i) AS tokens
    FROM positions LEFT JOIN best USING (w) GROUP BY doc_id),
english_lemmas AS (
    SELECT english.doc_id, coalesce(lemmatized.tokens, []::VARCHAR[]) AS tokens
    FROM english LEFT JOIN lemmatized USING (doc_id)),
lemma_profile AS (
    SELECT a.doc_id, a.language, coalesce(e.tokens, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(coalesce(a.text, '')), '[0-9]', '', 'g'), '[^\pL\pM\pN_\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '')) AS tokens
    FROM articles a LEFT JOIN english_lemmas e ON a.doc_id = e.doc_id
    WHERE a.language IN ('en', 'hi', 'ta')),
tf AS (SELECT language, doc_id, term, count(*) AS tf FROM (SELECT language, doc_id, unnest(tokens) AS term FROM lemma_profile) GROUP BY ALL),
stats AS (SELECT language, term, sum(tf) AS term_count, count(*) AS doc_freq FROM tf GROUP BY ALL)
SELECT language, term, (row_number() OVER (PARTITION BY language ORDER BY term_count DESC, term) - 1)::INT AS term_id,
       term_count, doc_freq
FROM stats
