-- tokenize_by_language: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, list_filter(string_split(CASE WHEN language = 'en' THEN regexp_replace(lower(coalesce(text, '')), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') ELSE lower(coalesce(text, '')) END, ' '), lambda t: NOT regexp_full_match(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS tokens FROM articles
