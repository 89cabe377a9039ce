-- tokenize_english: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, flatten(list_transform(list_filter(regexp_split_to_array(regexp_replace(lower(coalesce(text, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> ''), lambda t: CASE WHEN t = 'cannot' THEN ['can', 'not'] ELSE [t] END)) AS tokens FROM articles WHERE language = 'en'
