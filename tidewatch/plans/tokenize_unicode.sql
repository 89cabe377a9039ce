-- tokenize_unicode: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(coalesce(text, '')), '[0-9]', '', 'g'), '[^\pL\pM\pN_\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda t: t <> '') AS tokens FROM articles WHERE language IS DISTINCT FROM 'en'
