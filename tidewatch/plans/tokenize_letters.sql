-- tokenize_letters: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, list_filter(flatten(list_transform(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'), lambda t: CASE WHEN t = 'cannot' THEN ['can', 'not'] ELSE [t] END)), lambda t: length(t) >= 2) AS tokens FROM articles
