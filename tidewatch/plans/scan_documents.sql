-- scan_documents: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, text, language, COALESCE(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS ts, CAST(COALESCE(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date, cleaned_tokens, source FROM articles
