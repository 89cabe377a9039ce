-- filter_language: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, language FROM articles WHERE language IN ('en')
