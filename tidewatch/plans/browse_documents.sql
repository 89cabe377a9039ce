-- browse_documents: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id, coalesce(text, '') AS text, coalesce(array_to_string(cleaned_tokens, ', '), '') AS tokens
FROM articles WHERE coalesce(language, 'unknown') = 'en'
