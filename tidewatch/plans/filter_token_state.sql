-- filter_token_state: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT doc_id,
       CASE WHEN cleaned_tokens IS NULL THEN 'absent' WHEN len(cleaned_tokens) = 0 THEN 'empty' ELSE 'present' END AS token_state,
       coalesce(len(cleaned_tokens), 0)::INT AS n_tokens
FROM articles
