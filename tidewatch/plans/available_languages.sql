-- available_languages: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT coalesce(language, 'unknown') AS language, count(*) AS n_docs FROM articles GROUP BY 1
