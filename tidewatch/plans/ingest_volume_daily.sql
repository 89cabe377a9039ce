-- ingest_volume_daily: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT source, CAST(COALESCE(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date, count(*) AS n_docs, count(DISTINCT text) AS n_texts,
       sum(CASE WHEN language = 'en' THEN 1 ELSE 0 END) AS n_english
FROM articles GROUP BY 1, 2
