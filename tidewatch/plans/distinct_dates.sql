-- distinct_dates: what the query returns, stated in DuckDB SQL over the stored tables.
SELECT CAST(COALESCE(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS DATE) AS date, count(*) AS n_docs FROM articles WHERE CAST(COALESCE(try_strptime(ts, '%Y-%m-%dT%H:%M:%S'), try_strptime(ts, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(ts, '%Y-%m-%d %H:%M:%S')) AS DATE) IS NOT NULL GROUP BY 1
