-- exact_duplicates: what the query returns, stated in DuckDB SQL over the stored tables.
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(normal) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY normal)
