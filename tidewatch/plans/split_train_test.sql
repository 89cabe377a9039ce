-- split_train_test: what the query returns, stated in DuckDB SQL over the stored tables.
WITH b AS (SELECT feature_id, (('0x' || substr(md5('42:' || feature_id::VARCHAR), 1, 8))::UBIGINT % 100)::INT AS bucket
           FROM drift_features)
SELECT feature_id, bucket, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split FROM b
