WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), b AS (
  SELECT transaction_id, CAST(('0x' || substr(md5('42:' || transaction_id), 1, 8))::UBIGINT % 100 AS INTEGER) AS bucket,
         CASE WHEN is_flagged_fraud THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM cur)
SELECT transaction_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split, label FROM b
