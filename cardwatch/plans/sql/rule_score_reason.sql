WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT transaction_id, user_id, amount, location,
       CAST(CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END AS DOUBLE) AS score,
       CASE WHEN (CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END) > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_fraud,
       CASE WHEN amount > 1000 THEN 'High amount transaction' WHEN location = 'FOREIGN' THEN 'Foreign transaction' ELSE 'Normal transaction' END AS reason
FROM cur
