WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT count(*) AS transactions_processed,
       count(*) FILTER (WHERE (CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END) > 0.5) AS alerts_raised
FROM cur
