WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT user_id, location, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS transactions, arg_min(transaction_id, ("timestamp", transaction_id)) AS first_transaction_id
FROM cur WHERE location IS NOT NULL GROUP BY user_id, location
