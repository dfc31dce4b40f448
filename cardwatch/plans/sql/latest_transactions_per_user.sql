WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, transaction_id) AS INTEGER) AS position,
       transaction_id, "timestamp", amount, merchant, location, card_present
FROM cur QUALIFY position <= 10
