WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT transaction_id, user_id, "timestamp", merchant, location, amount, card_type, card_present,
       is_flagged_fraud, is_confirmed_fraud, ingested_at
FROM cur
