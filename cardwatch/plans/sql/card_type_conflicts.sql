WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT c.transaction_id, c.user_id, c.card_type AS txn_card_type, p.card_type AS profile_card_type
FROM cur c JOIN cardholders p USING (user_id)
WHERE c.card_type IS NOT NULL AND p.card_type IS NOT NULL AND c.card_type <> p.card_type
