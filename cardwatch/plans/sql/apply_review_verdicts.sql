WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), deciding AS (
  SELECT transaction_id, arg_max(is_confirmed_fraud, (reviewed_at, review_id)) AS verdict,
         arg_max(review_id, (reviewed_at, review_id)) AS verdict_review_id
  FROM txn_reviews WHERE is_confirmed_fraud IS NOT NULL GROUP BY transaction_id)
SELECT c.* REPLACE (coalesce(d.verdict, c.is_confirmed_fraud) AS is_confirmed_fraud), d.verdict_review_id
FROM cur c LEFT JOIN deciding d USING (transaction_id)
