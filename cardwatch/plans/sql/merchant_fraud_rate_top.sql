WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), per AS (
  SELECT merchant, count(*) AS transactions, count(*) FILTER (WHERE is_flagged_fraud) AS flagged
  FROM cur WHERE merchant IS NOT NULL GROUP BY merchant HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY flagged / transactions DESC, transactions DESC, merchant) AS INTEGER) AS rank,
       merchant, transactions, flagged, flagged / transactions AS fraud_rate
FROM per QUALIFY rank <= 50
