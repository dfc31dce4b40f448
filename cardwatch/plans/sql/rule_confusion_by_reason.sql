WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT CASE WHEN amount > 1000 THEN 'High amount transaction' WHEN location = 'FOREIGN' THEN 'Foreign transaction' ELSE 'Normal transaction' END AS reason, count(*) AS transactions,
       count(*) FILTER (WHERE is_flagged_fraud) AS flagged,
       count(*) FILTER (WHERE is_confirmed_fraud) AS confirmed,
       (count(*) FILTER (WHERE is_flagged_fraud)) / count(*) AS flagged_share
FROM cur GROUP BY ALL
