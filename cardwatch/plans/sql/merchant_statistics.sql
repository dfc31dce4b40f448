WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT merchant,
       count(*) AS transaction_count,
       count(DISTINCT user_id) AS unique_users,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount
FROM cur GROUP BY merchant
