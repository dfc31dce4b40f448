WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT user_id,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       CAST(min(amount) AS DOUBLE) AS min_amount,
       CAST(max(amount) AS DOUBLE) AS max_amount
FROM cur GROUP BY user_id
