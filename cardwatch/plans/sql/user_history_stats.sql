WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT user_id, count(*) AS transactions_last_30days,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount_last_30days,
       CAST(max(amount) AS DOUBLE) AS max_amount_last_30days,
       CAST(sum(amount) AS DOUBLE) AS total_amount_last_30days,
       count(*) FILTER (WHERE card_present = false) AS card_not_present_last_30days
FROM cur GROUP BY user_id
