WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1)
SELECT user_id, merchant, count(*) AS user_merchant_txn_count,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS user_merchant_avg_amount,
       CAST(max(amount) AS DOUBLE) AS user_merchant_max_amount,
       stddev_samp(CAST(amount AS DOUBLE)) AS user_merchant_stddev_amount
FROM cur GROUP BY user_id, merchant
