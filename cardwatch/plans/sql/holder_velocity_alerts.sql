WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), v AS (
  SELECT transaction_id, user_id, "timestamp", amount,
         count(*) OVER w AS transactions_last_hour,
         CAST(sum(amount) OVER w AS DOUBLE) AS amount_last_hour
  FROM cur
  WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW))
SELECT * FROM v WHERE transactions_last_hour > 5
