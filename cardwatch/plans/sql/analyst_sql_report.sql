WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), spent AS (
  SELECT user_id, count(*) AS transactions,
         count(*) FILTER (WHERE amount > 1000 OR location = 'FOREIGN') AS alerts, CAST(sum(amount) AS DOUBLE) AS total_amount,
         CAST(sum(amount) FILTER (WHERE amount > 1000 OR location = 'FOREIGN') AS DOUBLE) AS alerted_amount
  FROM cur GROUP BY user_id)
SELECT *, CASE WHEN total_amount <> 0 THEN alerted_amount / total_amount END AS alerted_share FROM spent WHERE alerts > 0
