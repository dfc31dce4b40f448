WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), latest AS (
  SELECT transaction_id,
         arg_max_null(review_id, (reviewed_at, review_id)) AS review_id,
         max(reviewed_at) AS reviewed_at,
         arg_max_null(reviewer, (reviewed_at, review_id)) AS reviewer,
         arg_max_null(review_notes, (reviewed_at, review_id)) AS review_notes,
         arg_max_null(is_confirmed_fraud, (reviewed_at, review_id)) FILTER (WHERE is_confirmed_fraud IS NOT NULL) AS verdict,
         count(*) AS review_count
  FROM txn_reviews GROUP BY transaction_id), queue AS (
  SELECT c.transaction_id, l.transaction_id IS NOT NULL AS is_reviewed, c."timestamp", c.user_id, c.merchant,
         c.location, c.amount, c.card_type, c.card_present, CAST(CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END AS DOUBLE) AS fraud_score,
         l.review_notes, l.verdict, coalesce(l.review_count, 0) AS review_count
  FROM cur c LEFT JOIN latest l USING (transaction_id) WHERE (CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END) > 0.5), spaced AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 24 HOUR, true) AS begins
  FROM queue WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id)),
numbered AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY "timestamp", transaction_id) AS number
  FROM spaced)
SELECT user_id, min("timestamp") AS opened_at, max("timestamp") AS last_alert_at,
       arg_min(transaction_id, ("timestamp", transaction_id)) AS first_transaction_id, count(*) AS alerts,
       count(*) FILTER (WHERE verdict IS NULL) AS open_alerts, CAST(sum(amount) AS DOUBLE) AS alerted_amount,
       max(fraud_score) AS top_score
FROM numbered GROUP BY user_id, number
