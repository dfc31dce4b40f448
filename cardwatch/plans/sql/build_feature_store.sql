WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1), base AS (SELECT * FROM cur), feats AS (
  SELECT *,
    CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
    CAST(dayofweek(timezone('UTC', "timestamp")) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN dayofweek(timezone('UTC', "timestamp")) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CAST(lag(amount) OVER seq AS DOUBLE) AS prev_transaction_amount,
    CAST(amount - lag(amount) OVER seq AS DOUBLE) AS amount_diff_from_prev,
    count(*) OVER w7 AS transactions_last_7days,
    count(*) OVER w30 AS transactions_last_30days,
    CAST(sum(amount) OVER w7 AS DOUBLE) / count(amount) OVER w7 AS avg_amount_last_7days,
    CAST(sum(amount) OVER w30 AS DOUBLE) / count(amount) OVER w30 AS avg_amount_last_30days,
    CAST(max(amount) OVER w7 AS DOUBLE) AS max_amount_last_7days,
    CAST(max(amount) OVER w30 AS DOUBLE) AS max_amount_last_30days,
    CAST(sum(amount) OVER w7 AS DOUBLE) AS total_amount_last_7days,
    CAST(sum(amount) OVER w30 AS DOUBLE) AS total_amount_last_30days,
    stddev_samp(CAST(amount AS DOUBLE)) OVER w30 AS stddev_amount_last_30days,
    CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER w30 AS DOUBLE) / count(amount) OVER w30, 0) AS amount_vs_avg_ratio,
    CAST(count(DISTINCT merchant) OVER w30 AS INTEGER) AS unique_merchants_last_30days,
    CASE WHEN location = lag(location) OVER seq THEN 1 ELSE 0 END AS same_as_prev_location,
    CAST(count(DISTINCT location) OVER w30 AS INTEGER) AS unique_locations_last_30days,
    count(*) FILTER (WHERE card_present = false) OVER w30 AS card_not_present_last_30days,
    (count(*) FILTER (WHERE card_present = false) OVER w30) / count(*) OVER w30 AS card_not_present_ratio
  FROM base
  WINDOW seq AS (PARTITION BY user_id ORDER BY "timestamp", transaction_id),
         w7 AS (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW)),
um AS (
  SELECT user_id, merchant, count(*) AS user_merchant_txn_count,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS user_merchant_avg_amount,
         CAST(max(amount) AS DOUBLE) AS user_merchant_max_amount,
         stddev_samp(CAST(amount AS DOUBLE)) AS user_merchant_stddev_amount
  FROM cur WHERE merchant IS NOT NULL GROUP BY user_id, merchant),
j AS (
  SELECT f.*, um.user_merchant_txn_count, um.user_merchant_avg_amount, um.user_merchant_max_amount,
         um.user_merchant_stddev_amount, p.risk_score, p.spending_pattern
  FROM feats f LEFT JOIN um ON f.user_id = um.user_id AND f.merchant = um.merchant
  LEFT JOIN cardholders p ON f.user_id = p.user_id)
SELECT transaction_id, user_id, "timestamp", coalesce(amount, 0) AS amount, merchant, location, card_type, card_present,
       hour_of_day, day_of_week, is_weekend,
       coalesce(transactions_last_7days, 0) AS transactions_last_7days,
       coalesce(transactions_last_30days, 0) AS transactions_last_30days,
       coalesce(avg_amount_last_7days, 0) AS avg_amount_last_7days,
       coalesce(avg_amount_last_30days, 0) AS avg_amount_last_30days,
       coalesce(max_amount_last_7days, 0) AS max_amount_last_7days,
       coalesce(max_amount_last_30days, 0) AS max_amount_last_30days,
       coalesce(total_amount_last_7days, 0) AS total_amount_last_7days,
       coalesce(total_amount_last_30days, 0) AS total_amount_last_30days,
       coalesce(stddev_amount_last_30days, 0) AS stddev_amount_last_30days,
       coalesce(amount_vs_avg_ratio, 0) AS amount_vs_avg_ratio,
       unique_merchants_last_30days, same_as_prev_location, unique_locations_last_30days,
       card_not_present_last_30days, coalesce(card_not_present_ratio, 0) AS card_not_present_ratio,
       coalesce(user_merchant_txn_count, 0) AS user_merchant_txn_count,
       coalesce(user_merchant_avg_amount, 0) AS user_merchant_avg_amount,
       coalesce(user_merchant_max_amount, 0) AS user_merchant_max_amount,
       coalesce(user_merchant_stddev_amount, 0) AS user_merchant_stddev_amount,
       coalesce(risk_score, 0) AS risk_score, spending_pattern, is_flagged_fraud
FROM j
