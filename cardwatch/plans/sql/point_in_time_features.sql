WITH parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, payload, j,
         json_type(j) AS top,
         json_type(j, '$.transaction_id') AS t_id,
         json_type(j, '$.user_id') AS t_user,
         json_type(j, '$.timestamp') AS t_ts,
         json_type(j, '$.amount') AS t_amount,
         json_extract_string(j, '$.timestamp') AS ts_text
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM card_txn_messages)),
checked AS (
  SELECT *,
    CASE WHEN t_ts = 'VARCHAR'
          AND regexp_full_match(ts_text, '(\d{4})-(\d{2})-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,6})?')
         THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts_local
  FROM parsed),
classified AS (
  SELECT *,
    CASE WHEN top IS NULL OR top <> 'OBJECT' THEN 'corrupt'
         WHEN t_id IS NULL OR t_id = 'NULL' OR t_user IS NULL OR t_user = 'NULL' OR t_ts IS NULL OR t_ts = 'NULL'
              OR t_amount IS NULL OR t_amount = 'NULL' OR t_id <> 'VARCHAR' OR t_user <> 'VARCHAR' THEN 'missing_field'
         WHEN t_amount NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'bad_amount'
         WHEN ts_local IS NULL THEN 'bad_time'
    END AS reason
  FROM checked), landed AS (
  SELECT * FROM (
    SELECT json_extract_string(j, '$.transaction_id') AS transaction_id,
           json_extract_string(j, '$.user_id') AS user_id,
           timezone('UTC', ts_local) AS "timestamp",
           CAST(json_extract(j, '$.amount') AS DECIMAL(18,2)) AS amount,
           json_extract_string(j, '$.merchant') AS merchant,
           json_extract_string(j, '$.location') AS location,
           CASE WHEN json_type(j, '$.card_present') = 'BOOLEAN' THEN CAST(json_extract(j, '$.card_present') AS BOOLEAN) END AS card_present,
           json_extract_string(j, '$.card_type') AS card_type,
           kafka_ts, kafka_partition, kafka_offset,
           row_number() OVER (PARTITION BY json_extract_string(j, '$.transaction_id')
                              ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM card_txn_history) WHERE rn = 1),
new_rows AS (SELECT transaction_id, user_id, "timestamp", amount, merchant, location, card_type, card_present FROM landed),
base AS (
  SELECT c.transaction_id, c.user_id, c."timestamp", c.amount, c.merchant, c.location, c.card_type, c.card_present,
         c.transaction_id IN (SELECT transaction_id FROM new_rows) AS is_new
  FROM cur c WHERE c.user_id IN (SELECT user_id FROM new_rows)
  UNION ALL
  SELECT *, true FROM new_rows WHERE transaction_id NOT IN (SELECT transaction_id FROM cur)),
feats AS (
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
  SELECT transaction_id,
         CASE WHEN merchant IS NOT NULL THEN count(*) OVER umw END AS user_merchant_txn_count,
         CASE WHEN merchant IS NOT NULL THEN CAST(sum(amount) OVER umw AS DOUBLE) / count(amount) OVER umw END AS user_merchant_avg_amount,
         CASE WHEN merchant IS NOT NULL THEN CAST(max(amount) OVER umw AS DOUBLE) END AS user_merchant_max_amount,
         CASE WHEN merchant IS NOT NULL THEN stddev_samp(CAST(amount AS DOUBLE)) OVER umw END AS user_merchant_stddev_amount
  FROM base
  WINDOW umw AS (PARTITION BY user_id, merchant ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
j AS (
  SELECT f.*, um.user_merchant_txn_count, um.user_merchant_avg_amount, um.user_merchant_max_amount,
         um.user_merchant_stddev_amount, p.risk_score, p.spending_pattern
  FROM feats f JOIN um USING (transaction_id) LEFT JOIN cardholders p ON f.user_id = p.user_id
  WHERE f.is_new)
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
       coalesce(risk_score, 0) AS risk_score, spending_pattern
FROM j
